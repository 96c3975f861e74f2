"""Transaction id expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def base_transaction(tx: Column) -> Column:
    """The id cut before its first '(' (drops test suffixes such as '(omitted)')."""
    return F.substring_index(tx, "(", 1)


def canonical_transaction(tx: Column) -> Column:
    """Base id with spaces, tabs, CR and LF removed at both ends, lower-cased."""
    return F.lower(F.regexp_replace(base_transaction(tx), r"^[ \t\r\n]+|[ \t\r\n]+$", ""))


def quoted_key(tx: Column) -> Column:
    """The id written as a JSON string, quotes included (the producer's record key)."""
    return F.to_json(F.array(tx)).substr(F.lit(2), F.length(F.to_json(F.array(tx))) - 2)
