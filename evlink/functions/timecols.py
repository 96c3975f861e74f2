"""Time expressions. All times are UTC; the session time zone must be UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def hour_of(ts: Column) -> Column:
    """The start of the UTC hour holding ``ts``, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / 3_600_000_000) * 3600)


def wire_timestamp(ts: Column) -> Column:
    """Naive ISO-8601 text of the UTC time with microseconds, as the correlator's messages carry
    it, whatever the session time zone."""
    utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def order_key(ts: str = "ts", topic: str = "topic", partition: str = "partition",
              offset: str = "offset") -> Column:
    """The total order of a transaction's events: time, then topic, partition and offset."""
    return F.struct(F.col(ts).alias("ts"), F.col(topic).alias("topic"),
                    F.col(partition).alias("partition"), F.col(offset).alias("offset"))
