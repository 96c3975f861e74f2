"""Parsing JSON message payloads with built-in expressions only.

A payload is parsed once into a VARIANT with ``try_parse_json`` (null when the text is not valid
JSON). Field types are then read with ``schema_of_variant`` on the extracted field, which tells a
JSON string from a number, object or JSON null; ``from_json`` into a STRING field would turn the
number 7 into the text "7".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON allows only these four white-space characters before the opening brace.
_OBJECT_START = r"^[ \t\r\n]*\{"

VERDICT_OK = "ok"
VERDICT_UNKNOWN_TOPIC = "unknown_topic"
VERDICT_TOMBSTONE = "tombstone"
VERDICT_MALFORMED = "malformed"
VERDICT_NO_TRANSACTION = "no_transaction"
VERDICT_BAD_TRANSACTION = "bad_transaction"


def utf8(binary: Column) -> Column:
    """Bytes read as UTF-8 text."""
    return binary.cast("string")


def parse_json(text: Column) -> Column:
    """The text as a variant, or null unless all of it is one JSON value in valid UTF-8.

    The parser stops after the first value, so the text is parsed as the first of two array
    elements: anything that follows the value breaks the array or makes it longer. An object that
    repeats a key is not valid.
    """
    return _whole_value(text, _as_first(text))


def _as_first(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))


def _whole_value(text: Column, pair: Column) -> Column:
    alone = F.variant_get(pair, "$[1]", "variant").isNotNull() & F.variant_get(pair, "$[2]", "variant").isNull()
    return F.when(F.is_valid_utf8(text) & alone, F.variant_get(pair, "$[0]", "variant"))


def pinned(**values: Column) -> Column:
    """Columns that are computed once for each row, wherever they are used or filtered on later. Select it.

    The optimizer copies expressions to wherever they are used, but not a generator's. Spark
    compiles the values, unless they hold a lambda: then it interprets them all, which is far slower."""
    return F.inline(F.array(F.struct(*[value.alias(name) for name, value in values.items()])))


def parsed_once(rows: DataFrame, text: Column) -> DataFrame:
    """The rows with ``_parsed`` and ``_is_object``, as ``parse_payload`` gives them of ``text``."""
    rows = rows.select("*", pinned(_pair=_as_first(text)))
    rows = rows.select("*", pinned(_parsed=_whole_value(text, F.col("_pair")))).drop("_pair")
    return rows.withColumn("_is_object", F.col("_parsed").isNotNull() & text.rlike(_OBJECT_START))


def parse_payload(text: Column) -> tuple[Column, Column]:
    """(variant, is_object): the parsed payload, and whether it is a JSON object."""
    parsed = parse_json(text)
    return parsed, parsed.isNotNull() & text.rlike(_OBJECT_START)


# Strings, brackets and separators, other values, and white space.
_JSON_PIECES = r'''("(?:[^"\\]++|\\.)*+"|[{}\[\]:,]|[^\s"{}\[\]:,]++|\s++)'''


def written_value(text: Column, field: str) -> Column:
    """The text of a top-level field's value exactly as it stands in a JSON object.

    Walks the object's pieces with the depth they stand at. Null when no key is spelled like
    ``field``.
    """
    start = F.struct(F.lit(0).alias("depth"), F.lit("").alias("key"), F.lit(False).alias("inside"),
                     F.lit(None).cast("string").alias("value"))

    def step(s: Column, piece: Column) -> Column:
        top = s["depth"] == 1
        ends = top & piece.isin(",", "}")
        starts = top & (piece == ":") & (s["key"] == f'"{field}"') & ~s["inside"]
        return F.struct(
            (s["depth"] + F.when(piece.isin("{", "["), 1).when(piece.isin("}", "]"), -1).otherwise(0)).alias("depth"),
            F.when(top & piece.startswith('"') & ~s["inside"], piece).otherwise(s["key"]).alias("key"),
            (starts | (s["inside"] & ~ends)).alias("inside"),
            F.when(starts, F.lit("")).when(s["inside"] & ~ends, F.concat(s["value"], piece)).otherwise(s["value"]).alias("value"))

    pieces = F.regexp_extract_all(text, F.lit(_JSON_PIECES), F.lit(1))
    return F.aggregate(pieces, start, step, lambda s: F.btrim(s["value"], F.lit(" \t\r\n")))


def json_field_kind(parsed: Column, field: str) -> Column:
    """Type of a top-level field: 'STRING', 'VOID' (JSON null), 'BIGINT', 'OBJECT<...>', ...

    Null when the field is missing.
    """
    return F.schema_of_variant(F.variant_get(parsed, f"$.{field}", "variant"))


def json_string_field(parsed: Column, field: str, kind: Column | None = None) -> Column:
    """The field's value when it is a JSON string, else null. ``kind``: its kind, if known already."""
    kind = json_field_kind(parsed, field) if kind is None else kind
    return F.when(kind == "STRING", F.variant_get(parsed, f"$.{field}", "string"))


def json_text(text: Column, parsed: Column, field: str) -> Column:
    """A field as text: strings as they are, null for JSON null or a missing field, and any
    other value as its JSON text as written."""
    kind = json_field_kind(parsed, field)
    return (F.when(kind.isNull() | (kind == "VOID"), F.lit(None).cast("string"))
            .when(kind == "STRING", F.variant_get(parsed, f"$.{field}", "string"))
            .otherwise(F.coalesce(written_value(text, field), F.from_json(text, f"`{field}` STRING").getField(field))))


def payload_verdict(topic_ok: Column, value: Column, is_object: Column, tx_kind: Column,
                    transaction: Column) -> Column:
    """The first rule a record breaks, or 'ok' when it decodes to an event."""
    return (F.when(~topic_ok, F.lit(VERDICT_UNKNOWN_TOPIC))
            .when(value.isNull(), F.lit(VERDICT_TOMBSTONE))
            .when(~is_object, F.lit(VERDICT_MALFORMED))
            .when(tx_kind.isNull() | (tx_kind == "VOID"), F.lit(VERDICT_NO_TRANSACTION))
            .when((tx_kind != "STRING") | (transaction == ""), F.lit(VERDICT_BAD_TRANSACTION))
            .otherwise(F.lit(VERDICT_OK)))
