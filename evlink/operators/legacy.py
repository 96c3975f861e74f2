"""The legacy correlator's output topics: decoding, emit-once audits and the persisting worker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evlink.functions.payload import json_field_kind, parse_payload, utf8, written_value
from evlink.spec import (
    COMPLETE_TOPIC, DEFAULT_SPEC, EXPIRED_TOPIC, STATUS_COMPLETE, STATUS_EXPIRED, CorrelationSpec,
)

TX = "transaction"
RECORD_ID = ["topic", "partition", "offset"]


def _field(name: str) -> str:
    return f"['{name}']"


def _kind(parsed, name: str):
    return F.schema_of_variant(F.variant_get(parsed, f"${_field(name)}", "variant"))


def _text(text, parsed, name: str):
    kind = _kind(parsed, name)
    return (F.when(kind.isNull() | (kind == "VOID"), F.lit(None).cast("string"))
            .when(kind == "STRING", F.variant_get(parsed, f"${_field(name)}", "string"))
            .otherwise(F.coalesce(written_value(text, name), F.from_json(text, f"`{name}` STRING").getField(name))))


_NAIVE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"


def _utc_time(text):
    """A full date and time without a zone, read as UTC whatever the session's zone; else null."""
    return F.when(text.rlike(_NAIVE_TIME), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def decoded_emissions(records: DataFrame, spec: CorrelationSpec = DEFAULT_SPEC) -> DataFrame:
    """Every output record with ``ok`` (decodes) and, where it does, the typed fields.

    Each slot is read under the hyphenated name, or the underscored one when that is absent.
    """
    text = utf8(F.col("value"))
    parsed, is_object = parse_payload(text)
    df = records.withColumn("_text", text).withColumn("_json", parsed).withColumn("_obj", is_object)
    j, t = F.col("_json"), F.col("_text")
    tx_kind = F.when(F.col("_obj"), json_field_kind(j, "transaction"))
    tx = F.when(tx_kind == "STRING", F.variant_get(j, "$.transaction", "string"))
    df = df.withColumn(TX, tx).withColumn("ok", F.col(TX).isNotNull() & (F.col(TX) != ""))
    cols = []
    n_slots = F.lit(0)
    for ty in spec.types:
        hyph = spec.wire_slot(ty)
        under = hyph.replace("-", "_")
        has_h = _kind(j, hyph).isNotNull()
        has_u = _kind(j, under).isNotNull()
        cols.append(F.when(has_h, _text(t, j, hyph)).otherwise(_text(t, j, under)).alias(spec.slot(ty)))
        n_slots = n_slots + F.when(has_h | has_u, 1).otherwise(0)
    status = (F.when(F.col("topic") == COMPLETE_TOPIC, F.lit(STATUS_COMPLETE))
              .when(F.col("topic") == EXPIRED_TOPIC, F.lit(STATUS_EXPIRED)))
    ts_text = F.when(_kind(j, "timestamp") == "STRING", F.variant_get(j, "$.timestamp", "string"))
    completed = F.try_variant_get(j, "$.completed", "boolean")
    return df.select(*RECORD_ID, "timestamp", "ok", TX, status.alias("status"), *cols,
                     n_slots.cast("int").alias("n_slots"),
                     _utc_time(ts_text).alias("emitted_ts"), completed.alias("completed"),
                     F.col("_text").alias("raw_value"))


def decode_emitted_records(records: DataFrame, spec: CorrelationSpec = DEFAULT_SPEC) -> DataFrame:
    """Typed result rows of the output records that decode (JSON object with a non-empty
    string transaction)."""
    return (decoded_emissions(records, spec).where(F.col("ok"))
            .select(*RECORD_ID, TX, "status", *spec.slots, "n_slots", "emitted_ts", "completed"))


def double_emits(decoded: DataFrame) -> DataFrame:
    """Transactions emitted more than once, and whether to both topics."""
    return (decoded.groupBy(TX).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("topic") == COMPLETE_TOPIC, 1)).alias("n_aggregated"),
        F.count(F.when(F.col("topic") == EXPIRED_TOPIC, 1)).alias("n_expired"))
        .where(F.col("n_records") >= 2)
        .withColumn("both_topics", (F.col("n_aggregated") > 0) & (F.col("n_expired") > 0)))


def first_emissions(decoded: DataFrame, spec: CorrelationSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per transaction: its first record by (record timestamp, topic, partition,
    offset), with ``stored_from`` naming that record."""
    k = F.struct("timestamp", "topic", "partition", "offset")
    row = F.struct(TX, "status", *spec.slots, "emitted_ts",
                   F.concat_ws(":", "topic", F.col("partition").cast("string"),
                               F.col("offset").cast("string")).alias("stored_from"))
    return decoded.groupBy(TX).agg(F.min_by(row, k).alias("r")).select("r.*")


def repeated_emissions(decoded: DataFrame) -> DataFrame:
    """Records that repeat an earlier emission of their transaction (not stored)."""
    k = F.struct("timestamp", "topic", "partition", "offset")
    first = decoded.groupBy(TX).agg(F.min(k).alias("_first"))
    return (decoded.join(first, TX).where(k != F.col("_first")).drop("_first"))


def reconcile(legacy: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Per transaction in either side: legacy status, new status and how they compare."""
    l = legacy.select(TX, F.col("status").alias("legacy_status"))
    r = recomputed.select(TX, F.col("status").alias("new_status"))
    outcome = (F.when(F.col("legacy_status").isNull(), F.lit("new_only"))
               .when(F.col("new_status").isNull(), F.lit("legacy_only"))
               .when(F.col("legacy_status") == F.col("new_status"), F.lit("match"))
               .otherwise(F.lit("differs")))
    return l.join(r, TX, "full_outer").select(TX, "legacy_status", "new_status",
                                              outcome.alias("outcome"))
