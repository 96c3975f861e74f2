"""The correlator's wire formats.

Input messages: value ``{"log": ..., "transaction": ...}`` keyed by the id as a JSON string.
Output messages, on ``Events_Aggregated`` (complete) or ``Events_Expired`` (partial): a JSON
object with one ``events-<type>_value`` field per type that arrived (JSON null when its log was
null; absent when the type never arrived), ``timestamp`` (last_seen as naive ISO-8601 text in
UTC), ``transaction`` and ``completed`` (true on both topics: it means "closed").
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evlink.functions.ids import quoted_key
from evlink.functions.timecols import wire_timestamp
from evlink.operators.audits import has_type
from evlink.spec import (
    COMPLETE_TOPIC, DEFAULT_SPEC, EXPIRED_TOPIC, STATUS_COMPLETE, STATUS_EXPIRED, CorrelationSpec,
)

TX = "transaction"


def build_envelope(spec: CorrelationSpec = DEFAULT_SPEC, mask: Column | None = None) -> Column:
    mask = F.col("mask") if mask is None else mask
    """The output message value of a closed transaction, as JSON text."""
    entries = F.array(*[F.struct(F.lit(spec.wire_slot(t)).alias("k"), F.col(spec.slot(t)).alias("v"),
                                 has_type(spec, t, mask).alias("p")) for t in spec.types])
    present = F.filter(entries, lambda e: e["p"])
    slots = F.to_json(F.map_from_entries(F.transform(present, lambda e: F.struct(e["k"], e["v"]))))
    meta = F.to_json(F.struct(wire_timestamp(F.col("last_seen")).alias("timestamp"),
                              F.col(TX).alias("transaction"), F.lit(True).alias("completed")))
    return F.when(F.size(present) == 0, meta).otherwise(
        F.concat(slots.substr(F.lit(1), F.length(slots) - 1), F.lit(","),
                 meta.substr(F.lit(2), F.length(meta))))


def encode_records(detail: DataFrame, spec: CorrelationSpec = DEFAULT_SPEC) -> DataFrame:
    """Keyed output messages for closed transactions: topic, key (id as a JSON string), value."""
    topic = (F.when(F.col("status") == STATUS_COMPLETE, F.lit(COMPLETE_TOPIC))
             .when(F.col("status") == STATUS_EXPIRED, F.lit(EXPIRED_TOPIC)))
    return (detail.where(F.col("status").isin(STATUS_COMPLETE, STATUS_EXPIRED))
            .select(topic.alias("topic"), quoted_key(F.col(TX)).alias("key"),
                    build_envelope(spec).alias("value")))


def publish_by_type(events: DataFrame, spec: CorrelationSpec = DEFAULT_SPEC) -> DataFrame:
    """Events as producer messages: one topic per type, keyed by id, value {log, transaction}."""
    value = F.to_json(F.struct(F.col("log").alias("log"), F.col(TX).alias("transaction")),
                      {"ignoreNullFields": "false"})
    return events.select(
        F.concat(F.lit(spec.topic_prefix), F.col("event_type")).alias("topic"),
        quoted_key(F.col(TX)).alias("key"), value.alias("value"),
        F.col("topic").alias("src_topic"), F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"))


def write_messages(messages: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write messages to one folder per topic (``topic=<name>``), as JSON lines.

    The Kafka sink takes the same frame: ``messages.write.format("kafka")`` with a ``topic``
    column writes each row to its topic.
    """
    messages.write.mode(mode).partitionBy("topic").json(path)


def write_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Send messages to Kafka (needs the spark-sql-kafka connector on the classpath)."""
    (messages.select("topic", "key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).save())
