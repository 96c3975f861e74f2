"""Input topics: broker records in, typed event rows out.

A topic reader (Kafka, or files holding Kafka's record columns) gives rows of
``MESSAGE_SCHEMA``. ``decode_events`` keeps the required topics, parses the JSON payload
``{"transaction": ..., "log": ...}`` and returns one event row per usable record;
``validate_messages`` gives every record a verdict, so rejects can be quarantined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evlink.functions.payload import (
    VERDICT_BAD_TRANSACTION, VERDICT_NO_TRANSACTION, VERDICT_OK, json_field_kind, json_string_field,
    json_text, parse_json, parsed_once, payload_verdict, pinned, utf8,
)
from evlink.spec import DEFAULT_SPEC, CorrelationSpec

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())]))),
])

EVENT_COLUMNS = ["transaction", "event_type", "log", "ts", "topic", "partition", "offset"]
RECORD_ID = ["topic", "partition", "offset"]


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Records of the input topics stored as Parquet with the record columns."""
    return spark.read.parquet(path)


def read_typed_topics(spark: SparkSession, bootstrap_servers: str,
                      spec: CorrelationSpec = DEFAULT_SPEC, streaming: bool = True,
                      options: dict | None = None) -> DataFrame:
    """Subscribe to one topic per required type on a Kafka cluster.

    Needs the spark-sql-kafka connector on the classpath. The result has the record columns of
    ``MESSAGE_SCHEMA``, so it feeds ``decode_events`` directly.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(spec.topics))
              .option("includeHeaders", "true"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def union_sources(frames: dict[str, DataFrame], topic_prefix: str = DEFAULT_SPEC.topic_prefix
                  ) -> DataFrame:
    """Merge one record frame per type into one, keeping duplicates (UNION ALL).

    ``frames`` maps an event type to a frame of record columns read from that type's topic;
    the topic column is set from the type when the frame has none.
    """
    parts = []
    for event_type, df in frames.items():
        if "topic" not in df.columns:
            df = df.withColumn("topic", F.lit(topic_prefix + event_type))
        parts.append(df)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per record (topic, partition, offset); rows read twice are exact copies."""
    # Not dropDuplicates: Spark 4.1 fails to plan exceptAll on top of it.
    others = [c for c in messages.columns if c not in RECORD_ID]
    return (messages.groupBy(*RECORD_ID).agg(F.count(F.lit(1)), *[F.first(c).alias(c) for c in others])
            .select(*messages.columns))


def _parsed(messages: DataFrame) -> DataFrame:
    """The records with the kind of their ``_is_object`` payload's transaction, and both its fields."""
    text, parsed, is_object = utf8(F.col("value")), F.col("_parsed"), F.col("_is_object")
    rows = parsed_once(messages, text).select("*", pinned(_tx_kind=F.when(is_object, json_field_kind(parsed, "transaction"))))
    rows = rows.select("*", pinned(transaction=json_string_field(parsed, "transaction", F.col("_tx_kind"))))
    return rows.select(*messages.columns, "_is_object", "_tx_kind", "transaction",
                       F.when(is_object, json_text(text, parsed, "log")).alias("log"))


def _topic_ok(spec: CorrelationSpec) -> Column:
    return F.col("topic").isin(list(spec.topics))


def decoded_with_verdict(messages: DataFrame, spec: CorrelationSpec = DEFAULT_SPEC) -> DataFrame:
    """Every record with its verdict and, where it is 'ok', the decoded transaction."""
    df = _parsed(messages)
    verdict = payload_verdict(_topic_ok(spec), F.col("value"), F.col("_is_object"),
                              F.col("_tx_kind"), F.col("transaction"))
    return df.withColumn("verdict", verdict)


def _event_columns(spec: CorrelationSpec) -> list[Column]:
    """The columns of an event, from a parsed record with its ``transaction``."""
    return [F.col("transaction"),
            F.expr(f"substring(topic, {len(spec.topic_prefix) + 1})").alias("event_type"),
            F.col("log"),
            F.col("timestamp").alias("ts"), F.col("topic"), F.col("partition"), F.col("offset")]


def decode_events(messages: DataFrame, spec: CorrelationSpec = DEFAULT_SPEC,
                  dedupe: bool = True, keep: list[str] | None = None) -> DataFrame:
    """Typed events of the required topics, one per usable record.

    Keeps topics ``spec.topics`` exactly (the filter reaches the file scan), parses each payload
    and drops records that are null, not a JSON object, or lack a non-empty string
    ``transaction``. The id is kept exactly as written. ``log`` is the payload's log text, null
    when null or missing, and the JSON text of any other value. ``event_type`` is the topic
    without the prefix. ``dedupe`` keeps one row per (topic, partition, offset); pass False when
    a later shuffle removes copies anyway. ``keep`` names extra record columns to carry along.
    """
    df = _parsed(messages.where(_topic_ok(spec) & F.col("value").isNotNull()))
    df = df.where(F.col("transaction") != "")
    df = df.select(*_event_columns(spec), *(keep or []))
    # After decoding, so that only the columns in use are shuffled, not the payload.
    return distinct_records(df) if dedupe else df


def validate_messages(messages: DataFrame, spec: CorrelationSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per distinct record with its verdict and how many times the row occurs.

    Verdicts, first that applies: unknown_topic, tombstone, malformed (not a JSON object),
    no_transaction (missing or null), bad_transaction (not a string, or empty), ok.
    """
    return decoded_with_verdict(messages, spec).groupBy(*RECORD_ID).agg(
        F.min("verdict").alias("verdict"), F.count(F.lit(1)).alias("n_copies"))


def rejected_records(messages: DataFrame, spec: CorrelationSpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct records of the required topics that do not decode, with verdict and raw text."""
    df = decoded_with_verdict(messages.where(_topic_ok(spec)), spec).where(F.col("verdict") != VERDICT_OK)
    # Copies are removed last, when only the few rejects are left to shuffle.
    return distinct_records(df.select(*RECORD_ID, "verdict", utf8(F.col("value")).alias("raw_value")))


def events_named_by_key(messages: DataFrame, spec: CorrelationSpec = DEFAULT_SPEC) -> DataFrame:
    """Events of records whose payload lacks a usable transaction id while their key names one.

    The key names the content of a JSON string, or else its text as it stands. A null or empty key,
    one that is not UTF-8, and an empty JSON string name none. One row per record.
    """
    key = utf8(F.col("key"))
    parsed = parse_json(key)
    named = F.when(F.schema_of_variant(parsed) == "STRING", F.variant_get(parsed, "$", "string")).otherwise(key)
    df = decoded_with_verdict(messages.where(_topic_ok(spec)), spec)
    return distinct_records(df.where(F.col("verdict").isin(VERDICT_NO_TRANSACTION, VERDICT_BAD_TRANSACTION))
                            .withColumn("transaction", F.when(F.is_valid_utf8(key), named))
                            .where(F.col("transaction") != "").select(*_event_columns(spec)))
