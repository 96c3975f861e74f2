"""Loading the input tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EVENT_MESSAGES = "event_messages"
TOPIC_CATALOG = "topic_catalog"
TXN_CONTEXT = "txn_context"
EMITTED_RECORDS = "emitted_records"
CONSUMER_OFFSETS = "consumer_offsets"
MESSAGE_DELIVERIES = "message_deliveries"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))
