"""Jobs that take the topic records in the order in which the correlator's reader received them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlink.functions.timecols import micros
from evlink.operators.increments import EPOCH, CorrelationState
from evlink.plans.tables import EVENT_MESSAGES, MESSAGE_DELIVERIES, load
from evlink.session import new_work_dir
from evlink.sources.messages import RECORD_ID
from evlink.streaming.revisions import emit_revisions


def delivered_messages(spark: SparkSession, root: str) -> DataFrame:
    """Topic records with ``delivered_at``, their earliest delivery; others were never received."""
    first = load(spark, root, MESSAGE_DELIVERIES).groupBy(*RECORD_ID).agg(F.min("delivered_at").alias("delivered_at"))
    return load(spark, root, EVENT_MESSAGES).join(first, list(RECORD_ID))


def _landed(spark: SparkSession, root: str) -> str:
    """The records of each delivery in a folder of their own, as a reader leaves them."""
    folder = new_work_dir(spark, "deliveries")
    messages = delivered_messages(spark, root).select("key", "value", "timestamp", *RECORD_ID, "delivered_at")
    messages.withColumn("delivery", micros(F.col("delivered_at"))).write.partitionBy("delivery").parquet(folder)
    return folder


def correlate_increments(spark: SparkSession, root: str) -> DataFrame:
    """One correlator run per delivery, each over its own records and the stored state of the run before."""
    landed = spark.read.parquet(_landed(spark, root))
    state = CorrelationState(spark, new_work_dir(spark, "increments"))
    for row in landed.select("delivery").distinct().orderBy("delivery").collect():
        state.advance(landed.where(F.col("delivery") == row.delivery), EPOCH + timedelta(microseconds=row.delivery))
    return state.table()


def stream_revised_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """The correlator as a stream of deliveries: records as soon as they close, and their corrections."""
    folder = _landed(spark, root)
    schema = spark.read.parquet(folder).schema
    state = CorrelationState(spark, new_work_dir(spark, "revisions"))
    emit_revisions(spark.readStream.schema(schema).parquet(folder), state, new_work_dir(spark, "progress")).awaitTermination()
    return state.revisions()
