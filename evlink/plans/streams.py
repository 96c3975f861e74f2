"""Streaming jobs over the input topics of one data folder.

Each job reads ``event_messages`` as a stream, runs to the end of the available input, and is
then drained at the latest event time, so a bounded replay gives final results. One run of the
correlator per data folder and session is shared by the jobs that read its outputs.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlink.operators.context import current_context
from evlink.operators.correlate import result_columns
from evlink.plans.correlation import raw_events
from evlink.plans.tables import EVENT_MESSAGES, TXN_CONTEXT, load, table_path
from evlink.session import new_work_dir
from evlink.spec import DEFAULT_SPEC
from evlink.streaming import downstream as D
from evlink.streaming.correlator import CorrelatorJob, read_message_stream
from evlink.streaming.intake import read_quarantine, start_quarantine

LATENESS = timedelta(minutes=10)

_runs: dict[tuple[str, str], "CorrelatorRun"] = {}


class CorrelatorRun:
    """The correlator and its intake run over one data folder, drained at the end."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.work = new_work_dir(spark, "correlator")
        path = table_path(root, EVENT_MESSAGES)
        self.intake = start_quarantine(read_message_stream(spark, path), f"{self.work}/quarantine",
                                       f"{self.work}/intake_checkpoint")
        self.job = CorrelatorJob(spark, read_message_stream(spark, path), self.work,
                                 lateness=LATENESS)
        self.job.run_available()
        # A stop and a restart on the same checkpoint: nothing is lost or repeated.
        self.job.run_available()
        self.open_state = self.job.open_transactions()
        # The watermark trails the latest event, so older payloads need no second parsing. Copies of a
        # record do not change the latest time, so no shuffle by record id.
        reached = self.job.progress().agg(F.max("watermark")).first()[0]
        events = raw_events(spark, root)
        recent = events if reached is None else events.where(F.col("ts") >= F.lit(reached))
        self.as_of = recent.agg(F.max("ts")).first()[0]
        self.job.drain(self.as_of)
        self.intake.awaitTermination()


def correlator_run(spark: SparkSession, root: str) -> CorrelatorRun:
    key = (spark.sparkContext.applicationId, root)
    if key not in _runs:
        _runs[key] = CorrelatorRun(spark, root)
    return _runs[key]


def correlate_message_stream(spark: SparkSession, root: str) -> DataFrame:
    """Closed records emitted by the streaming correlator (complete and expired outputs)."""
    return correlator_run(spark, root).job.results()


def stream_persist(spark: SparkSession, root: str) -> DataFrame:
    """The correlator's output folder (partitioned by status) read back."""
    run = correlator_run(spark, root)
    return run.job.results().select(*result_columns())


def stream_late_events(spark: SparkSession, root: str) -> DataFrame:
    """Side output: events absorbed after their transaction closed."""
    return correlator_run(spark, root).job.late_events()


def stream_dropped_by_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Side output: rows that arrived too late to be placed in event-time order."""
    return correlator_run(spark, root).job.dropped()


def stream_validate_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Undecodable records of the required topics written by the streaming intake."""
    run = correlator_run(spark, root)
    q = read_quarantine(spark, f"{run.work}/quarantine")
    cols = ["topic", "partition", "offset", "verdict", "raw_value"]
    if q is None:
        return spark.createDataFrame([], "topic string, partition int, offset long, "
                                         "verdict string, raw_value string")
    return q.select(*cols)


def stream_state_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Open transactions held in the correlator's state before the final drain, with the events
    each still buffers."""
    return correlator_run(spark, root).open_state.select(
        "transaction", "n_applied", "last_seen", F.size("buffered").alias("n_buffered"),
        F.transform("buffered", lambda b: F.struct(
            b["topic"].alias("topic"), b["partition"].alias("partition"),
            b["offset"].alias("offset"), b["event_type"].alias("event_type"),
            F.timestamp_micros(b["ts_us"]).alias("ts"))).alias("buffered"))


def stream_consumer_progress(spark: SparkSession, root: str) -> DataFrame:
    """One row per micro-batch of the correlator: input rows, committed source offsets and
    watermark."""
    return correlator_run(spark, root).job.progress()


def stream_hourly_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Hourly windows of closed records, each written once its window has closed."""
    run = correlator_run(spark, root)
    work = new_work_dir(spark, "hourly")
    schema = run.job.results().select(*result_columns()).schema
    control_dir = f"{work}/control"
    spark.createDataFrame([], schema).write.parquet(control_dir)
    stream = D.results_stream(spark, run.job.results_dir, schema).select(*result_columns())
    control = spark.readStream.schema(schema).parquet(control_dir)
    delay = DEFAULT_SPEC.ttl + LATENESS + timedelta(minutes=1)
    windows = D.hourly_windows(stream.unionByName(control), f"{int(delay.total_seconds())} seconds")
    out, ck = f"{work}/out", f"{work}/checkpoint"
    D.start_file_sink(windows, out, ck).awaitTermination()
    D.control_row(spark, schema, D.window_flush_time(run.as_of, delay)).write.mode("append") \
        .parquet(control_dir)
    D.start_file_sink(windows, out, ck).awaitTermination()
    return spark.read.parquet(out).select("hour", "status", "n_transactions", "n_events")


def stream_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Closed records streamed from the correlator, joined with current attributes."""
    run = correlator_run(spark, root)
    work = new_work_dir(spark, "stream_enrich")
    schema = run.job.results().select(*result_columns()).schema
    stream = D.results_stream(spark, run.job.results_dir, schema).select(*result_columns())
    ctx = current_context(load(spark, root, TXN_CONTEXT))
    D.start_file_sink(D.enrich_stream(stream, ctx), f"{work}/out", f"{work}/checkpoint") \
        .awaitTermination()
    return spark.read.parquet(f"{work}/out")


def correlate_processing_time(spark: SparkSession, root: str) -> DataFrame:
    """The correlator on the processing clock: transactions expire two minutes of processing
    time after their last event, the behaviour of a wall-clock correlator. The run ends once the
    timeout has passed since the last input, so every transaction is complete or expired."""
    work = new_work_dir(spark, "processing_time")
    path = table_path(root, EVENT_MESSAGES)
    job = CorrelatorJob(spark, read_message_stream(spark, path), work, time_mode="processing")
    job.run_until_expired()
    return job.results()
