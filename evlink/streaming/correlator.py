"""The streaming correlator: input topics in, closed records and side outputs out.

One stateful operator (``applyInPandasWithState``, over groups of transactions) decides both
outcomes for a transaction, so each is emitted at most once and never as both statuses. A
micro-batch writes three outputs, each into a folder named after the batch, so a batch that is
replayed after a failure overwrites its own files and never duplicates rows:

* ``results/batch=<id>/status=<status>``: complete and expired records;
* ``late/batch=<id>``: events that arrived after their transaction closed;
* ``dropped/batch=<id>``: rows that arrived too late to be placed in event-time order.

A bounded replay ends with ``drain``: a control time that moves the watermark just past the last
event time, so the final outcome equals the batch correlator's with ``as_of`` at that time.
``progress`` reports every micro-batch that a run of the job has done.
"""

from __future__ import annotations

import json
import os
import time
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from evlink.functions.timecols import micros
from evlink.operators.persist import read_store
from evlink.session import RECOMMENDED_CONF
from evlink.sources.messages import MESSAGE_SCHEMA, decode_events
from evlink.spec import DEFAULT_SPEC, CorrelationSpec
from evlink.streaming.processor import (
    GROUP_STATE_DDL, KIND_DROPPED, KIND_LATE, KIND_RESULT, OPEN_DDL, make_event_time_processor,
    make_processing_time_processor, open_transactions, output_ddl,
)

CONTROL_DDL = "ts timestamp"
STATE_GROUPS = 1024  # each costs Spark and pandas milliseconds in a micro-batch, however few its rows
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
PROGRESS_DDL = ("query_id string, run_id string, batch_id long, batch_time timestamp, source_index int, "
                "source string, start_offset string, end_offset string, num_input_rows long, "
                "watermark timestamp")


def read_message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                        ) -> DataFrame:
    """Records stored as Parquet files, read as a stream with the record schema.

    ``path`` is a folder of files, or one file (read through its folder with a name filter).
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def correlate_stream(events: DataFrame, spec: CorrelationSpec = DEFAULT_SPEC,
                     lateness: timedelta = timedelta(minutes=10), time_mode: str = "event",
                     closed_retention: timedelta | None = None,
                     control: DataFrame | None = None, groups: int = STATE_GROUPS) -> DataFrame:
    """Streaming correlation of decoded events (see ``decode_events``); those without a time
    are ignored.

    ``lateness``: how far behind the latest event time a row may arrive and still be placed in
    order; events are applied, and idle transactions expired, that long after the fact. Older
    rows still reach the operator, which reports those it cannot place. ``control``: a stream of
    times (``CONTROL_DDL``) that move the watermark as an event of that time would.

    Returns the operator's output rows: ``kind`` 'result', 'late' or 'dropped' (see
    ``evlink.streaming.processor``), with times as TIMESTAMP columns ``last_seen`` and ``ts``.
    ``time_mode`` 'processing' expires transactions after ``spec.ttl`` of processing time.
    ``groups``: transactions are dealt into that many groups, each of which has one state, read and
    written whole in every micro-batch that brings it events. It can't change on a checkpoint.
    """
    types, slots = list(spec.types), list(spec.slots)
    columns = ["transaction", micros(F.col("ts")).alias("ts_us"), "topic", "partition", "offset",
               "event_type", "log"]
    group = F.pmod(F.xxhash64("transaction"), F.lit(groups)).cast("int")
    df = events.where(F.col("ts").isNotNull() & F.col("event_type").isin(types))
    if time_mode == "event":
        # Spark discards rows whose event time is behind the watermark. So each event comes twice:
        # once with its time as the clock, which moves the watermark and ends there, and once
        # without a clock, which is never too old to reach the operator.
        df = df.withColumn("clock", F.explode(F.array("ts", F.lit(None))))
        if control is not None:
            df = df.unionByName(control.withColumn("clock", F.col("ts")), allowMissingColumns=True)
        df = (df.withWatermark("clock", f"{int(lateness.total_seconds() * 1000)} milliseconds")
                .where(F.col("clock").isNull()).select(*columns, "clock"))
        retention_ms = None if closed_retention is None else int(closed_retention.total_seconds() * 1000)
        fn = make_event_time_processor(types, slots, spec.ttl_us, retention_ms, grouped=True)
        out = df.withColumn("group", group).groupBy("group").applyInPandasWithState(
            fn, output_ddl(slots), GROUP_STATE_DDL, "append",
            GroupStateTimeout.EventTimeTimeout)
    elif time_mode == "processing":
        fn = make_processing_time_processor(types, slots, spec.ttl_us // 1000, grouped=True)
        out = df.select(*columns, group.alias("group")).groupBy("group").applyInPandasWithState(
            fn, output_ddl(slots), GROUP_STATE_DDL, "append",
            GroupStateTimeout.ProcessingTimeTimeout)
    else:
        raise ValueError("time_mode must be 'event' or 'processing'")
    return (out.withColumn("last_seen", F.timestamp_micros("last_seen_us"))
               .withColumn("ts", F.timestamp_micros("ts_us"))
               .drop("last_seen_us", "ts_us"))


RESULT_COLUMNS_TAIL = ["n_events", "last_seen"]
EVENT_OUTPUT_COLUMNS = ["topic", "partition", "offset", "transaction", "event_type", "ts", "reason"]


class CorrelatorJob:
    """A running (or resumable) streaming correlator writing to ``work_dir``.

    ``work_dir`` holds the checkpoint (keyed state and progress), the control folder and the
    outputs. Starting again with the same ``work_dir`` resumes where the last run stopped.
    """

    def __init__(self, spark: SparkSession, messages: DataFrame, work_dir: str,
                 spec: CorrelationSpec = DEFAULT_SPEC, lateness: timedelta = timedelta(minutes=10),
                 time_mode: str = "event", closed_retention: timedelta | None = None):
        self.spark = spark
        self.spec = spec
        self.work_dir = work_dir.rstrip("/")
        self.lateness = lateness
        self.control_dir = f"{self.work_dir}/control"
        control = None
        if time_mode == "event":
            if not self._exists(self.control_dir):
                spark.createDataFrame([], CONTROL_DDL).write.mode("append").parquet(self.control_dir)
            control = spark.readStream.schema(CONTROL_DDL).parquet(self.control_dir)
        events = decode_events(messages, spec, dedupe=False)
        self.output = correlate_stream(events, spec, lateness, time_mode, closed_retention, control)

    def _exists(self, path: str) -> bool:
        return read_store(self.spark, path) is not None

    @property
    def results_dir(self) -> str:
        return f"{self.work_dir}/results"

    @property
    def late_dir(self) -> str:
        return f"{self.work_dir}/late"

    @property
    def dropped_dir(self) -> str:
        return f"{self.work_dir}/dropped"

    @property
    def progress_dir(self) -> str:
        return f"{self.work_dir}/progress"

    @property
    def checkpoint_dir(self) -> str:
        return f"{self.work_dir}/checkpoint"

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            slots = list(self.spec.slots)
            res = batch.where(F.col("kind") == KIND_RESULT).select(
                "transaction", "status", *slots, *RESULT_COLUMNS_TAIL)
            res.write.mode("overwrite").partitionBy("status").parquet(
                f"{self.results_dir}/batch={batch_id}")
            for kind, folder in ((KIND_LATE, self.late_dir), (KIND_DROPPED, self.dropped_dir)):
                (batch.where(F.col("kind") == kind).select(*EVENT_OUTPUT_COLUMNS)
                 .write.mode("overwrite").parquet(f"{folder}/batch={batch_id}"))
        finally:
            batch.unpersist()

    def start(self, available_now: bool = True, processing_time: str | None = None
              ) -> StreamingQuery:
        writer = (self.output.writeStream.foreachBatch(self._write_batch)
                  .option("checkpointLocation", self.checkpoint_dir))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        # Keyed state lies on disk, so that it need not fit in memory. The query keeps the setting it starts with.
        before = self.spark.conf.get(STATE_STORE)
        self.spark.conf.set(STATE_STORE, RECOMMENDED_CONF[STATE_STORE])
        try:
            return writer.start()
        finally:
            self.spark.conf.set(STATE_STORE, before)

    def run_available(self, timeout_s: float | None = None) -> StreamingQuery:
        """Process everything available now, then stop."""
        return self._run(self.start(available_now=True), lambda query: False, timeout_s)

    def run_until_expired(self, trigger: str = "1 second", timeout_s: float | None = None) -> StreamingQuery:
        """Run on the processing clock until no more input comes and the timeout has passed since
        the last, so that every transaction left open has expired; then stop."""
        quiet_since = datetime.now(timezone.utc)

        def expired(query: StreamingQuery) -> bool:
            nonlocal quiet_since
            for p in query.recentProgress:
                begun = datetime.fromisoformat(p["timestamp"])
                if p["numInputRows"]:
                    took = timedelta(milliseconds=p["durationMs"]["triggerExecution"])
                    quiet_since = max(quiet_since, begun + took)
                elif begun > quiet_since + self.spec.ttl + timedelta(seconds=1):
                    return True
            return False

        return self._run(self.start(available_now=False, processing_time=trigger), expired, timeout_s)

    def _run(self, query: StreamingQuery, done: Callable[[StreamingQuery], bool], timeout_s: float | None
             ) -> StreamingQuery:
        """Wait until the query ends or is ``done``, and store the progress of all its batches.
        Spark keeps that of the latest ones only, so it is fetched while the query runs."""
        seen, deadline = {}, time.monotonic() + (timeout_s or float("inf"))
        try:
            while not query.awaitTermination(1) and not done(query):
                seen.update({p["batchId"]: p for p in query.recentProgress})
                if time.monotonic() > deadline:
                    raise TimeoutError("streaming correlator did not finish in time")
        finally:
            query.stop()
            seen.update({p["batchId"]: p for p in query.recentProgress})
            self._store_progress(seen.values())
        return query

    def _store_progress(self, batches: Iterable[dict]) -> None:
        rows = [(p["id"], p["runId"], p["batchId"], p["timestamp"], i, source["description"],
                 json.dumps(source.get("startOffset")), json.dumps(source.get("endOffset")),
                 int(source.get("numInputRows", 0)), (p.get("eventTime") or {}).get("watermark"))
                for p in batches for i, source in enumerate(p["sources"])]
        text = PROGRESS_DDL.replace("timestamp", "string")
        (self.spark.createDataFrame(rows, text)
         .withColumns({c: F.to_timestamp(c) for c in ("batch_time", "watermark")})
         .coalesce(1).write.mode("append").parquet(self.progress_dir))

    def drain(self, as_of: datetime, timeout_s: float | None = None) -> StreamingQuery:
        """Finalise event time through ``as_of``: transactions idle for longer than the timeout
        at ``as_of`` expire and buffered events up to ``as_of`` are applied."""
        flush_at = as_of + self.lateness + timedelta(milliseconds=1)
        self.spark.createDataFrame([(flush_at,)], CONTROL_DDL).write.mode("append").parquet(self.control_dir)
        return self.run_available(timeout_s)

    def results(self) -> DataFrame:
        cols = ["transaction", "status", *self.spec.slots, *RESULT_COLUMNS_TAIL]
        return self._read(self.results_dir, cols)

    def late_events(self) -> DataFrame:
        """Events after their transaction's close, each record once however often it was read."""
        return self._read_once(self.late_dir)

    def dropped(self) -> DataFrame:
        """Records that came too late to be placed, each once."""
        return self._read_once(self.dropped_dir)

    def _read_once(self, path: str) -> DataFrame:
        """Copies of a record differ in their reason at most: one read after every type has been seen
        says 'after_complete', where the first, judged in its order, may say 'after_gap'."""
        *record, reason = EVENT_OUTPUT_COLUMNS
        return self._read(path, EVENT_OUTPUT_COLUMNS).groupBy(*record).agg(F.max(reason).alias(reason))

    def open_transactions(self) -> DataFrame:
        """The transactions still open in the keyed state, with the events that each buffers."""
        state = self.spark.read.format("statestore").load(self.checkpoint_dir)
        found = state.select("value.groupState.members").mapInPandas(open_transactions(), OPEN_DDL)
        return found.select("transaction", "n_applied", F.timestamp_micros("last_seen_us").alias("last_seen"), "buffered")

    def progress(self) -> DataFrame:
        """One row per micro-batch and source: rows read, committed offsets and watermark."""
        return self.spark.read.schema(PROGRESS_DDL).parquet(self.progress_dir)

    def _read(self, path: str, cols: list[str]) -> DataFrame:
        stored = read_store(self.spark, path)
        if stored is None:
            schema = self.output.select(*[c for c in cols if c in self.output.columns]).schema
            return self.spark.createDataFrame([], schema)
        return stored.select(*cols)
