"""Correlation in repeated runs that each read only new records.

Between runs a folder keeps the decoded events and every change of a transaction's record. A run
decodes its own records, correlates the transactions they belong to again, together with the stored events of
just these, and lets transactions expire that stayed silent. An event that arrives late may thus change any
record, a closed one too. The result is that of one run over all records.

Each run writes new subfolders and is committed by one row in ``runs`` at its end. What a failed run
left behind is never read, so a run can simply be repeated.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evlink.functions.timecols import micros
from evlink.operators.correlate import TX, correlate, result_columns
from evlink.sources.messages import EVENT_COLUMNS, decode_events
from evlink.spec import DEFAULT_SPEC, STATUS_EXPIRED, STATUS_PENDING, CorrelationSpec

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_DAY_US = 86_400_000_000
_RUNS = "run long, at long, as_of long, name string"
SENT_IDS = 1_000_000  # transaction ids that are sent to every task, about 100 MB


def of_transactions(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of the transactions in ``ids``. Up to ``SENT_IDS`` ids go to the rows, so that the many
    rows of other transactions are not shuffled."""
    ids = ids.select(TX)
    return rows.join(F.broadcast(ids) if ids.count() <= SENT_IDS else ids, TX, "left_semi")


class CorrelationState:
    """The stored state of one correlator, below ``folder``.

    Events lie in cells, by their day and one of ``parts`` hash parts of their transaction. A run reads
    only the cells in which its transactions had events before.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: CorrelationSpec = DEFAULT_SPEC, parts: int = 8):
        self.spark, self.folder, self.spec, self.parts = spark, folder.rstrip("/"), spec, parts
        self._columns = result_columns(spec)
        slots = "".join(f"{s} string, " for s in spec.slots)
        self._rows = (f"{TX} string, status string, {slots}n_events long, last_seen timestamp, "
                      "first_event timestamp, last_event timestamp, changed boolean, run long, changed_at timestamp")
        self._events = ("transaction string, event_type string, log string, ts timestamp, topic string, "
                        "partition int, offset long, cell int")
        # An empty write makes the folder, so that a missing one and a damaged one differ.
        spark.createDataFrame([], _RUNS).write.mode("append").parquet(f"{self.folder}/runs")

    def runs(self) -> list:
        """The committed runs in order: number, time, latest event time so far, and folder name."""
        return self.spark.read.schema(_RUNS).parquet(f"{self.folder}/runs").orderBy("run").collect()

    def _read(self, kind: str, schema: str, names: list[str]) -> DataFrame:
        if not names:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).option("basePath", f"{self.folder}/{kind}").parquet(*[self._path(kind, n) for n in names])
        return rows.drop("name")

    def _path(self, kind: str, name: str) -> str:
        return f"{self.folder}/{kind}/name={name}"

    def _cell(self, day: Column) -> Column:
        return (day * self.parts + F.pmod(F.xxhash64(TX), F.lit(self.parts))).cast("int")

    def advance(self, records: DataFrame, at: datetime) -> bool:
        """Take in the topic records delivered at ``at``. Does nothing and returns False when a run of that time
        or a later one is committed. Records read before may come again."""
        at_us = (at.astimezone(timezone.utc) - EPOCH) // timedelta(microseconds=1)
        runs = self.runs()
        if runs and runs[-1]["at"] >= at_us:
            return False
        names, name = [r["name"] for r in runs], uuid.uuid4().hex
        day = F.floor(micros(F.col("ts")) / _DAY_US)
        (decode_events(records, self.spec).select(*EVENT_COLUMNS).withColumn("cell", self._cell(day))
         .write.partitionBy("cell").parquet(self._path("events", name)))
        new = self._read("events", self._events, [name])
        latest = new.agg(F.max(micros(F.col("ts")))).first()[0]
        as_of = max([t for t in (latest, runs[-1]["as_of"] if runs else None) if t is not None], default=None)
        self._correlate(new, names, name, len(runs) + 1, at_us, as_of).write.parquet(self._path("rows", name))
        commit = self.spark.range(1).select(F.lit(len(runs) + 1).cast("long").alias("run"), F.lit(at_us).cast("long").alias("at"),
                                            F.lit(as_of).cast("long").alias("as_of"), F.lit(name).alias("name"))
        commit.coalesce(1).write.mode("append").parquet(f"{self.folder}/runs")
        return True

    def _correlate(self, new: DataFrame, names: list[str], name: str, run: int, at_us: int, as_of: int | None) -> DataFrame:
        """The records of all transactions that have new events or were pending, as known now."""
        if as_of is None:
            return self.spark.createDataFrame([], self._rows)
        touched = new.groupBy(TX).agg(F.min("ts").alias("first_event"), F.max("ts").alias("last_event")).checkpoint()
        before = self._latest(names, touched).checkpoint()
        days = F.sequence(F.floor(micros(F.col("first_event")) / _DAY_US), F.floor(micros(F.col("last_event")) / _DAY_US))
        cells = before.select(TX, F.explode(days).alias("day")).select(self._cell(F.col("day")).alias("cell")).distinct()
        cells = [r.cell for r in cells.collect()]  # at most ``parts`` for each day
        stored = self._read("events", self._events, names).where(F.col("cell").isin(cells)) if cells else new.limit(0)
        # Only a transaction with a record has stored events, and most new ones have none.
        events = of_transactions(stored, before).select(*EVENT_COLUMNS).union(new.select(*EVENT_COLUMNS))
        now = correlate(events, self.spec, EPOCH + timedelta(microseconds=as_of))

        old = before.select(TX, F.struct(*self._columns).alias("_old"), F.col("first_event").alias("_first"), F.col("last_event").alias("_last"))
        again = now.join(touched, TX).join(old, TX, "left").select(
            *self._columns, F.least("first_event", "_first").alias("first_event"), F.greatest("last_event", "_last").alias("last_event"),
            (~F.struct(*self._columns).eqNullSafe(F.col("_old"))).alias("changed"))
        silent = self._read("rows", self._rows, names[-1:]).where(F.col("status") == STATUS_PENDING).join(touched.select(TX), TX, "left_anti")
        idle = F.lit(as_of) - micros(F.col("last_seen")) > self.spec.ttl_us
        silent = silent.withColumn("changed", idle).withColumn("status", F.when(idle, F.lit(STATUS_EXPIRED)).otherwise(F.col("status")))
        return again.union(silent.select(*again.columns)).withColumns(
            {"run": F.lit(run).cast("long"), "changed_at": F.timestamp_micros(F.lit(at_us))})

    def _latest(self, names: list[str], ids: DataFrame | None = None) -> DataFrame:
        """The latest record of every transaction, or of those in ``ids``."""
        rows = self._read("rows", self._rows, names).where("changed")
        rows = rows if ids is None else of_transactions(rows, ids)
        others = [c for c in rows.columns if c != TX]
        last = rows.groupBy(TX).agg(F.max_by(F.struct(*others), "run").alias("_row"))
        return last.select(TX, "_row.*")

    def table(self) -> DataFrame:
        """One row per transaction as of the last run, with ``changed_at``, the time of the run that last changed it."""
        return self._latest([r["name"] for r in self.runs()]).select(*self._columns, "changed_at")

    def revisions(self) -> DataFrame:
        """Every record as it was first emitted, complete or expired, and each correction of it, numbered
        from 1 per transaction. A correction to 'pending' withdraws the record."""
        rows = self._read("rows", self._rows, [r["name"] for r in self.runs()]).where("changed")
        order = Window.partitionBy(TX).orderBy("run")
        closed = F.max(F.col("status") != STATUS_PENDING).over(order.rowsBetween(Window.unboundedPreceding, 0))
        return (rows.withColumn("_closed", closed).where("_closed")
                .select(TX, F.row_number().over(order).cast("long").alias("revision"),
                        F.col("changed_at").alias("delivered_at"), *self._columns[1:]))
