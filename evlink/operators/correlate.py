"""Batch correlation: decoded events in, one record per transaction out.

Rules. Keep the required types and order each transaction's events by (ts, topic, partition,
offset). An event is *accepted* when no gap between consecutive events, up to and including its
own, exceeds the timeout, and the events before it do not already cover every required type.
The status is 'complete' when the accepted events cover every type, else 'expired' when
``as_of - last_seen`` exceeds the timeout, else 'pending'. Each slot holds the log of the last
accepted event of its type (null when none, or when that log is null).

Plan. The accepted events of a transaction are a prefix of its order, ending before the first
gap (``t_gap``) and at the event that first covers every type (``t_cover``). Both bounds come
from small summaries, so no task ever holds a whole transaction:

1. Cut event time into buckets no wider than the timeout. Summarise each (transaction,
   bucket), first order key of each type and last time, with map-side partial aggregation, so
   only small summaries are shuffled.
2. Per transaction, a window over its bucket rows (one per slice of time, not per event) finds
   the first bucket that starts after a gap, and the first arrival of each type. No gap inside a
   bucket can exceed the timeout, since a bucket is at most that wide. These bounds are
   written to the checkpoint folder once.
3. Shuffle the events once by (transaction, bucket), so one busy transaction spreads over many
   tasks; copies of a record land in the same task and are dropped there.
4. Join the bounds on (transaction, bucket), keep accepted events and aggregate per
   transaction; the aggregate combines partial results map-side.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evlink.functions.timecols import micros, order_key
from evlink.spec import (
    DEFAULT_SPEC, STATUS_COMPLETE, STATUS_EXPIRED, STATUS_PENDING, CorrelationSpec,
)

TX = "transaction"
RESULT_TAIL = ["n_events", "last_seen"]

REASON_ACCEPTED = "accepted"
REASON_AFTER_COMPLETE = "after_complete"
REASON_AFTER_GAP = "after_gap"


def result_columns(spec: CorrelationSpec = DEFAULT_SPEC) -> list[str]:
    return [TX, "status", *spec.slots, *RESULT_TAIL]


def _first_col(t: str) -> str:
    return f"_first_{t}"


def _type_bit(spec: CorrelationSpec) -> Column:
    expr = None
    for i, t in enumerate(spec.types):
        expr = (F.when(F.col("event_type") == t, F.lit(1 << i)) if expr is None
                else expr.when(F.col("event_type") == t, F.lit(1 << i)))
    return expr.cast("long")


def in_scope(events: DataFrame, spec: CorrelationSpec = DEFAULT_SPEC,
             as_of: datetime | None = None) -> DataFrame:
    """Required-type events up to ``as_of``, with their ``_bucket``. Copies of a record may
    still be present."""
    df = events.where(F.col("event_type").isin(list(spec.types)))
    if as_of is not None:
        df = df.where(F.col("ts") <= F.lit(as_of).cast("timestamp"))
    return df.withColumn("_bucket", F.floor(micros(F.col("ts")) / F.lit(spec.split_us)))


def _keyed(df: DataFrame, spec: CorrelationSpec) -> DataFrame:
    return df.withColumn("_k", order_key()).withColumn("_bit", _type_bit(spec))


def sequenced(scoped: DataFrame, spec: CorrelationSpec = DEFAULT_SPEC) -> DataFrame:
    """Events hash-partitioned by (transaction, bucket), one row per record, with ``_k`` (the
    order key) and ``_bit`` (the type's bit in the slot mask).

    Copies of a record are identical rows that land in the same task, so ``distinct`` removes
    them there without another shuffle.
    """
    return _keyed(scoped.repartition(TX, "_bucket").distinct(), spec)


def bucket_bounds(scoped: DataFrame, spec: CorrelationSpec = DEFAULT_SPEC,
                  with_counts: bool = False) -> DataFrame:
    """One row per (transaction, bucket) with the transaction's acceptance bounds.

    Built from ``bucket_summary``, so only small summaries are shuffled.
    ``_t_gap``: order key of the first event that follows a gap longer than the timeout (null if
    none). ``_t_cover``: order key of the event that first covers every type (null if never).
    ``_first_<type>``: first event of each type. ``_prev_last``: time of the last event in
    earlier buckets. ``_b_last``: time of the bucket's last event. With ``with_counts``,
    ``_n_before`` counts the distinct records in earlier buckets.
    """
    per_bucket = bucket_summary(scoped, spec, with_counts)
    ordered = Window.partitionBy(TX).orderBy("_bucket")
    whole = Window.partitionBy(TX)
    pb = (per_bucket
          .withColumn("_prev_last", F.lag("_b_last").over(ordered))
          .withColumn("_gap_here", (micros(F.col("_b_first.ts")) - micros(F.col("_prev_last")))
                      > F.lit(spec.ttl_us)))
    extra = []
    if with_counts:
        before = ordered.rowsBetween(Window.unboundedPreceding, -1)
        pb = pb.withColumn("_n_before", F.coalesce(F.sum("_b_n").over(before), F.lit(0)))
        extra.append("_n_before")
    pb = pb.withColumn("_t_gap", F.min(F.when(F.col("_gap_here"), F.col("_b_first"))).over(whole))
    for t in spec.types:
        pb = pb.withColumn(_first_col(t), F.min(_first_col(t)).over(whole))
    firsts = [F.col(_first_col(t)) for t in spec.types]
    all_seen = F.lit(True)
    for c in firsts:
        all_seen = all_seen & c.isNotNull()
    cover = F.greatest(*firsts) if len(firsts) > 1 else firsts[0]
    pb = pb.withColumn("_t_cover", F.when(all_seen, cover))
    return pb.select(TX, "_bucket", "_t_gap", "_t_cover", "_prev_last", "_b_last", *extra,
                     *[_first_col(t) for t in spec.types])


def materialized_bounds(scoped: DataFrame, spec: CorrelationSpec = DEFAULT_SPEC,
                        with_counts: bool = False) -> DataFrame:
    """``bucket_bounds`` written to the session's checkpoint folder.

    The bounds are small (one row per transaction and slice of time) and are read twice, by the
    join and by ``as_of``; writing them once cuts the lineage, so a lost executor does not
    recompute the scan.
    """
    return bucket_bounds(scoped, spec, with_counts).checkpoint(eager=True)


def _accepted(k: Column) -> Column:
    return ((F.col("_t_gap").isNull() | (k < F.col("_t_gap")))
            & (F.col("_t_cover").isNull() | (k <= F.col("_t_cover"))))


def annotated_events(events: DataFrame, spec: CorrelationSpec = DEFAULT_SPEC,
                     as_of: datetime | None = None, with_counts: bool = False) -> DataFrame:
    """Each required-type event with its transaction's bounds and ``accepted``, ``reason`` and
    ``overwrites`` flags. Reason 'after_complete' when the events before it already cover every
    type, else 'after_gap' for other rejected events."""
    scoped = in_scope(events, spec, as_of)
    bounds = materialized_bounds(scoped, spec, with_counts)
    df = sequenced(scoped, spec).join(bounds, [TX, "_bucket"])
    df = df.withColumn("as_of_us", _as_of_us(bounds, as_of))
    k = F.col("_k")
    first_of_type = None
    for t in spec.types:
        c = F.col(_first_col(t))
        first_of_type = (F.when(F.col("event_type") == t, c) if first_of_type is None
                         else first_of_type.when(F.col("event_type") == t, c))
    df = df.withColumn("accepted", _accepted(k))
    df = df.withColumn("reason", F.when(F.col("accepted"), F.lit(REASON_ACCEPTED))
                       .when(F.col("_t_cover").isNotNull() & (k > F.col("_t_cover")),
                             F.lit(REASON_AFTER_COMPLETE))
                       .otherwise(F.lit(REASON_AFTER_GAP)))
    df = df.withColumn("overwrites", F.col("accepted") & (k > first_of_type))
    return df


def transaction_status(spec: CorrelationSpec, mask: Column, last_seen: Column, as_of_us: Column
                       ) -> Column:
    """Status of a transaction whose accepted events have the types of ``mask``."""
    return (F.when(mask == F.lit(spec.full_mask), F.lit(STATUS_COMPLETE))
            .when(as_of_us - micros(last_seen) > F.lit(spec.ttl_us), F.lit(STATUS_EXPIRED))
            .otherwise(F.lit(STATUS_PENDING)))


def _as_of_us(bounds: DataFrame, as_of: datetime | None) -> Column:
    """``as_of`` in microseconds: the given time, or the latest event time in scope (a scalar
    subquery over the materialized bounds)."""
    if as_of is not None:
        return micros(F.lit(as_of).cast("timestamp"))
    return bounds.agg(micros(F.max("_b_last"))).scalar()


def correlate_detail(events: DataFrame, spec: CorrelationSpec = DEFAULT_SPEC,
                     as_of: datetime | None = None) -> DataFrame:
    """The correlation result plus per-transaction details used by the audits.

    Extra columns: ``first_seen`` (earliest accepted time), ``mask`` (bits of accepted types),
    ``completing_type`` (type of the last accepted event of a complete transaction),
    ``_first_<type>`` (order key of each type's first accepted event, null if none) and
    ``as_of_us``.
    """
    ann = annotated_events(events, spec, as_of)
    acc = ann.where(F.col("accepted"))
    k = F.col("_k")
    aggs = [F.max_by(F.col("log"), F.when(F.col("event_type") == t, k)).alias(spec.slot(t))
            for t in spec.types]
    aggs += [
        F.count(F.lit(1)).alias("n_events"),
        F.max("ts").alias("last_seen"),
        F.min("ts").alias("first_seen"),
        F.bit_or("_bit").alias("mask"),
        F.max_by(F.col("event_type"), k).alias("_last_type"),
        *[F.min(F.when(F.col("event_type") == t, k)).alias(_first_col(t)) for t in spec.types],
    ]
    out = acc.groupBy(TX, "as_of_us").agg(*aggs)
    out = out.withColumn("status", transaction_status(spec, F.col("mask"), F.col("last_seen"),
                                                     F.col("as_of_us")))
    out = out.withColumn("completing_type",
                         F.when(F.col("status") == STATUS_COMPLETE, F.col("_last_type")))
    return out.drop("_last_type")


def correlate(events: DataFrame, spec: CorrelationSpec = DEFAULT_SPEC,
              as_of: datetime | None = None) -> DataFrame:
    """One complete, expired or pending record per transaction (see the module rules)."""
    return correlate_detail(events, spec, as_of).select(*result_columns(spec))


def late_events(events: DataFrame, spec: CorrelationSpec = DEFAULT_SPEC,
                as_of: datetime | None = None) -> DataFrame:
    """Events the correlator ignores, with the reason."""
    return (annotated_events(events, spec, as_of).where(~F.col("accepted"))
            .select("topic", "partition", "offset", TX, "event_type", "ts", "reason"))


def event_disposition(events: DataFrame, spec: CorrelationSpec = DEFAULT_SPEC,
                      as_of: datetime | None = None) -> DataFrame:
    """Every event with its 1-based position in its transaction, acceptance and reason.

    The position is the count of events in earlier buckets plus the rank inside the bucket, so
    the ranking window is partitioned by (transaction, bucket), never by a whole transaction.
    """
    ann = annotated_events(events, spec, as_of, with_counts=True)
    in_bucket = Window.partitionBy(TX, "_bucket").orderBy("_k")
    return ann.select(
        "topic", "partition", "offset", TX, "event_type",
        (F.col("_n_before") + F.row_number().over(in_bucket)).cast("long").alias("position"),
        "accepted", "reason", "overwrites")


def with_gaps(events: DataFrame, spec: CorrelationSpec = DEFAULT_SPEC) -> DataFrame:
    """Each event with ``gap_us``, the time since the previous event of its transaction (null
    for the first). The previous event is found inside the bucket, or is the last event of the
    earlier buckets."""
    scoped = in_scope(events, spec)
    bounds = materialized_bounds(scoped, spec)
    df = sequenced(scoped, spec).join(bounds, [TX, "_bucket"])
    in_bucket = Window.partitionBy(TX, "_bucket").orderBy("_k")
    prev = F.coalesce(F.lag("ts").over(in_bucket), F.col("_prev_last"))
    return df.withColumn("gap_us", micros(F.col("ts")) - micros(prev))


def latest_slots(events: DataFrame, spec: CorrelationSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per transaction with the log of its last event of each type, all events counted
    (no completion or timeout rules). Partial aggregation keeps busy transactions cheap."""
    df = events.where(F.col("event_type").isin(list(spec.types)))
    k = order_key()
    return df.groupBy(TX).agg(
        *[F.max_by(F.col("log"), F.when(F.col("event_type") == t, k)).alias(spec.slot(t))
          for t in spec.types])


def last_seen(events: DataFrame) -> DataFrame:
    """First and last event time and event count per transaction, over every event."""
    return events.groupBy(TX).agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
                                  F.count(F.lit(1)).alias("n_events"))


def state_snapshot(events: DataFrame, spec: CorrelationSpec = DEFAULT_SPEC,
                   as_of: datetime | None = None) -> DataFrame:
    """The correlator's keyed state: latest slots over all events (late ones too), last activity,
    event count, status and whether the transaction is closed. Copies of a record count once."""
    df = (events.where(F.col("event_type").isin(list(spec.types)))
          .dropDuplicates(["topic", "partition", "offset"]))
    k = order_key()
    state = df.groupBy(TX).agg(
        *[F.max_by(F.col("log"), F.when(F.col("event_type") == t, k)).alias(spec.slot(t))
          for t in spec.types],
        F.max("ts").alias("last_seen"), F.count(F.lit(1)).alias("n_events"))
    status = correlate(events, spec, as_of).select(TX, "status")
    return (state.join(status, TX)
            .withColumn("closed", F.col("status").isin(STATUS_COMPLETE, STATUS_EXPIRED)))


def key_by_transaction(events: DataFrame) -> DataFrame:
    """How each transaction's records scatter over topics and partitions."""
    return events.groupBy(TX).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("topic").alias("n_topics"),
        F.count_distinct("topic", "partition").alias("n_partitions"))


def bucket_summary(scoped: DataFrame, spec: CorrelationSpec = DEFAULT_SPEC,
                   with_counts: bool = False) -> DataFrame:
    """Per (transaction, bucket): first order key, last time, and first order key of each type.

    Built with map-side partial aggregation; valid for any timeout at least as wide as the
    buckets of ``scoped``. With ``with_counts``, ``_b_n`` counts distinct records: their ids are
    shuffled by (transaction, bucket), where copies meet and the aggregate follows in place.
    """
    aggs = [F.min("_k").alias("_b_first"), F.max("ts").alias("_b_last"),
            *[F.min(F.when(F.col("event_type") == t, F.col("_k"))).alias(_first_col(t))
              for t in spec.types]]
    if with_counts:
        scoped = (scoped.select(TX, "_bucket", "event_type", "ts", "topic", "partition", "offset")
                  .repartition(TX, "_bucket").distinct())
        aggs.append(F.count(F.lit(1)).alias("_b_n"))
    return _keyed(scoped, spec).groupBy(TX, "_bucket").agg(*aggs)


def status_from_summary(summary: DataFrame, spec: CorrelationSpec, as_of_us: Column) -> DataFrame:
    """Each transaction's status under ``spec.ttl`` from bucket summaries alone.

    A transaction is complete when every type first arrives before its first gap; otherwise its
    last accepted event is the last one before that gap (or its last event when there is none),
    which decides between expired and pending.
    """
    ordered = Window.partitionBy(TX).orderBy("_bucket")
    gaps = (summary.withColumn("_prev_last", F.lag("_b_last").over(ordered))
            .withColumn("_gap_here", (micros(F.col("_b_first.ts")) - micros(F.col("_prev_last")))
                        > F.lit(spec.ttl_us)))
    per_tx = gaps.groupBy(TX).agg(
        F.min(F.when(F.col("_gap_here"), F.struct("_b_first", "_prev_last"))).alias("_g"),
        F.max("_b_last").alias("_last_all"),
        *[F.min(_first_col(t)).alias(_first_col(t)) for t in spec.types])
    firsts = [F.col(_first_col(t)) for t in spec.types]
    all_seen = F.lit(True)
    for c in firsts:
        all_seen = all_seen & c.isNotNull()
    cover = F.greatest(*firsts) if len(firsts) > 1 else firsts[0]
    t_gap = F.col("_g._b_first")
    complete = all_seen & (t_gap.isNull() | (cover < t_gap))
    last_acc = F.when(t_gap.isNull(), F.col("_last_all")).otherwise(F.col("_g._prev_last"))
    status = (F.when(complete, F.lit(STATUS_COMPLETE))
              .when(as_of_us - micros(last_acc) > F.lit(spec.ttl_us), F.lit(STATUS_EXPIRED))
              .otherwise(F.lit(STATUS_PENDING)))
    return per_tx.select(TX, status.alias("status"))


def outcome_counts_by_timeout(events: DataFrame, ttls: list[timedelta],
                              spec: CorrelationSpec = DEFAULT_SPEC) -> DataFrame:
    """Complete, expired and pending counts for each timeout in ``ttls``, with ``as_of`` the
    latest event. One scan: buckets as wide as the smallest timeout serve every timeout, and
    each timeout is then evaluated on the small bucket summaries."""
    width = min(ttls)
    base = CorrelationSpec(spec.types, width, spec.topic_prefix, width)
    summary = bucket_summary(in_scope(events, base), base).checkpoint(eager=True)
    as_of_us = summary.agg(micros(F.max("_b_last"))).scalar()
    parts = []
    for ttl in ttls:
        sp = CorrelationSpec(spec.types, ttl, spec.topic_prefix, width)
        st = status_from_summary(summary, sp, as_of_us)
        parts.append(st.agg(*[F.count(F.when(F.col("status") == s, 1)).alias(f"n_{s}")
                              for s in (STATUS_COMPLETE, STATUS_EXPIRED, STATUS_PENDING)])
                     .select(F.lit(int(ttl.total_seconds())).cast("long").alias("timeout_s"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
