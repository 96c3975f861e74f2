"""Audits of correlated transactions and decoded events.

All take the output of ``correlate_detail`` (one row per transaction with its status, slots,
accepted-type mask and first accepted arrival of each type) or decoded events, and return
small reports. None collects a group into one task: per-type work is a fixed fan-out of five
rows per transaction, and rankings use Spark's bounded top-k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evlink.functions.ids import canonical_transaction
from evlink.functions.timecols import hour_of, micros
from evlink.operators.correlate import TX, _first_col
from evlink.functions.payload import parse_json
from evlink.spec import (
    DEFAULT_SPEC, STATUS_COMPLETE, STATUS_EXPIRED, STATUS_PENDING, CorrelationSpec,
)

CLOSED = (STATUS_COMPLETE, STATUS_EXPIRED)

PATTERN_IN_ORDER = "in_order"
PATTERN_OUT_OF_ORDER = "out_of_order"
PATTERN_OMITTED = "omitted"

# Histogram buckets of idle gaps between consecutive events, in milliseconds:
# (name, lower bound, lower bound included, upper bound, upper bound included). The last
# closed bucket ends at the two-minute timeout, which it includes.
GAP_BUCKETS = (
    ("lt_1s", 0, True, 1_000, False),
    ("1s_10s", 1_000, True, 10_000, False),
    ("10s_60s", 10_000, True, 60_000, False),
    ("60s_120s", 60_000, True, 120_000, True),
    ("120s_10m", 120_000, False, 600_000, True),
    ("gt_10m", 600_000, False, None, False),
)


def has_type(spec: CorrelationSpec, t: str, mask: Column | None = None) -> Column:
    mask = F.col("mask") if mask is None else mask
    bit = 1 << spec.types.index(t)
    return (mask.bitwiseAND(F.lit(bit))) != 0


def missing_array(spec: CorrelationSpec, mask: Column | None = None) -> Column:
    mask = F.col("mask") if mask is None else mask
    """Required types with no accepted event, in the spec's order."""
    return F.array_compact(F.array(*[F.when(~has_type(spec, t, mask), F.lit(t))
                                     for t in spec.types]))


def per_type_rows(detail: DataFrame, spec: CorrelationSpec, *cols: str) -> DataFrame:
    """One row per transaction and required type, with ``event_type``, ``present`` (an accepted
    event of the type exists) and ``slot_value``."""
    entries = F.array(*[F.struct(F.lit(t).alias("event_type"),
                                 has_type(spec, t).alias("present"),
                                 F.col(spec.slot(t)).alias("slot_value"))
                        for t in spec.types])
    return detail.select(*cols, F.inline(entries))


def type_frame(spark: SparkSession, spec: CorrelationSpec) -> DataFrame:
    """The required types as a tiny frame, to report types with no rows as zero."""
    return spark.createDataFrame([(t, i) for i, t in enumerate(spec.types)],
                                 "event_type string, type_order int")


def pending_transactions(detail: DataFrame, spec: CorrelationSpec = DEFAULT_SPEC) -> DataFrame:
    """Open transactions at as_of, with idle time and the types they still lack."""
    return (detail.where(F.col("status") == STATUS_PENDING)
            .select(TX, "last_seen",
                    F.floor((F.col("as_of_us") - micros(F.col("last_seen"))) / 1000)
                    .cast("long").alias("idle_ms"),
                    "n_events", missing_array(spec).alias("missing")))


def completion_latency(detail: DataFrame) -> DataFrame:
    """Time from the first accepted event to the completing one, per complete transaction."""
    return (detail.where(F.col("status") == STATUS_COMPLETE)
            .select(TX, "first_seen", F.col("last_seen").alias("completed_at"),
                    F.floor((micros(F.col("last_seen")) - micros(F.col("first_seen"))) / 1000)
                    .cast("long").alias("latency_ms")))


def approx_latency_quantiles(latency: DataFrame, quantiles=(0.5, 0.9, 0.99),
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``latency_ms`` (relative rank error about 1/accuracy).

    One row per quantile; the value is null when there are no latencies.
    """
    qs = [float(q) for q in quantiles]
    est = latency.agg(F.percentile_approx("latency_ms", qs, accuracy).alias("v"))
    filled = F.coalesce(F.col("v"), F.array_repeat(F.lit(None).cast("long"), len(qs)))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"),
                         filled.alias("latency_ms"))
    return (est.select(F.inline(pairs))
            .select(F.col("quantile").cast("double"), F.col("latency_ms").cast("long")))


def hourly_outcomes(results: DataFrame) -> DataFrame:
    """Transactions and events per hour of the last accepted event and status."""
    return (results.groupBy(hour_of(F.col("last_seen")).alias("hour"), "status")
            .agg(F.count(F.lit(1)).alias("n_transactions"), F.sum("n_events").alias("n_events")))


def _share(n: Column, total: Column) -> Column:
    return F.when(total > 0, n / total)


def last_arriving_type(spark: SparkSession, detail: DataFrame,
                       spec: CorrelationSpec = DEFAULT_SPEC) -> DataFrame:
    """How often each type's event is the one that completes a transaction."""
    complete = detail.where(F.col("status") == STATUS_COMPLETE)
    counts = complete.groupBy(F.col("completing_type").alias("event_type")).agg(
        F.count(F.lit(1)).alias("n"))
    total = complete.agg(F.count(F.lit(1))).scalar()
    return (type_frame(spark, spec).join(counts, "event_type", "left")
            .select("event_type", F.coalesce(F.col("n"), F.lit(0)).alias("n_complete"), "type_order")
            .withColumn("share", _share(F.col("n_complete"), total))
            .select("event_type", "n_complete", "share"))


def null_payload_slots(detail: DataFrame, spec: CorrelationSpec = DEFAULT_SPEC) -> DataFrame:
    """Per status and type: transactions with the type present, and those whose slot is null."""
    rows = per_type_rows(detail, spec, "status")
    return rows.groupBy("status", "event_type").agg(
        F.count(F.when(F.col("present"), 1)).alias("n_present"),
        F.count(F.when(F.col("present") & F.col("slot_value").isNull(), 1)).alias("n_null"))


def arrival_pattern(detail: DataFrame, spec: CorrelationSpec = DEFAULT_SPEC) -> DataFrame:
    """Order in which each closed transaction's types first arrived, and its label."""
    firsts = F.array(*[F.struct(F.col(_first_col(t)).alias("k"), F.lit(t).alias("t"))
                       for t in spec.types])
    arrived = F.filter(firsts, lambda e: e["k"].isNotNull())
    arrival = F.transform(F.array_sort(arrived), lambda e: e["t"])
    expected = F.array(*[F.lit(t) for t in spec.types])
    pattern = (F.when(F.col("status") == STATUS_EXPIRED, F.lit(PATTERN_OMITTED))
               .when(F.col("arrival") == expected, F.lit(PATTERN_IN_ORDER))
               .otherwise(F.lit(PATTERN_OUT_OF_ORDER)))
    return (detail.where(F.col("status").isin(*CLOSED))
            .withColumn("arrival", arrival)
            .select(TX, "status", pattern.alias("pattern"), "arrival"))


def missing_types(detail: DataFrame, spec: CorrelationSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per expired transaction and required type it never received in time."""
    return (detail.where(F.col("status") == STATUS_EXPIRED)
            .select(TX, F.explode(missing_array(spec)).alias("event_type")))


def _catalog_required(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("required")).select(
        "event_type", "owner_service")


def missing_type_by_service(detail: DataFrame, catalog: DataFrame,
                            spec: CorrelationSpec = DEFAULT_SPEC) -> DataFrame:
    """Per required topic, how many expired transactions lack its type, and the share."""
    missing = missing_types(detail, spec).groupBy("event_type").agg(F.count(F.lit(1)).alias("n"))
    n_expired = detail.where(F.col("status") == STATUS_EXPIRED).agg(F.count(F.lit(1))).scalar()
    return (_catalog_required(catalog).join(missing, "event_type", "left")
            .select("event_type", "owner_service",
                    F.coalesce(F.col("n"), F.lit(0)).alias("n_missing"))
            .withColumn("share", _share(F.col("n_missing"), n_expired)))


def slot_fill_rates(detail: DataFrame, catalog: DataFrame,
                    spec: CorrelationSpec = DEFAULT_SPEC) -> DataFrame:
    """Per required topic, the share of closed transactions whose slot was filled."""
    closed = detail.where(F.col("status").isin(*CLOSED))
    filled = (per_type_rows(closed, spec).groupBy("event_type")
              .agg(F.count(F.lit(1)).alias("n_closed"),
                   F.count(F.when(F.col("present"), 1)).alias("n_filled")))
    n_closed = closed.agg(F.count(F.lit(1))).scalar()
    return (_catalog_required(catalog).join(filled.drop("n_closed"), "event_type", "left")
            .select("event_type", "owner_service", n_closed.alias("n_closed"),
                    F.coalesce(F.col("n_filled"), F.lit(0)).alias("n_filled"))
            .withColumn("fill_rate", _share(F.col("n_filled"), F.col("n_closed"))))


def slot_overwrites(annotated: DataFrame) -> DataFrame:
    """Repeated types among a transaction's accepted events, with the kept (last) log."""
    acc = annotated.where(F.col("accepted"))
    return (acc.groupBy(TX, "event_type")
            .agg(F.count(F.lit(1)).alias("n_accepted"), F.max_by("log", "_k").alias("kept_log"))
            .where(F.col("n_accepted") > 1)
            .select(TX, "event_type", "n_accepted",
                    (F.col("n_accepted") - 1).alias("n_overwrites"), "kept_log"))


def hot_transactions(events: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` transactions with the most events (ties by id), with their share."""
    counts = events.groupBy(TX).agg(F.count(F.lit(1)).alias("n_events"),
                                    F.count_distinct("event_type").alias("n_types"))
    total = events.agg(F.count(F.lit(1))).scalar()
    ranked = counts.orderBy(F.col("n_events").desc(), F.col(TX).asc()).limit(top)
    # The window sorts only the ``top`` rows that survive the bounded top-k above.
    rank = F.row_number().over(Window.orderBy(F.col("n_events").desc(), F.col(TX).asc()))
    return ranked.select(rank.cast("int").alias("rank"), TX, "n_events", "n_types",
                         (F.col("n_events") / total).alias("share"))


def gap_distribution(spark: SparkSession, gaps: DataFrame) -> DataFrame:
    """Histogram of gaps between consecutive events of a transaction; all buckets reported."""
    g = F.col("gap_us")
    bucket = None
    for name, lo, lo_in, hi, hi_in in GAP_BUCKETS:
        cond = (g >= lo * 1000) if lo_in else (g > lo * 1000)
        if hi is not None:
            cond = cond & ((g <= hi * 1000) if hi_in else (g < hi * 1000))
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    counts = (gaps.where(g.isNotNull()).groupBy(bucket.alias("bucket"))
              .agg(F.count(F.lit(1)).alias("n")))
    names = spark.createDataFrame([(b[0], i) for i, b in enumerate(GAP_BUCKETS)],
                                  "bucket string, bucket_order int")
    return (names.join(counts, "bucket", "left")
            .select("bucket", F.coalesce(F.col("n"), F.lit(0)).alias("n_gaps")))


def minimal_complete_timeout(gaps: DataFrame) -> DataFrame:
    """Per transaction that ever has every type: the smallest timeout under which it completes
    (its largest gap up to the completing event) and the completing event's position."""
    upto = gaps.where(F.col("_t_cover").isNotNull() & (F.col("_k") <= F.col("_t_cover")))
    return upto.groupBy(TX).agg(
        F.floor(F.coalesce(F.max("gap_us"), F.lit(0)) / 1000).cast("long").alias("min_timeout_ms"),
        F.count(F.lit(1)).alias("n_before"))


def transaction_id_variants(events: DataFrame) -> DataFrame:
    """Ids that differ only by case, surrounding white space or a '(...)' suffix."""
    return (events.groupBy(canonical_transaction(F.col(TX)).alias("canonical"))
            .agg(F.count_distinct(TX).alias("n_variants"), F.count(F.lit(1)).alias("n_events"))
            .where(F.col("n_variants") >= 2))


def log_length_by_type(events: DataFrame) -> DataFrame:
    """Null share and length (in characters) of the log text per event type."""
    n = F.length("log")
    return events.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("log").isNull(), 1)).alias("n_null_log"),
        F.min(n).cast("long").alias("min_len"), F.max(n).cast("long").alias("max_len"),
        F.avg(n).alias("avg_len"))


def key_mismatch(events_with_key: DataFrame) -> DataFrame:
    """Records whose message key is missing or is not the payload id as a JSON string."""
    key = F.col("key").cast("string")
    parsed = parse_json(key)
    kind_of_key = F.schema_of_variant(parsed)
    as_json_string = F.when(kind_of_key == "STRING", F.variant_get(parsed, "$", "string"))
    exact = key.startswith('"') & key.endswith('"')  # no white space around the quotes
    matches = key.isNotNull() & as_json_string.isNotNull() & exact & (as_json_string == F.col(TX))
    kind = (F.when(key.isNull(), F.lit("null_key"))
            .when(key == F.col(TX), F.lit("unquoted"))
            .otherwise(F.lit("different")))
    return (events_with_key.where(~matches)
            .select("topic", "partition", "offset", TX, key.alias("key"), kind.alias("kind")))
