"""Audit jobs over the correlator's results and the decoded events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlink.operators import audits as A
from evlink.operators import correlate as corr
from evlink.operators.orders import frequent_orders
from evlink.operators.sketches import heavy_hitters
from evlink.operators.waits import resume_survival
from evlink.plans.correlation import events, messages, raw_events
from evlink.plans.tables import TOPIC_CATALOG, load
from evlink.sources.messages import RECORD_ID, decoded_with_verdict, distinct_records
from evlink.spec import DEFAULT_SPEC
from evlink.functions.timecols import hour_of


def detail(spark: SparkSession, root: str, spec=DEFAULT_SPEC) -> DataFrame:
    return corr.correlate_detail(raw_events(spark, root, spec), spec)


def pending_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions still open at as_of, idle time and the types they lack."""
    return A.pending_transactions(detail(spark, root))


def completion_latency(spark: SparkSession, root: str) -> DataFrame:
    """Time from first accepted event to the completing event, per complete transaction."""
    return A.completion_latency(detail(spark, root))


def approx_completion_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of completion latency."""
    return A.approx_latency_quantiles(completion_latency(spark, root))


def hourly_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Complete, expired and pending transactions per hour of their last accepted event."""
    return A.hourly_outcomes(detail(spark, root))


def last_arriving_type(spark: SparkSession, root: str) -> DataFrame:
    """Which type's event most often completes a transaction."""
    return A.last_arriving_type(spark, detail(spark, root))


def null_payload_slots(spark: SparkSession, root: str) -> DataFrame:
    """Per status and type: present slots and those holding a null payload."""
    return A.null_payload_slots(detail(spark, root))


def arrival_pattern(spark: SparkSession, root: str) -> DataFrame:
    """In order, out of order or omitted, per closed transaction."""
    return A.arrival_pattern(detail(spark, root))


def missing_types(spark: SparkSession, root: str) -> DataFrame:
    """Required types each expired transaction never received in time."""
    return A.missing_types(detail(spark, root))


def missing_type_by_service(spark: SparkSession, root: str) -> DataFrame:
    """Which owning service's log is most often missing from expired transactions."""
    return A.missing_type_by_service(detail(spark, root), load(spark, root, TOPIC_CATALOG))


def slot_fill_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per required type, the share of closed transactions whose slot was filled."""
    return A.slot_fill_rates(detail(spark, root), load(spark, root, TOPIC_CATALOG))


def slot_overwrites(spark: SparkSession, root: str) -> DataFrame:
    """Repeated types among accepted events, where the later payload replaced the earlier."""
    return A.slot_overwrites(corr.annotated_events(raw_events(spark, root)))


def hot_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The ten transactions with the most decoded events."""
    return A.hot_transactions(events(spark, root))


def approx_heavy_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions holding at least 1% of decoded events, from a bounded-memory sketch."""
    return heavy_hitters(events(spark, root), "transaction", support=0.01, slack=0.001)


def gap_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of idle gaps between consecutive events of a transaction."""
    return A.gap_distribution(spark, corr.with_gaps(raw_events(spark, root)))


def minimal_complete_timeout(spark: SparkSession, root: str) -> DataFrame:
    """Smallest inactivity timeout under which each fully covered transaction completes."""
    return A.minimal_complete_timeout(corr.with_gaps(raw_events(spark, root)))


# Timeouts compared by the sweep, in seconds: 30 s, 1 min, 2 min, 5 min, 10 min and 30 min.
SWEEP_TIMEOUTS_S = (30, 60, 120, 300, 600, 1800)


def timeout_sweep(spark: SparkSession, root: str, timeouts_s=SWEEP_TIMEOUTS_S) -> DataFrame:
    """Outcome counts for each candidate timeout, as_of fixed at the latest event."""
    return corr.outcome_counts_by_timeout(raw_events(spark, root),
                                          [timedelta(seconds=s) for s in timeouts_s])


def transaction_id_variants(spark: SparkSession, root: str) -> DataFrame:
    """Ids that differ only by case, surrounding white space or a test suffix."""
    return A.transaction_id_variants(events(spark, root))


def log_length_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Null share and length statistics of the log text per event type."""
    return A.log_length_by_type(events(spark, root))


def key_mismatch_audit(spark: SparkSession, root: str) -> DataFrame:
    """Records whose key is missing or disagrees with the payload's transaction."""
    from evlink.sources.messages import decode_events
    ev = decode_events(messages(spark, root), DEFAULT_SPEC, keep=["key"])
    return A.key_mismatch(ev)


def type_volume_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly records, decodable events and distinct transactions per input topic."""
    recs = messages(spark, root).where(F.col("topic").isin(list(DEFAULT_SPEC.topics)))
    v = distinct_records(decoded_with_verdict(recs).select(*RECORD_ID, "timestamp", "verdict", "transaction"))
    ok = F.col("verdict") == "ok"
    return v.groupBy("topic", hour_of(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_records"), F.count(F.when(ok, 1)).alias("n_decoded"),
        F.count_distinct(F.when(ok, F.col("transaction"))).alias("n_transactions"))


def approx_distinct_transactions_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct transactions per input topic and hour (HyperLogLog++). Copies of a
    record do not change the count, so none are removed."""
    ev = events(spark, root, dedupe=False)
    return ev.groupBy("topic", hour_of(F.col("ts")).alias("hour")).agg(
        F.approx_count_distinct("transaction", 0.01).cast("double").alias("approx_transactions"))


def unknown_type_events(spark: SparkSession, root: str) -> DataFrame:
    """Volume on topics outside the required types, and how many of their ids also occur on
    required topics."""
    msgs = messages(spark, root)
    other = distinct_records(msgs.where(~F.col("topic").isin(list(DEFAULT_SPEC.topics))))
    v = decoded_with_verdict(other)
    decodable = v.where(F.col("_tx_kind").eqNullSafe("STRING") & (F.col("transaction") != ""))
    required_ids = raw_events(spark, root).select("transaction").distinct()
    ids = decodable.select("topic", "transaction").distinct()
    also = ids.join(required_ids, "transaction", "left_semi").groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_also_required"))
    per_topic = v.groupBy("topic").agg(F.count(F.lit(1)).alias("n_records"))
    n_tx = ids.groupBy("topic").agg(F.count(F.lit(1)).alias("n_transactions"))
    return (per_topic.join(n_tx, "topic", "left").join(also, "topic", "left")
            .select("topic", "n_records",
                    F.coalesce(F.col("n_transactions"), F.lit(0)).alias("n_transactions"),
                    F.coalesce(F.col("n_also_required"), F.lit(0)).alias("n_also_required")))


def duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    """Records that occur more than once as identical rows (a segment read twice)."""
    return (messages(spark, root).groupBy("topic", "partition", "offset")
            .agg(F.count(F.lit(1)).alias("n_copies")).where(F.col("n_copies") > 1))


def resent_messages(spark: SparkSession, root: str) -> DataFrame:
    """Producer resends: distinct records repeating a key, payload and timestamp."""
    recs = distinct_records(messages(spark, root).select("topic", "partition", "offset", "key",
                                                         "value", "timestamp"))
    return (recs.groupBy("topic", "partition", "key", "value", "timestamp")
            .agg(F.min("offset").alias("first_offset"), F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") >= 2)
            .select("topic", "partition", "first_offset", F.col("timestamp").alias("ts"),
                    "n_records"))


def resume_wait_survival(spark: SparkSession, root: str) -> DataFrame:
    """How likely a silent, incomplete transaction is to stay silent for longer than each wait."""
    return resume_survival(raw_events(spark, root))


def frequent_arrival_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders of types, repeats included, that at least 5% of the closed transactions have."""
    return frequent_orders(raw_events(spark, root))
