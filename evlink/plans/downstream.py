"""Jobs after correlation: enrichment, outputs, persistence, legacy checks, offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlink.operators import context as C
from evlink.operators import correlate as corr
from evlink.operators import legacy as L
from evlink.operators import topics as T
from evlink.operators import wire as W
from evlink.operators.persist import stored_rows, upsert_first_write
from evlink.operators.sketches import sample_by
from evlink.plans.audits import detail
from evlink.plans.correlation import correlate_messages, events, messages
from evlink.plans.tables import CONSUMER_OFFSETS, EMITTED_RECORDS, TXN_CONTEXT, load
from evlink.session import new_work_dir
from evlink.sources.messages import decode_events
from evlink.spec import DEFAULT_SPEC, STATUS_COMPLETE, STATUS_EXPIRED, STATUS_PENDING

ENRICHED_COLUMNS = corr.result_columns() + C.ATTRIBUTES
CLOSED = (STATUS_COMPLETE, STATUS_EXPIRED)


def changes(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, TXN_CONTEXT)


def merge_context_cdc(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Apply the change log to the keyed attribute table (latest change wins, deletes remove their
    rows) and return the table's new version."""
    log = changes(spark, root)
    version = C.apply_changes(spark, log, table or new_work_dir(spark, "context"))
    return spark.read.schema(C.merge_changes(log).schema).parquet(version)


def context_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned attribute history with validity periods."""
    return C.context_history(changes(spark, root))


def enrich_results(spark: SparkSession, root: str) -> DataFrame:
    """Every correlated record with the transaction's current attributes."""
    return C.enrich(correlate_messages(spark, root), C.current_context(changes(spark, root)))


def enrich_as_of_close(spark: SparkSession, root: str) -> DataFrame:
    """Closed transactions with the attributes in effect when they closed."""
    closed = correlate_messages(spark, root).where(F.col("status").isin(*CLOSED))
    return C.enrich_as_of_close(closed, changes(spark, root))


def orphan_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Correlated ids without attributes, and attribute ids without events."""
    return C.orphan_transactions(correlate_messages(spark, root), changes(spark, root))


def merchant_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcome counts and completion rate per merchant."""
    return C.merchant_outcomes(enrich_results(spark, root))


def country_channel_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Outcome counts by country and channel with subtotals and a grand total."""
    return C.country_channel_rollup(enrich_results(spark, root))


def expired_amount_by_currency(spark: SparkSession, root: str) -> DataFrame:
    """Current amount of expired transactions per currency."""
    return C.expired_amount_by_currency(enrich_results(spark, root))


def emit_wire_records(spark: SparkSession, root: str) -> DataFrame:
    """Closed transactions as output messages; written to one folder per output topic."""
    msgs = W.encode_records(detail(spark, root))
    out = new_work_dir(spark, "emit_wire_records")
    W.write_messages(msgs, out)
    return spark.read.schema(msgs.schema).json(out).select("topic", "key", "value")


def publish_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Decoded events replayed as producer messages, one folder per type topic."""
    msgs = W.publish_by_type(events(spark, root))
    out = new_work_dir(spark, "publish_by_type")
    W.write_messages(msgs, out)
    return spark.read.schema(msgs.schema).json(out).select(*msgs.columns)


def persist_results(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store closed records keyed by transaction, partitioned by status; first write kept."""
    store = store or new_work_dir(spark, "persist_results")
    closed = correlate_messages(spark, root).where(F.col("status").isin(*CLOSED))
    upsert_first_write(closed, store)
    return stored_rows(closed.select(*corr.result_columns()), store)


def enrich_and_persist(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Correlate, enrich and store closed records once per transaction."""
    store = store or new_work_dir(spark, "enrich_and_persist")
    closed = enrich_results(spark, root).where(F.col("status").isin(*CLOSED))
    upsert_first_write(closed, store)
    return stored_rows(closed.select(*ENRICHED_COLUMNS), store)


def sample_results_by_status(spark: SparkSession, root: str, fraction: float = 0.01,
                             seed: int | None = None) -> DataFrame:
    """A Bernoulli sample of correlated records taken within each status."""
    return sample_by(correlate_messages(spark, root), "status",
                     [STATUS_COMPLETE, STATUS_EXPIRED, STATUS_PENDING], fraction, seed)


def emitted(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, EMITTED_RECORDS)


def decode_emitted_records(spark: SparkSession, root: str) -> DataFrame:
    """The legacy correlator's output messages as typed result rows."""
    return L.decode_emitted_records(emitted(spark, root))


def legacy_double_emits(spark: SparkSession, root: str) -> DataFrame:
    """Transactions the legacy correlator emitted more than once or to both outputs."""
    return L.double_emits(decode_emitted_records(spark, root))


def persist_emitted_records(spark: SparkSession, root: str, store: str | None = None
                            ) -> DataFrame:
    """The persisting worker: one stored row per transaction, first emission winning.

    Repeats and undecodable records are written to quarantine folders beside the store.
    """
    base = store or new_work_dir(spark, "persist_emitted_records")
    all_rows = L.decoded_emissions(emitted(spark, root))
    record = ["topic", "partition", "offset"]
    upsert_first_write(all_rows.where(~F.col("ok")).select(*record, "raw_value"), f"{base}/undecodable",
                       key=record, partition_by=None)
    decoded = all_rows.where(F.col("ok"))
    upsert_first_write(L.repeated_emissions(decoded).select(*record, "transaction"), f"{base}/repeats",
                       key=record, partition_by=None)
    first = L.first_emissions(decoded)
    upsert_first_write(first, f"{base}/store")
    cols = ["transaction", "status", *DEFAULT_SPEC.slots, "emitted_ts", "stored_from"]
    return stored_rows(first.select(*cols), f"{base}/store")


def reconcile_legacy_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Legacy stored outcome against the recomputed one, per transaction."""
    decoded = L.decoded_emissions(emitted(spark, root)).where(F.col("ok"))
    legacy = L.first_emissions(decoded)
    return L.reconcile(legacy, correlate_messages(spark, root))


def offsets(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, CONSUMER_OFFSETS)


def partition_offset_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Offset and time range per topic partition, and offsets missing inside it."""
    return T.partition_offset_ranges(messages(spark, root))


def offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Each run of missing offsets inside a topic partition."""
    return T.offset_gaps(messages(spark, root))


def timestamp_disorder(spark: SparkSession, root: str) -> DataFrame:
    """Records behind an earlier offset's timestamp, per topic partition."""
    return T.timestamp_disorder(messages(spark, root))


def watermark_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Records that candidate watermark allowances would drop."""
    return T.watermark_lateness(spark, messages(spark, root), list(DEFAULT_SPEC.topics))


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """How far each consumer group's latest commit trails each partition's end."""
    return T.consumer_lag(offsets(spark, root), messages(spark, root))


def commit_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Commits that moved a consumer group backwards."""
    return T.commit_regressions(offsets(spark, root))


RESUME_GROUP = "EventAggregator"


def resume_from_committed_offsets(spark: SparkSession, root: str,
                                  group_id: str = RESUME_GROUP) -> DataFrame:
    """Correlate only the records a consumer group has not read yet."""
    msgs = messages(spark, root)
    topics = list(DEFAULT_SPEC.topics)
    start = T.start_offsets(offsets(spark, root), msgs, group_id, topics)
    unread = msgs.join(start, ["topic", "partition"]).where(F.col("offset") >= F.col("start_offset"))
    ev = decode_events(unread.drop("start_offset"), DEFAULT_SPEC, dedupe=False)
    return corr.correlate(ev)


def expiry_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each pending transaction expires, from a model of closed ones."""
    from evlink.operators import risk
    snaps = risk.snapshots(detail(spark, root), C.current_context(changes(spark, root)))
    snaps = snaps.checkpoint(eager=True)
    model = risk.fit(snaps)
    return risk.score_pending(model, snaps, detail(spark, root))
