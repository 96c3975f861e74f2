"""Jobs built on the batch correlator, over the input topics of one data folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlink.operators import correlate as corr
from evlink.operators.persist import read_store, stored_rows, upsert_first_write
from evlink.operators.repair import correlate_recovered, merge_split, repair_expired
from evlink.plans.tables import EVENT_MESSAGES, load
from evlink.session import new_work_dir
from evlink.sources.messages import EVENT_COLUMNS, RECORD_ID, decode_events as decode
from evlink.sources.messages import events_named_by_key, rejected_records
from evlink.sources.messages import validate_messages as verdicts
from evlink.spec import DEFAULT_SPEC, STATUS_COMPLETE, STATUS_EXPIRED, CorrelationSpec


def messages(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, EVENT_MESSAGES)


def events(spark: SparkSession, root: str, spec: CorrelationSpec = DEFAULT_SPEC,
           dedupe: bool = True) -> DataFrame:
    """Decoded events of the required topics."""
    return decode(messages(spark, root), spec, dedupe=dedupe)


def raw_events(spark: SparkSession, root: str, spec: CorrelationSpec = DEFAULT_SPEC) -> DataFrame:
    """Decoded events that may still hold copies of a record; the correlator drops them after
    its own shuffle, which saves a shuffle by record id."""
    return events(spark, root, spec, dedupe=False)


def decode_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed event rows of the five required topics, one per usable distinct record."""
    return events(spark, root).select(*EVENT_COLUMNS)


def correlate_messages(spark: SparkSession, root: str, as_of: datetime | None = None,
                       spec: CorrelationSpec = DEFAULT_SPEC) -> DataFrame:
    """The batch correlator: one complete, expired or pending record per transaction."""
    return corr.correlate(raw_events(spark, root, spec), spec, as_of)


def _closed(spark, root, status, spec=DEFAULT_SPEC):
    res = correlate_messages(spark, root, spec=spec)
    return res.where(F.col("status") == status).drop("status")


def correlate_complete(spark: SparkSession, root: str) -> DataFrame:
    """Transactions that received every required type in time."""
    return _closed(spark, root, STATUS_COMPLETE)


def correlate_expired(spark: SparkSession, root: str) -> DataFrame:
    """Transactions that went idle too long before receiving every type (partial records)."""
    return _closed(spark, root, STATUS_EXPIRED)


def late_events(spark: SparkSession, root: str) -> DataFrame:
    """Events ignored because their transaction had completed or gone idle too long."""
    return corr.late_events(raw_events(spark, root))


def event_disposition(spark: SparkSession, root: str) -> DataFrame:
    """Every decoded event's position, acceptance, reason and whether it overwrote a slot."""
    return corr.event_disposition(raw_events(spark, root))


def latest_slots(spark: SparkSession, root: str) -> DataFrame:
    """Latest payload of each type per transaction, with no completion or timeout rules."""
    return corr.latest_slots(raw_events(spark, root))


def last_seen(spark: SparkSession, root: str) -> DataFrame:
    """First and last event time and count of decoded records per transaction."""
    return corr.last_seen(events(spark, root))


def state_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Keyed state: latest slots over all events, last activity, status, closed flag."""
    return corr.state_snapshot(raw_events(spark, root))


def key_by_transaction(spark: SparkSession, root: str) -> DataFrame:
    """How each transaction's records scatter over topics and partitions."""
    return corr.key_by_transaction(events(spark, root))


def validate_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct input record with its verdict and copy count."""
    return verdicts(messages(spark, root))


def correlate_and_store(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The correlator's whole batch job: quarantine what does not decode, store closed records, and
    return one complete, expired or pending record per transaction."""
    results = correlate_messages(spark, root).checkpoint(eager=True)
    store_outputs(messages(spark, root), results, out_dir or new_work_dir(spark, "correlator"))
    return results


def validate_and_quarantine(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every distinct input record with its verdict; rejects are stored once each, with their text."""
    quarantine(messages(spark, root), out_dir or new_work_dir(spark, "quarantine"))
    return validate_messages(spark, root)


def repair_expired_records(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Expired records made as full as possible with logs that came after the close; stored."""
    path = f"{out_dir or new_work_dir(spark, 'repair')}/repaired"
    rows = repair_expired(raw_events(spark, root))
    upsert_first_write(rows, path, partition_by=None)
    return stored_rows(rows, path)


def merge_split_transactions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Transactions that were split because services wrote their id differently, correlated as one; stored."""
    path = f"{out_dir or new_work_dir(spark, 'merge')}/merged"
    rows = merge_split(raw_events(spark, root))
    upsert_first_write(rows, path, partition_by=None)
    return stored_rows(rows, path)


def reprocess_quarantine(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Rejected records that their message key can place become events, which are stored, and their
    transactions are correlated again. The other rejects stay in the quarantine table."""
    out = out_dir or new_work_dir(spark, "reprocess")
    found = events_named_by_key(messages(spark, root))
    upsert_first_write(found, f"{out}/recovered", key=RECORD_ID, partition_by=None)
    recovered = stored_rows(found, f"{out}/recovered")
    left = rejected_records(messages(spark, root)).join(recovered, RECORD_ID, "left_anti")
    upsert_first_write(left, f"{out}/quarantine", key=RECORD_ID, partition_by=None)
    return correlate_recovered(raw_events(spark, root), recovered)


def run_batch_correlator(spark: SparkSession, root: str, out_dir: str,
                         as_of: datetime | None = None, spec: CorrelationSpec = DEFAULT_SPEC
                         ) -> dict[str, str]:
    """The correlator as a batch job over one data folder. Returns the folders of its outputs."""
    results = correlate_messages(spark, root, as_of, spec).checkpoint(eager=True)
    return store_outputs(messages(spark, root), results, out_dir, spec)


def quarantine(records: DataFrame, path: str, spec: CorrelationSpec = DEFAULT_SPEC) -> None:
    """Store every record of the required topics that does not decode, once."""
    upsert_first_write(rejected_records(records, spec), path, key=RECORD_ID, partition_by=None)


def store_outputs(records: DataFrame, results: DataFrame, out_dir: str,
                  spec: CorrelationSpec = DEFAULT_SPEC) -> dict[str, str]:
    """Write the correlator's outputs.

    * ``quarantine``: every record of the required topics that does not decode, with its
      verdict and raw text, once per record;
    * ``complete`` and ``expired``: closed records, each transaction written at most once over
      any number of runs (a stored transaction keeps its first record);
    * pending transactions are not written; a later run over more input settles them.
    """
    out = {name: f"{out_dir}/{name}" for name in ("quarantine", "complete", "expired")}
    quarantine(records, out["quarantine"], spec)
    # A transaction is stored under one status only: the other output is checked first.
    for status, other in ((STATUS_COMPLETE, STATUS_EXPIRED), (STATUS_EXPIRED, STATUS_COMPLETE)):
        rows = results.where(F.col("status") == status)
        done = read_store(results.sparkSession, out[other])
        if done is not None:
            rows = rows.join(done.select("transaction"), "transaction", "left_anti")
        upsert_first_write(rows, out[status], partition_by=None)
    return out
