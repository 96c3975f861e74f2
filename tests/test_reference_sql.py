"""Each job against its reference SQL, run by DuckDB over the same tables."""

import pytest

from evlink.plans import audits, correlation, downstream
from evlink.plans import reference_sql as R
from tests.compare import diff
from tests.conftest import data_dir

JOBS = {
    "decode_events": (correlation.decode_events, R.DECODED_EVENTS_SQL),
    "correlate_messages": (correlation.correlate_messages, R.CORRELATED_TRANSACTIONS_SQL),
    "correlate_complete": (correlation.correlate_complete, R.CORRELATED_COMPLETE_SQL),
    "correlate_expired": (correlation.correlate_expired, R.CORRELATED_EXPIRED_SQL),
    "late_events": (correlation.late_events, R.LATE_EVENTS_SQL),
    "event_disposition": (correlation.event_disposition, R.EVENT_DISPOSITION_SQL),
    "latest_slots": (correlation.latest_slots, R.LATEST_SLOTS_SQL),
    "last_seen": (correlation.last_seen, R.LAST_SEEN_SQL),
    "state_snapshot": (correlation.state_snapshot, R.STATE_SNAPSHOT_SQL),
    "key_by_transaction": (correlation.key_by_transaction, R.KEY_BY_TRANSACTION_SQL),
    "validate_messages": (correlation.validate_messages, R.VALIDATE_MESSAGES_SQL),
    "pending_transactions": (audits.pending_transactions, R.PENDING_TRANSACTIONS_SQL),
    "completion_latency": (audits.completion_latency, R.COMPLETION_LATENCY_SQL),
    "hourly_outcomes": (audits.hourly_outcomes, R.HOURLY_OUTCOMES_SQL),
    "last_arriving_type": (audits.last_arriving_type, R.LAST_ARRIVING_TYPE_SQL),
    "null_payload_slots": (audits.null_payload_slots, R.NULL_PAYLOAD_SLOTS_SQL),
    "arrival_pattern": (audits.arrival_pattern, R.ARRIVAL_PATTERN_SQL),
    "missing_types": (audits.missing_types, R.MISSING_TYPES_SQL),
    "missing_type_by_service": (audits.missing_type_by_service, R.MISSING_TYPE_BY_SERVICE_SQL),
    "slot_fill_rates": (audits.slot_fill_rates, R.SLOT_FILL_RATES_SQL),
    "slot_overwrites": (audits.slot_overwrites, R.SLOT_OVERWRITES_SQL),
    "hot_transactions": (audits.hot_transactions, R.HOT_TRANSACTIONS_SQL),
    "gap_distribution": (audits.gap_distribution, R.GAP_DISTRIBUTION_SQL),
    "minimal_complete_timeout": (audits.minimal_complete_timeout, R.MINIMAL_COMPLETE_TIMEOUT_SQL),
    "resume_wait_survival": (audits.resume_wait_survival, R.RESUME_WAIT_SURVIVAL_SQL),
    "timeout_sweep": (audits.timeout_sweep, R.TIMEOUT_SWEEP_SQL),
    "transaction_id_variants": (audits.transaction_id_variants, R.TRANSACTION_ID_VARIANTS_SQL),
    "log_length_by_type": (audits.log_length_by_type, R.LOG_LENGTH_BY_TYPE_SQL),
    "key_mismatch_audit": (audits.key_mismatch_audit, R.KEY_MISMATCH_AUDIT_SQL),
    "type_volume_hourly": (audits.type_volume_hourly, R.TYPE_VOLUME_HOURLY_SQL),
    "unknown_type_events": (audits.unknown_type_events, R.UNKNOWN_TYPE_EVENTS_SQL),
    "duplicate_records": (audits.duplicate_records, R.DUPLICATE_RECORDS_SQL),
    "resent_messages": (audits.resent_messages, R.RESENT_MESSAGES_SQL),
    "partition_offset_ranges": (downstream.partition_offset_ranges, R.PARTITION_OFFSET_RANGES_SQL),
    "offset_gaps": (downstream.offset_gaps, R.OFFSET_GAPS_SQL),
    "timestamp_disorder": (downstream.timestamp_disorder, R.TIMESTAMP_DISORDER_SQL),
    "watermark_lateness": (downstream.watermark_lateness, R.WATERMARK_LATENESS_SQL),
    "consumer_lag": (downstream.consumer_lag, R.CONSUMER_LAG_SQL),
    "commit_regressions": (downstream.commit_regressions, R.COMMIT_REGRESSIONS_SQL),
    "merge_context_cdc": (downstream.merge_context_cdc, R.MERGE_CONTEXT_CDC_SQL),
    "context_history": (downstream.context_history, R.CONTEXT_HISTORY_SQL),
    "enrich_results": (downstream.enrich_results, R.ENRICH_RESULTS_SQL),
    "enrich_as_of_close": (downstream.enrich_as_of_close, R.ENRICH_AS_OF_CLOSE_SQL),
    "orphan_transactions": (downstream.orphan_transactions, R.ORPHAN_TRANSACTIONS_SQL),
    "merchant_outcomes": (downstream.merchant_outcomes, R.MERCHANT_OUTCOMES_SQL),
    "country_channel_rollup": (downstream.country_channel_rollup, R.COUNTRY_CHANNEL_ROLLUP_SQL),
    "expired_amount_by_currency": (downstream.expired_amount_by_currency,
                                   R.EXPIRED_AMOUNT_BY_CURRENCY_SQL),
    "decode_emitted_records": (downstream.decode_emitted_records, R.DECODE_EMITTED_RECORDS_SQL),
    "legacy_double_emits": (downstream.legacy_double_emits, R.LEGACY_DOUBLE_EMITS_SQL),
    "persist_emitted_records": (downstream.persist_emitted_records, R.PERSIST_EMITTED_RECORDS_SQL),
    "reconcile_legacy_outputs": (downstream.reconcile_legacy_outputs,
                                 R.RECONCILE_LEGACY_OUTPUTS_SQL),
    "resume_from_committed_offsets": (downstream.resume_from_committed_offsets,
                                      R.RESUME_FROM_COMMITTED_OFFSETS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, name, scale):
    job, sql = JOBS[name]
    root = data_dir(scale)
    cols, n_spark, n_duck, only_spark, only_duck = diff(job(spark, root), root, sql)
    assert (only_spark, only_duck) == ([], []), f"{name}: {n_spark} vs {n_duck} rows"
