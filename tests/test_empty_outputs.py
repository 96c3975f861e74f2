"""Jobs over a folder where every transaction is still open, so that nothing is written."""

import datetime as dt

import pytest

from evlink.plans import correlation, downstream
from evlink.sources.messages import MESSAGE_SCHEMA


@pytest.fixture(scope="module")
def pending_only(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("pending"))
    value = b'{"log": "made up for this test", "transaction": "open"}'
    spark.createDataFrame([(None, value, "Events-TypeA", 0, 1, dt.datetime(2026, 1, 1), 0, None)], MESSAGE_SCHEMA) \
        .write.parquet(f"{root}/event_messages.parquet")
    context = ("transaction string, change_id long, op string, merchant_id long, account_id long, channel string, country string, "
               "amount decimal(18,2), currency string, created_at timestamp, changed_at timestamp")
    spark.createDataFrame([], context).write.parquet(f"{root}/txn_context.parquet")
    return root


@pytest.mark.parametrize("job", [downstream.emit_wire_records, downstream.persist_results, downstream.enrich_and_persist])
def test_nothing_closed_gives_no_rows(spark, pending_only, job):
    assert job(spark, pending_only).collect() == []


def test_open_transactions_are_returned_and_not_stored(spark, pending_only, scratch):
    rows = correlation.correlate_and_store(spark, pending_only, scratch).collect()
    assert [(r.transaction, r.status) for r in rows] == [("open", "pending")]
    assert spark.read.schema("transaction string").parquet(f"{scratch}/complete", f"{scratch}/expired").count() == 0
    assert len(downstream.publish_by_type(spark, pending_only).collect()) == 1


def test_naive_times_are_utc_in_any_session(spark):
    from evlink.operators.legacy import decode_emitted_records
    texts = ["2026-03-02T12:30:00.5", "12:30", "2026-03-02"]
    rows = [("Events_Aggregated", 0, i, dt.datetime(2026, 3, 3), ('{"transaction":"t","timestamp":"%s"}' % t).encode())
            for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = decode_emitted_records(df).selectExpr("offset", "unix_millis(emitted_ts) AS ms").orderBy("offset").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.ms for r in got] == [1772454600500, None, None]
