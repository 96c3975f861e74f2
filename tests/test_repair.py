"""Filling expired records from late events, and recovering rejected records by their key.
All records are made up for the tests."""

import datetime as dt
import json
import os

from evlink.operators.repair import correlate_recovered, merge_split
from evlink.plans import correlation
from tests.scenarios import BASE, MESSAGE_DDL, scenario_messages


def _second(n):
    return BASE + dt.timedelta(seconds=n)


def _folder(spark, scratch, rows):
    root = os.path.join(scratch, "tables")
    spark.createDataFrame(rows, MESSAGE_DDL).write.parquet(f"{root}/event_messages.parquet")
    return root


def _utc(t):
    return t.astimezone(dt.timezone.utc)


def test_late_logs_fill_missing_types_only(spark, scratch):
    root = _folder(spark, scratch, scenario_messages())
    got = {r.transaction: r for r in correlation.repair_expired_records(spark, root, f"{scratch}/out").collect()}
    assert sorted(got) == ["gap_over", "late_last_type", "unknown_type"]
    full = got["gap_over"]
    assert tuple(full)[1:6] == ("A0", "B121", "C122", "D123", "E124")
    assert full.filled == ["TypeB", "TypeC", "TypeD", "TypeE"] and full.is_full
    assert _utc(full.repaired_at) == _second(124)
    assert got["late_last_type"].filled == ["TypeE"] and got["late_last_type"].is_full
    part = got["unknown_type"]
    assert tuple(part)[1:6] == ("A0", "B200", None, None, None) and not part.is_full


def test_rejected_records_are_placed_by_their_key(spark, scratch):
    def record(offset, key, value, kind="A", second=0):
        return (key, value, f"Events-Type{kind}", 0, offset, _second(second), 0)

    rows = [record(i, None, b'{"transaction": "t", "log": "x"}', kind) for i, kind in enumerate("ABCD")]
    rows += [
        record(10, b'"t"', b'{"log": 1.50}', "E", 1), record(10, b'"t"', b'{"log": 1.50}', "E", 1),
        record(11, b" New ", b'{"transaction": 7, "log": null}', "B", 2),
        record(12, None, b'{"log": "no key"}'), record(13, b"", b'{"log": "empty key"}'),
        record(14, b'""', b'{"log": "empty string"}'), record(15, b"\xff", b'{"log": "not text"}'),
        record(16, b'"t"', b"not json"),
        record(17, None, b'{"transaction": "other", "log": "x"}', "A", 1000),
    ]
    root = _folder(spark, scratch, rows)
    got = correlation.reprocess_quarantine(spark, root, f"{scratch}/out")
    assert sorted((r.transaction, r.old_status, r.status, r.typee_value, r.n_events, r.n_recovered)
                  for r in got.collect()) == [(" New ", None, "expired", None, 1, 1),
                                              ("t", "expired", "complete", "1.50", 5, 1)]
    left = spark.read.parquet(f"{scratch}/out/quarantine")
    assert sorted(r.offset for r in left.collect()) == [12, 13, 14, 15, 16]


def test_split_transactions_are_rejoined(spark, scratch):
    def record(offset, tx, kind, second):
        value = json.dumps({"transaction": tx, "log": f"{kind}{second}"}).encode()
        return (None, value, f"Events-Type{kind}", 0, offset, _second(second), 0)

    rows = [record(i, tx, kind, i) for i, (tx, kind) in enumerate(zip(["Pay-1", "pay-1", " PAY-1\n", "pay-1(test)", "pay-1"], "ABCDE"))]
    rows += [rows[0]]  # a copy of a record is no further event
    rows += [record(10 + i, "Two", kind, 10 + i) for i, kind in enumerate("ABCDE")] + [record(20, "two", "A", 20)]
    rows += [record(30, "late", "A", 0), record(31, "LATE", "B", 121)]  # too far apart, joined or not
    rows += [record(40, "single", "A", 0), record(41, "(x)", "A", 0), record(42, " ", "B", 0), record(43, "end", "A", 1000)]
    root = _folder(spark, scratch, rows)
    got = correlation.merge_split_transactions(spark, root, f"{scratch}/out").collect()
    assert sorted(tuple(r)[:8] + (_utc(r.last_seen), *tuple(r)[9:]) for r in got) == [
        ("late", "expired", "A0", None, None, None, None, 1, _second(0), 2, 0),
        ("pay-1", "complete", "A0", "B1", "C2", "D3", "E4", 5, _second(4), 4, 0),
        ("two", "complete", "A10", "B11", "C12", "D13", "E14", 5, _second(14), 2, 1)]


def test_payloads_are_not_read_again_for_each_correlation(spark, scratch):
    events = correlation.raw_events(spark, _folder(spark, scratch, scenario_messages()))
    for rows in (merge_split(events), correlate_recovered(events, spark.createDataFrame(events.limit(1).collect(), events.schema))):
        assert "FileScan" not in rows._jdf.queryExecution().executedPlan().toString()
