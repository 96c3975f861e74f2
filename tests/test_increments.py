"""Repeated runs over parts of the records against single runs over all records so far."""

import json
import random
from datetime import datetime, timedelta, timezone

import pytest

from evlink.operators import increments
from evlink.operators.increments import CorrelationState
from evlink.sources.messages import decode_events
from evlink.operators.correlate import correlate, result_columns
from evlink.streaming.revisions import emit_revisions
from tests.scenarios import MESSAGE_DDL

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def deliveries():
    """Made-up records of 40 transactions over three days, dealt to four deliveries; some come late or twice."""
    rng, rows = random.Random(21), []
    for tx in range(40):
        at = rng.choice([0, 86_000, 170_000]) + rng.randint(0, 900)
        for t in rng.sample("ABCDE", rng.choice([3, 5, 5])) + rng.choices("ABCDE", k=rng.randint(0, 2)):
            at += rng.choice([1, 5, 60, 120, 130])
            value = json.dumps({"transaction": f"t{tx}", "log": rng.choice([None, f"{t}{at}"])}).encode()
            rows.append((None, value, f"Events-Type{t}", 0, len(rows), START + timedelta(seconds=at), 0))
    rows.sort(key=lambda r: r[5])
    parts = [[], [], [], []]
    for i, r in enumerate(rows):
        part = min(4 * i // len(rows) + (rng.random() < 0.15), 3)
        parts[part].append(r)
        if rng.random() < 0.05:
            parts[min(part + 1, 3)].append(r)
    return parts


def rows_of(df, columns):
    return {r["transaction"]: tuple(r[c] for c in columns) for r in df.collect()}


def expected(spark, deliveries, columns):
    """Per transaction, its record after each delivery at which it changed, from full runs."""
    so_far, last, history = [], {}, {}
    for n, part in enumerate(deliveries):
        so_far += part
        now = rows_of(correlate(decode_events(spark.createDataFrame(so_far, MESSAGE_DDL))), columns)
        for tx, row in now.items():
            if last.get(tx) != row:
                history.setdefault(tx, []).append((n, row))
        last = now
    return history


def test_runs_over_parts_equal_full_runs(spark, scratch, deliveries):
    columns, times = result_columns(), [START + timedelta(days=10 + n) for n in range(4)]
    history = expected(spark, deliveries, columns)
    state = CorrelationState(spark, scratch)
    for at, part in zip(times, deliveries):
        assert state.advance(spark.createDataFrame(part, MESSAGE_DDL), at)
        assert not CorrelationState(spark, scratch).advance(spark.createDataFrame(part, MESSAGE_DDL), at)
    got = {r["transaction"]: (r["changed_at"].astimezone(timezone.utc), tuple(r[c] for c in columns)) for r in state.table().collect()}
    assert got == {tx: (times[h[-1][0]], h[-1][1]) for tx, h in history.items()}

    want = []
    for tx, h in history.items():
        closed = next((i for i, (_, row) in enumerate(h) if row[1] != "pending"), len(h))
        want += [(tx, i, times[n], row[1:]) for i, (n, row) in enumerate(h[closed:], 1)]
    revisions = [(r["transaction"], r["revision"], r["delivered_at"].astimezone(timezone.utc), tuple(r[c] for c in columns[1:]))
                 for r in state.revisions().collect()]
    assert sorted(revisions, key=repr) == sorted(want, key=repr)
    assert max(r[1] for r in revisions) > 1


def test_a_stream_goes_on_after_a_restart_and_repeats_nothing(spark, scratch, deliveries):
    """The second start reads one delivery again, whose first run failed after the state was committed."""
    ddl = MESSAGE_DDL + ", delivered_at timestamp"
    parts = [spark.createDataFrame([(*r, START + timedelta(days=10 + n)) for r in part], ddl) for n, part in enumerate(deliveries)]

    def run(progress):
        stream = spark.readStream.schema(ddl).parquet(f"{scratch}/in")
        emit_revisions(stream, CorrelationState(spark, f"{scratch}/state"), f"{scratch}/{progress}").awaitTermination()

    parts[0].union(parts[1]).write.parquet(f"{scratch}/in")
    run("first")
    before = sorted(map(repr, CorrelationState(spark, f"{scratch}/state").revisions().collect()))
    parts[2].write.mode("append").parquet(f"{scratch}/in")
    run("second")
    parts[3].write.mode("append").parquet(f"{scratch}/in")
    run("second")
    after = CorrelationState(spark, f"{scratch}/state")
    assert [r["run"] for r in after.runs()] == [1, 2, 3, 4]
    assert set(before) < set(map(repr, after.revisions().collect()))
    single = correlate(decode_events(spark.createDataFrame([r for part in deliveries for r in part], MESSAGE_DDL)))
    assert rows_of(after.table(), result_columns()) == rows_of(single, result_columns())


def test_runs_without_events(spark, scratch):
    state = CorrelationState(spark, scratch)
    assert state.table().collect() == [] and state.advance(spark.createDataFrame([], MESSAGE_DDL), START)
    assert state.table().collect() == [] and state.revisions().collect() == []


def test_stored_rows_of_other_transactions_are_not_shuffled(spark, scratch, monkeypatch):
    spark.range(1000).selectExpr("concat('t', id) AS transaction", "id AS offset").write.parquet(f"{scratch}/events")
    stored = spark.read.parquet(f"{scratch}/events")
    ids = spark.createDataFrame([("t3",), ("t7",), ("new",)], "transaction string").checkpoint()
    few = increments.of_transactions(stored, ids)
    assert "hashpartitioning" not in few._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(increments, "SENT_IDS", 2)
    many = increments.of_transactions(stored, ids)
    assert sorted(few.collect()) == sorted(many.collect()) == [("t3", 3), ("t7", 7)]
