"""The streaming correlator equals the batch one, for any split into micro-batches and
across a stop and restart."""

import datetime as dt
import glob
import os
import shutil

from pyspark.sql import functions as F

from evlink.operators import correlate as corr
from evlink.sources.messages import MESSAGE_SCHEMA, decode_events
from evlink.spec import CorrelationSpec
from evlink.streaming.correlator import CorrelatorJob, read_message_stream
from tests.scenarios import AS_OF, MESSAGE_DDL, scenario_messages


def _write_chunks(spark, df, folder, n_chunks, scratch, by_time=False):
    """Write ``df`` as ``n_chunks`` files in arrival (offset) order, or in event-time order,
    oldest first."""
    os.makedirs(folder, exist_ok=True)
    order = ((lambda r: (r.timestamp, r.offset)) if by_time
             else (lambda r: (r.offset, r.topic, r.partition)))
    rows = sorted(df.collect(), key=order)
    size = max(1, -(-len(rows) // n_chunks))
    paths = []
    for i in range(0, len(rows), size):
        tmp = os.path.join(folder + "-tmp", f"chunk{i}")
        spark.createDataFrame(rows[i:i + size], df.schema).coalesce(1).write.parquet(tmp)
        src = glob.glob(os.path.join(tmp, "*.parquet"))[0]
        dst = os.path.join(folder, f"part-{i:06d}.parquet")
        shutil.copy(src, dst)
        os.utime(dst, (1_000_000 + i, 1_000_000 + i))
        paths.append(dst)
    return paths


def _closed(df):
    return sorted(tuple(r) for r in df.where("status <> 'pending'").collect())


def _run(spark, scratch, n_chunks, restart_after=None, by_time=False):
    msgs = spark.createDataFrame(scenario_messages(), MESSAGE_DDL)
    tag = f"{n_chunks}{'t' if by_time else 'o'}{restart_after}"
    src = os.path.join(scratch, f"src{tag}")
    work = os.path.join(scratch, f"work{tag}")
    stage = os.path.join(scratch, f"stage{tag}")
    paths = _write_chunks(spark, msgs, stage, n_chunks, scratch, by_time)
    os.makedirs(src)
    first = paths if restart_after is None else paths[:restart_after]
    for p in first:
        shutil.copy2(p, src)
    job = CorrelatorJob(spark, read_message_stream(spark, src, max_files_per_trigger=1), work,
                        lateness=dt.timedelta(seconds=30))
    job.run_available()
    if restart_after is not None:
        for p in paths[restart_after:]:
            shutil.copy2(p, src)
        job = CorrelatorJob(spark, read_message_stream(spark, src, max_files_per_trigger=1), work,
                            lateness=dt.timedelta(seconds=30))
        job.run_available()
    job.drain(AS_OF)
    return job, msgs


def test_stream_equals_batch_for_splits(spark, scratch):
    # The scenario table is far out of event-time order (every transaction starts at second 0),
    # so finer splits deliver some transactions after the watermark has passed them. Rows that
    # cannot be placed are reported, and only their transactions may differ from the batch.
    for n in (1, 4, 9):
        job, msgs = _run(spark, scratch, n)
        ev = decode_events(msgs, dedupe=False)
        touched = {r.transaction for r in job.dropped().collect()}
        batch = corr.correlate(ev, as_of=AS_OF).where(~F.col("transaction").isin(list(touched) or [""]))
        res = job.results().where(~F.col("transaction").isin(list(touched) or [""]))
        assert _closed(res) == _closed(batch)
        late = corr.late_events(ev, as_of=AS_OF).where(~F.col("transaction").isin(list(touched) or [""]))
        got = job.late_events().where(~F.col("transaction").isin(list(touched) or [""]))
        assert sorted(got.collect()) == sorted(late.collect())
        if n <= 4:
            assert not touched


def test_stream_in_time_order_equals_batch(spark, scratch):
    job, msgs = _run(spark, scratch, 9, by_time=True)
    ev = decode_events(msgs, dedupe=False)
    assert job.dropped().count() == 0
    assert _closed(job.results()) == _closed(corr.correlate(ev, as_of=AS_OF))
    assert sorted(job.late_events().collect()) == sorted(corr.late_events(ev, as_of=AS_OF).collect())


def test_stream_restart_loses_and_repeats_nothing(spark, scratch):
    job, msgs = _run(spark, scratch, 6, restart_after=3, by_time=True)
    batch = corr.correlate(decode_events(msgs, dedupe=False), as_of=AS_OF)
    res = job.results()
    assert job.dropped().count() == 0
    assert res.count() == res.select("transaction").distinct().count()
    assert _closed(res) == _closed(batch)


def _job(spark, scratch, batches, **options):
    """A job over made-up records, one file and micro-batch per list of (id, type, second, offset)."""
    src = os.path.join(scratch, "src")
    start = dt.datetime(2024, 3, 1)
    for i, batch in enumerate(batches):
        rows = [(None, f'{{"transaction": "{tx}", "log": "x"}}'.encode(), f"Events-{kind}", 0, offset,
                 start + dt.timedelta(seconds=second), 0, None) for tx, kind, second, offset in batch]
        part = os.path.join(scratch, f"part{i}")
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(part)
        os.makedirs(src, exist_ok=True)
        shutil.copy(glob.glob(os.path.join(part, "*.parquet"))[0], os.path.join(src, f"{i}.parquet"))
        os.utime(os.path.join(src, f"{i}.parquet"), (1_000_000 + i, 1_000_000 + i))
    return CorrelatorJob(spark, read_message_stream(spark, src, max_files_per_trigger=1),
                         os.path.join(scratch, "work"), **options)


def test_no_row_is_too_old_to_be_reported(spark, scratch):
    years = 3 * 365 * 86400
    job = _job(spark, scratch, [[("a", "TypeA", 0, 0)], [("b", "TypeA", 5000, 1)], [("b", "TypeB", 5001, 3)],
                                [("a", "TypeB", -years, 2), ("a", "TypeB", -years, 2)]])
    job.run_available()
    job.run_available()
    assert [(r.transaction, r.offset, r.reason) for r in job.dropped().collect()] == [
        ("a", 2, "behind_applied")]
    assert job.progress().where("source_index = 0").agg(F.sum("num_input_rows")).first()[0] == 5


def test_copies_of_a_late_record_are_reported_once(spark, scratch):
    late = ("a", "TypeB", 500, 1)
    job = _job(spark, scratch, [[("a", "TypeA", 0, 0), late, late], [("b", "TypeA", 9000, 2)], [late]])
    job.run_available()
    assert [(r.offset, r.reason) for r in job.late_events().collect()] == [(1, "after_gap")]


def test_processing_clock_expires_what_stays_open(spark, scratch):
    every = [("full", f"Type{c}", 0, i) for i, c in enumerate("ABCDE")]
    job = _job(spark, scratch, [[*every, ("part", "TypeA", 0, 9)]], time_mode="processing",
               spec=CorrelationSpec(ttl=dt.timedelta(seconds=5)))
    job.run_until_expired()
    assert sorted((r.transaction, r.status) for r in job.results().collect()) == [
        ("full", "complete"), ("part", "expired")]


def test_pending_transactions_are_not_emitted(spark, scratch):
    job, _ = _run(spark, scratch, 2)
    got = {r.transaction for r in job.results().collect()}
    assert "still_open" not in got and "open_at_boundary" not in got
    assert {"in_order", "omitted", "gap_over"} <= got


def test_many_transactions_share_few_states(spark, scratch):
    job = _job(spark, scratch, [[(f"t{i}", "TypeA", 0, i) for i in range(3000)]])
    states = [p["stateOperators"][0]["numRowsTotal"] for p in job.run_available().recentProgress]
    assert 0 < max(states) <= 1024
    assert job.open_transactions().count() == 3000
