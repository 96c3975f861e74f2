"""Arrival orders and waits of a few made-up transactions, against plain enumeration."""

import random
from collections import Counter
from datetime import datetime, timedelta, timezone
from itertools import combinations

import pytest

from evlink.operators.orders import frequent_orders
from evlink.operators.waits import resume_survival

START = datetime(2024, 1, 1, tzinfo=timezone.utc)
DDL = "transaction string, event_type string, log string, ts timestamp, topic string, partition int, offset long"


def events(spark, sequences, end=100_000):
    """Each sequence is a list of (type letter, seconds); a lone event sets the end of the data."""
    rows = [(f"t{i}", f"Type{t}", "x", START + timedelta(seconds=s), f"Events-Type{t}", 0, 100 * i + k)
            for i, seq in enumerate(sequences) for k, (t, s) in enumerate(seq)]
    return spark.createDataFrame(rows + rows[:3] + [("end", "TypeA", "x", START + timedelta(seconds=end), "Events-TypeA", 0, -1)], DDL)


@pytest.fixture(scope="module")
def sequences():
    rng, out = random.Random(2), []
    for _ in range(60):
        order = "".join(rng.sample("ABCDE", 5)) if rng.random() < 0.4 else rng.choice(["ABCDE", "ABBCDE", "BACA"])
        at, seq = rng.random(), []
        for t in order:
            seq.append((t, round(at, 3)))
            at += rng.choice([1, 2.0005, 7, 121])
        out.append(seq)
    return out


def accepted(seq):
    out = seq[:1]
    for before, now in zip(seq, seq[1:]):
        if now[1] - before[1] > 120 or {t for t, _ in out} == set("ABCDE"):
            break
        out.append(now)
    return "".join(t for t, _ in out)


def test_orders_equal_counting_all_subsequences(spark, sequences):
    counts = Counter()
    for seq in sequences:
        s = accepted(seq)
        counts.update({"".join(c) for n in range(2, len(s) + 1) for c in combinations(s, n)})
    want = {(">".join(f"Type{t}" for t in p), len(p), n) for p, n in counts.items() if 100 * n >= 5 * len(sequences)}
    got = frequent_orders(events(spark, sequences)).collect()
    assert {(r.pattern, r.n_types, r.n_transactions) for r in got} == want and len(got) == len(want)
    assert all(r.share == r.n_transactions / len(sequences) for r in got)


def test_survival_equals_the_product_over_all_waits(spark, sequences):
    end, waits = 100_000, []
    for seq in [*sequences, [("A", 100_000)]]:
        us = [round(s * 1e6) for _, s in seq]
        for i in range(len(seq)):
            if {t for t, _ in seq[:i + 1]} != set("ABCDE"):
                waits.append(((us[i + 1] - us[i]) // 1000, True) if i + 1 < len(seq) else ((end * 10**6 - us[i]) // 1000, False))
    share, want = 1.0, []
    for w in sorted({w for w, resumed in waits if resumed}):
        n, risk = sum(x == (w, True) for x in waits), sum(x[0] >= w for x in waits)
        share *= 1 - n / risk
        want.append((w, n, risk, round(share, 9)))
    got = resume_survival(events(spark, sequences)).orderBy("wait_ms").collect()
    assert [(r.wait_ms, r.n_resumed, r.n_at_risk, round(r.survival, 9)) for r in got] == want


def test_no_events(spark):
    none = spark.createDataFrame([], DDL)
    assert frequent_orders(none).collect() == [] and resume_survival(none).collect() == []
