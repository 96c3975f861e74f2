import random
from collections import Counter

import pytest

from evlink.llm.repeats import without_repeats
from tests.llm.helpers import corpus, documents, edited, words


def by_hand(rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[k:k + length] for _, t in texts for k in range(len(t) - length + 1))
    for i, t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if seen[t[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        edges = [k for k in range(len(t) + 1) if (gone[k] if k < len(t) else 0) != (gone[k - 1] if k else 0)]
        yield i, len(t), list(zip(edges[0::2], edges[1::2])), bytes(c for c, g in zip(t, gone) if not g)


@pytest.mark.parametrize("length,shard", [(64, 2_000_000), (200, 3000), (200, 2_000_000)])
def test_equals_looking_up_every_string(spark, length, shard):
    rng = random.Random(length)
    passage = words(rng, 60)
    rows = [r for r in corpus(length + 1, groups=8, copies=5, singles=20)]
    texts = [words(rng, 20) + passage + words(rng, k) + passage[:length + k - 3] for k in range(8)]
    texts += ["ab" * 300, "x" * 900, passage[:length], words(rng, 80)[:length], edited(rng, passage * 3, 4)]
    rows += list(enumerate(texts, 1000))
    got = without_repeats(documents(spark, rows), length, shard_bytes=shard).collect()
    got = {r.doc_id: (r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in got}
    for want in by_hand(rows, length):
        assert got[want[0]] == want


def test_parts_of_a_very_long_text(spark):
    rng = random.Random(8)
    rows = [(i, words(rng, 700)) for i in range(3)]
    rows.append((9, rows[0][1][500:2600] + rows[1][1][100:420]))
    got = {r.doc_id: bytes(r.kept) for r in without_repeats(documents(spark, rows), 200, part_bytes=900).collect()}
    assert got == {i: kept for i, _, _, kept in by_hand(rows, 200)}


def test_repeated_rows_and_no_rows(spark):
    text = words(random.Random(1), 100)
    got = without_repeats(documents(spark, [(1, text), (1, text), (None, None)])).collect()
    assert sorted(bytes(r.kept) for r in got) == [b"", b"", b""]
    assert without_repeats(documents(spark, [])).collect() == []


def test_text_and_other_columns_are_carried(spark):
    text = "é" * 150
    rows = [(1, "aé" + text), (2, "bb" + text + "c"), (3, None)]
    got = without_repeats(documents(spark, rows), carry=["source", "doc"], as_text=True).collect()
    assert sorted((r.doc_id, r.kept, r.row.source, r.row.doc) for r in got) == [
        (1, "a", "s", 1.5), (2, "bbc", "s", 1.5), (3, "", "s", 1.5)]


def test_texts_are_shuffled_once(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        got = without_repeats(documents(spark, corpus(3)))
        got.collect()
        plan = got._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set(key, before)
    assert "ReusedExchange" in plan, plan
