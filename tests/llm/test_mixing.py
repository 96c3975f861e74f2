import random

import pytest

from evlink.llm.mixing import cycling_weights, mix_sources, repeat_by_mix
from tests.llm.helpers import split, words


def table(spark, seed, sources):
    rng = random.Random(seed)
    rows = [(i, rng.choice([None, "", words(rng, rng.randint(1, 40))]), rng.choice(sources), 7) for i in range(300)]
    rows += [(1000 + i, words(rng, 30), sources[0], 7) for i in range(200)] + [(5000, None, "null texts only", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int"), rows


def shared(sizes, weights, total, most):
    """Targets by capping and sharing the excess again until no source is above its cap."""
    targets, free = {}, set(sizes)
    budget = total * sum(sizes.values())
    while True:
        rest = budget - sum(targets.values())
        level = rest / sum(weights[s] for s in free)
        over = [s for s in free if level * weights[s] > most * sizes[s]]
        if not over:
            return targets | {s: level * weights[s] for s in free}
        targets |= {s: most * sizes[s] for s in over}
        free -= set(over)


@pytest.mark.parametrize("seed", [1, 2])
def test_targets_are_shared_by_weight_and_met_exactly(spark, seed):
    df, rows = table(spark, seed, ["src2", "src10", "é", None, "a"])
    got = mix_sources(df, cycling_weights(3, 1, 2)).collect()
    source = {r[0]: r[2] for r in rows}
    sizes = {}
    for i, text, s, _ in rows:
        sizes[s] = sizes.get(s, 0) + len(split(text))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = shared(sizes, {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}, 1.5, 2)
    taken = dict.fromkeys(sizes, 0)
    texts = {r[0]: r[1] for r in rows}
    assert len(got) == len(rows)
    for r in got:
        s = source[r.doc_id]
        assert (r.size, r.source_size) == (len(split(texts[r.doc_id])), sizes[s])
        assert r.target == pytest.approx(want[s]) and 0 <= r.taken <= 2 * r.size
        taken[s] += r.taken
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in sizes)
    assert sorted(got) == sorted(mix_sources(df.repartition(5), cycling_weights(3, 1, 2)).collect())


def test_every_source_at_least_once(spark):
    df, rows = table(spark, 3, ["b", "a", "c"])
    got = mix_sources(df, cycling_weights(3, 1, 2), least=1.0).collect()
    assert all(r.taken >= r.size for r in got)
    assert sum(r.taken for r in got) == pytest.approx(1.5 * sum(r.size for r in got), abs=2)


def test_no_rows(spark):
    df, _ = table(spark, 3, ["b"])
    assert mix_sources(df.limit(0), cycling_weights(1)).collect() == []
    assert [r.taken for r in mix_sources(df.where("text is null"), cycling_weights(1)).collect()[:3]] == [0, 0, 0]


def test_documents_are_repeated_as_the_mix_takes_them(spark):
    df, _ = table(spark, 5, ["b", "a", None])
    mix = mix_sources(df, cycling_weights(3, 1, 2), least=1.0)
    got = repeat_by_mix(df, mix)
    assert got.columns == df.columns
    times = {r.doc_id: max(1, -(-r.taken // max(r.size, 1))) for r in mix.collect()}
    assert {r.doc_id: r["count"] for r in got.groupBy("doc_id").count().collect()} == times
