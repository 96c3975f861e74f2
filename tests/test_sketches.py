import math
from collections import Counter

from pyspark.sql import functions as F

from evlink.operators.audits import approx_latency_quantiles
from evlink.operators.sketches import heavy_hitters, sample_by


def test_heavy_hitters_guarantees(spark):
    # Made-up skewed keys: one key with 30% of rows, a few around the threshold, a long tail.
    rows = [("hot",)] * 3000 + [("warm",)] * 120 + [("edge",)] * 95 + [("cool",)] * 80
    rows += [(f"k{i}",) for i in range(6705)]
    df = spark.createDataFrame(rows, "k string").repartition(7)
    n = len(rows)
    got = {r.k: r.approx_events for r in heavy_hitters(df, "k", 0.01, 0.001).collect()}
    exact = Counter(r[0] for r in rows)
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.009 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.001 * n


def test_sample_by_keeps_rows_unchanged(spark):
    df = spark.range(20000).withColumn("s", F.when(F.col("id") % 3 == 0, "a").otherwise("b"))
    sample = sample_by(df, "s", ["a", "b"], 0.01, seed=3)
    assert sample.exceptAll(df).count() == 0
    for s, m in (("a", 6667), ("b", 13333)):
        k = sample.where(F.col("s") == s).count()
        assert abs(k - 0.01 * m) <= 4 * math.sqrt(0.01 * m)


def test_latency_quantile_ranks(spark):
    vals = [int(x) for x in range(1, 5001)]
    df = spark.createDataFrame([(v,) for v in vals], "latency_ms long")
    q = {r.quantile: r.latency_ms for r in approx_latency_quantiles(df).collect()}
    n = len(vals)
    for p, v in q.items():
        rank = sorted(vals).index(v) + 1
        assert abs(rank - p * n) <= 0.01 * n


def test_latency_quantiles_empty(spark):
    df = spark.createDataFrame([], "latency_ms long")
    rows = approx_latency_quantiles(df).collect()
    assert sorted(r.quantile for r in rows) == [0.5, 0.9, 0.99]
    assert all(r.latency_ms is None for r in rows)
