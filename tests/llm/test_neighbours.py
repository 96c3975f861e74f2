import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from evlink.llm.neighbours import nearest


def brute_force(rows, k):
    usable = [(i, np.array(v, float)) for i, v in rows if i is not None and v is not None and None not in v
              and np.isfinite(v).all() and np.any(v)]
    for q, x in usable:
        if q % 20 == 0:
            found = sorted((-float(np.dot(x, y)), i) for i, y in usable if i != q and len(x) == len(y))[:k]
            yield q, [(i, -s) for s, i in found]


def test_recall_and_scores(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet")
    vectors = spark.read.parquet(path)
    rows = [(r.vec_id, r.embedding) for r in vectors.collect()]
    got = {}
    for r in nearest(vectors, F.col("vec_id") % 20 == 0, block_rows=700, block_queries=60).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = total = 0
    want = dict(brute_force(rows, 20))
    assert got.keys() == want.keys()
    for q, found in want.items():
        exact = dict(found)
        hits += len(exact.keys() & dict(got[q]).keys())
        total += len(found)
        assert all(s == pytest.approx(exact[i], abs=1e-12) for i, s in got[q] if i in exact)
    assert hits >= 0.97 * total


def test_odd_vectors(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(0, [1.0, 0.0]), (1, [0.0, 0.0]), (2, None), (3, [1.0, None]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [2.0, 1.0]),
            (8, [2.0, 5.0]), (7, [2.0, 3.0]), (None, [9.0, 9.0]), (20, [1.0, 1.0, 1.0]), (21, [1.0, 2.0, 3.0]), (40, []), (60, [4.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    assert list(map(tuple, got)) == [(0, 1, 6, 2.0), (0, 2, 7, 2.0), (0, 3, 8, 2.0), (20, 1, 21, 6.0)]
    assert nearest(df.limit(0), F.col("vec_id") % 20 == 0).collect() == []
