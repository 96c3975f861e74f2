import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from evlink.llm.lexical import mask_groups, search
from tests.llm.helpers import corpus, documents

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def expected(docs, items, top):
    """Scores of all pairs."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n, length = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    queries = {}
    for i, t in items:
        queries.setdefault(i, []).extend(terms(t))
    out = []
    for item, query in queries.items():
        scored = []
        for i, c in counts:
            m = 100 - 75 + 75 * sum(c.values()) * n // length
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in query)
            if s > 0 and i is not None:
                scored.append((-s, i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("block_terms,cells", [(20_000, 40_000_000), (30, 1)])
def test_equals_scoring_all_pairs(spark, block_terms, cells):
    rng = random.Random(8)
    docs = corpus(4, groups=20, copies=8, singles=700) + [(None, "the on"), (3, "the THE é-É x9")]
    items = [(i, t) for i, t in enumerate(rng.choice(docs)[1] for _ in range(40))]
    items += [(3, "the on"), (None, "in the"), (-5, "absent"), (50, " ".join(f"w{i}" for i in range(90)) + " the on in st")]
    queries = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc string")
    got = search(documents(spark, docs), queries, top=10, block_terms=block_terms, bitmap_cells=cells)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted([tuple(r) for r in got.collect()], key=repr) == expected(docs, items, 10)


def test_masks_come_by_falling_bound():
    present = np.array([[1, 0, 1, 0, 0], [1, 1, 1, 0, 1]], bool)
    bound, ends, order = mask_groups(np.packbits(present, axis=1), 5, np.array([5, 7]))
    assert bound.tolist() == [12, 7] and ends.tolist() == [2, 4] and order.tolist() == [0, 2, 1, 4]


def test_no_rows(spark):
    some = documents(spark, [(1, "a")])
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(some.where("doc_id = 2"), queries).collect() == []
    assert search(some, queries.where("item_id = 2")).collect() == []
    assert [r.doc_id for r in search(some, queries).collect()] == [1]
