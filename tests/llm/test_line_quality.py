import itertools
import os
import random

import numpy as np
import pytest

from evlink.llm.line_quality import FEATURES, LineModel, fit_lines, rate_documents, train_line_model
from tests.llm.helpers import corpus, documents, split, words


def by_hand(text):
    w = split(text)
    windows = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
    repeated = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(5)}
    lines = (text or "").split("\n")
    dup = sum(bool(split(x)) and x in lines[:i] for i, x in enumerate(lines))
    return (len(w), sum(map(len, w)), sum((text or "").count(c) for c in "#*$%&|<>"), dup, len(repeated))


def test_measures_equal_those_taken_by_hand(spark):
    rng = random.Random(4)
    texts = ["\n", "a\n", "\na\na", "a b\n a b\na b", "<x> | é#\né#", "a b c d e f a b c d e", None]
    texts += ["\n".join(rng.choice([words(rng, rng.randint(0, 9)), "x y", "", "a b c d e"]) for _ in range(rng.randint(1, 9)))
              for _ in range(60)]
    rows = [r for r in corpus(9) if len(r[1] or "") < 5000] + list(enumerate(texts, 1000))
    got = rate_documents(documents(spark, rows), fit_lines([])).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in got} == {i: by_hand(t) for i, t in rows}
    for r in got:
        assert r.base_failed == (r.n_words < 10 or 5 * r.n_repeat_words > r.n_words)
        assert r.kept == (not r.base_failed)


def test_decoding_equals_trying_every_labelling():
    rng = np.random.default_rng(1)
    model = LineModel(rng.normal(size=(len(FEATURES), 2)), rng.normal(size=(2, 2)))
    lengths = [3, 1, 6, 2, 6]
    first = np.concatenate([[0], np.cumsum(lengths)])
    x = rng.normal(size=(first[-1], len(FEATURES)))
    got, s = model.decode(x, first), x @ model.emission
    for a, b in zip(first[:-1], first[1:]):
        best = max(itertools.product((0, 1), repeat=b - a), key=lambda y: sum(s[a + i, c] for i, c in enumerate(y))
                   + sum(model.transition[c, d] for c, d in zip(y, y[1:])))
        assert tuple(got[a:b]) == best


def test_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    model = train_line_model(docs, labels.where("doc_id % 2 = 0"))
    rated = rate_documents(docs, model).join(labels.where("doc_id % 2 = 1"), "doc_id").where("n_words >= 10")
    rated = rated.where("quality = 0 or not base_failed")
    seen = {(r.quality, r.kept): r["count"] for r in rated.groupBy("quality", "kept").count().collect()}
    assert seen.get((1, False), 0) <= 0.002 * seen[1, True]
    assert seen.get((0, True), 0) <= 0.05 * seen[0, False]


def test_no_rows_and_no_labels(spark):
    docs = documents(spark, [])
    model = train_line_model(docs, spark.createDataFrame([(None, 1), (4, None)], "doc_id long, quality int"))
    assert rate_documents(docs, model).collect() == []
