import random

import numpy as np

from evlink.llm.token_counts import attribute, count_tokens
from evlink.llm.tokens import encoder, tokenizer_file
from tests.llm.helpers import corpus


def test_crossing_tokens_go_where_most_of_their_bytes_are():
    rng = np.random.default_rng(1)
    for _ in range(300):
        n = int(rng.integers(1, 40))
        starts = np.unique(np.r_[0, rng.integers(0, n, 8), n])
        fields = np.sort(np.r_[0, rng.integers(0, n + 1, 3), n])
        for t, field in enumerate(attribute(starts, fields)):
            held = [len(set(range(starts[t], starts[t + 1])) & set(range(a, b))) for a, b in zip(fields[:-1], fields[1:])]
            assert field == held.index(max(held))


def test_counts_add_up_to_whole_documents(spark):
    rng, e = random.Random(1), encoder(tokenizer_file())
    rows = [(i, rng.choice([None, "", "web", "\n"]), t, 3) for i, t in corpus(4)] + [(None, None, None, 3)] * 2
    got = count_tokens(spark.createDataFrame(rows, "doc_id long, source string, text string, n_tokens int"),
                       ["source", "text"], tokenizer_file()).collect()
    assert len(got) == len(rows)
    want = sorted((str(i), len(e.encode(f"{s or ''}\n{t or ''}"))) for i, s, t, _ in rows)
    assert sorted((str(r.doc_id), r.n_tokens) for r in got) == want
    assert all(r.n_tokens == r.source_tokens + r.text_tokens for r in got)
    alone = {i: len(e.encode(t or "")) for i, s, t, _ in rows if s == "web"}
    assert all(abs(r.text_tokens - alone[r.doc_id]) <= 1 for r in got if r.doc_id in alone)


def test_no_rows(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(df, ["text"], tokenizer_file()).collect() == []
