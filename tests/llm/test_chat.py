import hashlib
import random

import numpy as np

from evlink.llm.chat import encode, escape, format_conversations, parse, read_back, render, unescape
from evlink.llm.tokens import encoder, tokenizer_file

PARTS = ["\\", "<|", "|>", "<", "|", "end", "<|end|>", "<|text|>", "turn", " ", "\n", "é", "👍", "assistant", "<\\|", "!"]


def invented(rng):
    return "".join(rng.choice(PARTS) for _ in range(rng.randint(0, 8)))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_any_text_survives_rendering_and_encoding():
    rng, path = random.Random(1), tokenizer_file()
    for _ in range(3000):
        turns = [(invented(rng), invented(rng)) for _ in range(rng.randint(0, 3))]
        assert parse(render(turns)) == turns and all(unescape(escape(t)) == t for _, t in turns)
        ids, starts = encode(render(turns), path)
        assert len(starts) == len(ids) + 1 and starts[-1] == len(render(turns).encode())
        assert np.all(np.diff(starts) > 0) and len(encoder(path).id_bytes) > 0


def test_conversations_are_read_back_whole(spark):
    rng = random.Random(2)  # the turns below are made up for this test
    rows = [(c, t, rng.choice(["user", "assistant", "system", None]), rng.choice([None, invented(rng), invented(rng)]), 1)
            for c in [None, *range(40)] for t in range(rng.randint(1, 6))]
    rows += rows[:9] + [(77, None, "assistant", "x", 1), (77, 1, "assistant", "", 1)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, ids int")
    got = {r.conv_id: r for r in read_back(format_conversations(df, tokenizer_file()), tokenizer_file()).collect()}
    by_conversation = {}
    for r in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", (r[3] or "").encode())):
        by_conversation.setdefault(r[0], []).append((r[2] or "", r[3] or ""))
    assert got.keys() == by_conversation.keys()
    for conv, turns in by_conversation.items():
        learned = "".join(t for role, t in turns if role == "assistant")
        assert tuple(got[conv])[1:] == (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned),
                                        sha(learned), len(render(turns)))


def test_no_rows(spark):
    df = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert format_conversations(df, tokenizer_file()).collect() == []
