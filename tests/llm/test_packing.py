import random

import numpy as np
from tokenizers import Tokenizer

from evlink.llm.packing import assign, pack_documents
from evlink.llm.tokens import encoder, tokenizer_file
from tests.llm.helpers import corpus, documents


def reference():
    t = Tokenizer.from_file(tokenizer_file())
    return lambda text: t.encode(text, add_special_tokens=False).ids


def test_ids_equal_the_tokenizers_library():
    rng, encode, fast = random.Random(2), reference(), encoder(tokenizer_file())
    parts = [" ", "  ", "\n", "\t", "\r", "a", "b", "'s", "é", "ß", "1", "2.", "!", "|", "<|endoftext|>", " ", "\x85", "\x00", "漢", "👍"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 9)))
        assert fast.encode(text).tolist() == encode(text)
        assert fast.id_bytes[fast.encode(text)].sum() == len(text.encode())


def check_sequences(pieces, capacity):
    filled = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled.get(p["sequence_id"], 0) and p["length"] > 0
        filled[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(filled.values()) <= capacity
    return filled


def test_round_trip(spark):
    rows, encode = corpus(3), reference()
    got = [r.asDict() for r in pack_documents(documents(spark, rows).coalesce(1), tokenizer_file(), capacity=256,
                                              pool_tokens=3000).collect()]
    filled = check_sequences(got, 256)
    assert sum(filled.values()) > 0.9 * 256 * len(filled)
    texts = {}
    for p in sorted(got, key=lambda p: p["start"]):
        assert len(texts.setdefault(p["doc_id"], [])) == p["start"] and len(p["ids"]) == 4 * p["length"]
        texts[p["doc_id"]] += np.frombuffer(p["ids"], "<u4").tolist()
    assert texts == {i: encode(t or "") + [1] for i, t in rows}
    assert all(p["doc_tokens"] == len(texts[p["doc_id"]]) for p in got)


def test_costs_are_balanced_and_gaps_filled():
    rng = random.Random(1)
    lengths = [min(8000, int(rng.lognormvariate(5.5, 1))) + 1 for _ in range(5000)]
    pieces, sequences = assign(lengths, 2048, 1, 1 / 2048)
    assert sequences == -(-sum(n % 2048 for n in lengths) // 2048) + sum(n // 2048 for n in lengths)
    costs = np.zeros(sequences)
    for d, start, n, s, _ in pieces:
        costs[s] += n + n * n / 2048
    shared = costs[sum(n // 2048 for n in lengths):]
    assert shared.std() < 0.2 * shared.mean()


def test_no_rows(spark):
    assert pack_documents(documents(spark, []), tokenizer_file()).collect() == []
    got = pack_documents(documents(spark, [(None, None), (4, ""), (4, "")]).coalesce(1), tokenizer_file()).collect()
    assert sorted((str(r.doc_id), r.doc_tokens) for r in got) == [("4", 1), ("4", 1), ("None", 1)]
