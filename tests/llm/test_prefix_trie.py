import hashlib
import random

import pytest

from evlink.llm.prefix_trie import prefix_trie


def expected(turns, more):
    """The trie by plain enumeration of all prefixes."""
    convs = {i: [] for i in more}
    for c, t, r, x in sorted(turns, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if c is not None:
            convs.setdefault(c, []).append((r or "", x or ""))
    members = {}
    for c, seq in convs.items():
        for d in range(len(seq) + 1):
            members.setdefault(tuple(seq[:d]), []).append(c)
    children = {}
    for p in members:
        if p:
            children.setdefault(p[:-1], []).append(p)
    saved = {p: (len(m) - 1) * len(p[-1][1]) if p else 0 for p, m in members.items()}
    leaves = {p: int(p not in children) for p in members}
    for p in sorted(members, key=len, reverse=True):
        if p:
            saved[p[:-1]] += saved[p]
            leaves[p[:-1]] += leaves[p]
    out = []
    for p, m in members.items():
        ends = ",".join(str(c) for c in sorted(m) if len(convs[c]) == len(p))
        out.append((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children.get(p, [])), leaves[p],
                    saved[p], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("block_bits", [1, 2, 12])
def test_equals_plain_enumeration(spark, block_bits):
    rng = random.Random(block_bits)  # the turns are made up for this test
    turns = []
    for c in [*range(-3, 60), 2**50, 5000]:
        start = rng.choice([[], ["a"], ["a", "é", "b"], ["b"] * 9, ["a"] * 21])
        texts = start + [rng.choice(["a", "b", "cc", None]) for _ in range(rng.randint(0, 4))]
        turns += [(c, rng.choice([i, i * 3000]) if c == 5000 else i, rng.choice(["user", "user", None]) if c % 5 == 0 else "user", x)
                  for i, x in enumerate(texts)]
    turns += [(7, None, None, None), (7, 0, "user", "a"), (8, 1, "ab", "c"), (8, 1, "a", "bc"), (None, 0, "user", "x"), turns[0]]
    more = [-9, 3, 99]
    rng.shuffle(turns)
    df = spark.createDataFrame([(*t, 1, "x") for t in turns], "conv_id long, turn long, role string, text string, depth int, name string")
    ids = spark.createDataFrame([(i,) for i in [*more, None, -9]], "conv_id long")
    got = prefix_trie(df, ids, block_bits).collect()
    assert sorted([tuple(r) for r in got], key=repr) == expected(turns, more)


def test_conversations_spread_over_many_partitions(spark):
    turns = [(c, i, "user", x) for c in range(40) for i, x in enumerate(["a", "bb", "c" * (c % 3), "d", str(c % 7)])]  # made up
    options = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "7"}
    before = {k: spark.conf.get(k) for k in options}
    try:
        for k, v in options.items():
            spark.conf.set(k, v)
        got = prefix_trie(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted([tuple(r) for r in got], key=repr) == expected(turns, [])


def test_no_conversations(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(df).collect() == []
