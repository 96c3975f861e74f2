import random

import pytest

from evlink.llm.graph import connected_components
from evlink.llm.near_duplicates import near_duplicates, trees_needed
from tests.llm.helpers import corpus, documents, edited, split, words


def brute_force(rows, size):
    sets = {}
    for i, text in rows:
        w = split("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[i] = {tuple(w[k:k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for x in ids:
        for y in ids:
            both = len(sets[x] & sets[y])
            if x < y and both and 100 * both >= 80 * len(sets[x] | sets[y]):
                a, b = find(x), find(y)
                root[max(a, b)] = min(a, b)
    return sorted((i, len(sets[i]), find(i), find(i) == i) for i in ids)


def found(spark, rows, **options):
    return sorted(map(tuple, near_duplicates(documents(spark, rows), **options).collect()))


@pytest.mark.parametrize("size", [2, 5])
def test_equals_comparing_all_pairs(spark, size):
    rows = corpus(size)
    assert found(spark, rows, shingle_words=size) == brute_force(rows, size)


def test_trees_find_what_comparing_all_pairs_finds(spark):
    rows = corpus(3, groups=40, singles=200)
    assert found(spark, rows, shingle_words=2, node_rows=8, trees=12) == brute_force(rows, 2)


def test_deeper_trees_are_more():
    assert [trees_needed(d, 0.8, 0.999) for d in (1, 2, 4, 6)] == [5, 8, 15, 25]


def test_pairs_among_many_texts_of_one_template_are_found(spark):
    rng, rows = random.Random(9), []
    template = words(rng, 67)
    for _ in range(250):
        own = (template + " " + words(rng, 34)).split(" ")
        rows += [" ".join(own), " ".join(own[:80] + words(rng, 10).split(" ") + own[90:])]  # shares 80%
    got = {i: component for i, _, component, _ in found(spark, list(enumerate(rows)), shingle_words=2, node_rows=8, trees=1)}
    assert all(got[i] == got[i + 1] for i in range(0, 500, 2))


def test_large_groups_are_confirmed_in_blocks(spark):
    rng = random.Random(5)
    base = words(rng, 60)
    rows = list(enumerate(edited(rng, base, rng.randint(0, 7)) for _ in range(150)))
    rows += [(1000 + i, t) for i, t in corpus(6, groups=3)]
    assert found(spark, rows, shingle_words=2, block_shingles=700) == brute_force(rows, 2)


def test_a_large_family_of_rarely_linked_texts(spark):
    rng, rows = random.Random(11), []
    template = words(rng, 50).split(" ")
    for _ in range(220):
        own = template + words(rng, 12).split(" ")
        rows.append(" ".join(own))
        if rng.random() < 0.1:
            rows.append(" ".join(own[:-1] + ["other"]))
    rows = list(enumerate(rows))
    assert found(spark, rows, shingle_words=2, block_shingles=600, node_rows=32) == brute_force(rows, 2)


def test_links_inside_a_node_that_stays_large(spark):
    rng, rows = random.Random(13), []
    template = words(rng, 60).split(" ")
    for _ in range(150):
        own = template + words(rng, 12).split(" ")
        rows += [" ".join(own), " ".join(own[:-1] + ["other"])]
    rows = list(enumerate(rows))
    assert found(spark, rows, shingle_words=2, block_shingles=900, node_rows=8, max_depth=1) == brute_force(rows, 2)


def test_no_rows_and_missing_ids(spark):
    assert found(spark, []) == []
    got = near_duplicates(documents(spark, [(None, "a b"), (None, "a b"), (3, "a b"), (3, "a b")])).collect()
    assert sorted(map(str, (tuple(r) for r in got))) == [
        "(3, 1, 3, True)", "(3, 1, 3, True)", "(None, 1, None, True)", "(None, 1, None, True)"]


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, 3), (3, 7), (9, 9), (5, 7)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert sorted(map(tuple, got.collect())) == sorted(
        [(i, 100) for i in range(100, 161)] + [(3, 3), (5, 3), (7, 3)])
