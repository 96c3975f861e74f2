import os
import random
import tempfile
import zlib
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from evlink.llm.queries import equal_shards
from evlink.llm.resharding import cheapest_transfers, reshard, rewrite_shards, write_affected_shards
from tests.llm.helpers import documents, odd_texts, words


def test_flow_is_the_cheapest_for_unit_sizes():
    rng = np.random.default_rng(1)
    for _ in range(30):
        cost = rng.integers(0, 9, (5, 5)).astype(float)
        flow = cheapest_transfers([1] * 5, [1] * 5, cost)
        assert flow.sum(axis=0).tolist() == flow.sum(axis=1).tolist() == [1] * 5
        assert (flow * cost).sum() == min(sum(cost[i, p[i]] for i in range(5)) for p in permutations(range(5)))


def test_flow_moves_only_what_is_too_much():
    sizes, room = [90, 10, 50, 0], [40, 40, 40, 30]
    flow = cheapest_transfers(sizes, room)
    assert flow.sum(axis=1).tolist() == sizes and flow.sum() - np.trace(flow) == 60
    with pytest.raises(ValueError):
        cheapest_transfers([5], [4])


def test_shards_become_equal_and_hold_every_document(spark):
    rng = random.Random(3)
    texts = [words(rng, rng.randint(1, 200)) for _ in range(900)] + odd_texts()[:9] + [words(rng, 30)] * 100
    rows = [*enumerate(texts), (3, texts[3]), (3, texts[3]), (None, "a"), (None, None)]
    placed = reshard(documents(spark, rows), F.pmod(F.crc32(F.coalesce("text", F.lit(""))), F.lit(5)), 5)
    got = write_affected_shards(placed, tempfile.mkdtemp(prefix="reshard-") + "/shards").collect()
    assert sorted(((r.doc_id, r.text) for r in got), key=repr) == sorted(rows, key=repr)
    sizes, slots = [0] * 5, [[] for _ in range(5)]
    for r in got:
        assert r.size == len((r.text or "").encode()) + 16
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert max(sizes) - min(sizes) < sum(sizes) / len(got)  # less than a document
    assert all(sorted(s) == list(range(len(s))) for s in slots)


def test_shards_that_keep_their_documents_are_not_written(spark, scratch):
    rows = [(i, "four") for i in range(9)]
    old = F.when(F.col("doc_id") < 4, 0).when(F.col("doc_id") < 6, 1).otherwise(2)
    got = rewrite_shards(reshard(documents(spark, rows), old, 3), scratch + "/shards")
    assert sorted((r.doc_id, r.text) for r in got.collect()) == rows
    assert {r.doc_id for r in got.where("shard = 2").collect()} == {6, 7, 8}
    assert sorted(f for f in os.listdir(scratch + "/shards") if f.startswith("shard=")) == ["shard=0", "shard=1"]


def test_the_job_reads_the_shards_it_wrote(spark, scratch):
    rng = random.Random(4)
    rows = [(i, words(rng, rng.randint(1, 60))) for i in range(300)]
    documents(spark, rows).write.parquet(scratch + "/documents.parquet")
    got = equal_shards(spark, scratch)
    assert any("/shard=" in f for f in got.inputFiles())
    assert sorted((r.doc_id, r.text_crc32) for r in got.collect()) == [(i, zlib.crc32(t.encode())) for i, t in rows]


def test_no_rows(spark):
    assert reshard(documents(spark, []), F.lit(0), 4).collect() == []
