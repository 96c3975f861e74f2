import gzip
import hashlib
import os
import random

import pytest

from evlink.llm.hot_keys import join_groups
from evlink.llm.warc import CAPTURES, page_captures, read_archives, records, records_per_archive, resolve_revisits, write_archives
from pyspark.sql import functions as F

# The pages below are made up for these tests.
TEXTS = [None, "", "x", "é" * 499, "é" * 500, "a\r\n\r\nWARC/1.1\r\n\r\n" * 90, "b" * 5000, "c" * 1000, "short\r\n\r\n"]


def pages(spark, rows):
    return spark.createDataFrame([(i, u, h, 1, "y") for i, u, h in rows],
                                 "page_id long, url string, html string, id int, payload string")


def test_pages_survive_the_archives_and_equal_ones_are_kept_once(spark, scratch):
    rng = random.Random(3)
    rows = [(i * 7 - 90, rng.choice([None, "http://a.example/é\r\nb"]), rng.choice(TEXTS)) for i in range(200)]
    rows += [(None, "u", TEXTS[6]), (None, "u", "only here" * 200), (2**62, "u", "z"), rows[0]]
    write_archives(resolve_revisits(page_captures(pages(spark, rows))), scratch + "/a", 9)
    assert len([f for f in os.listdir(scratch + "/a") if f.startswith("part")]) > 4
    got = read_archives(spark, scratch + "/a").collect()
    keeper = {}
    for i, _, h in rows:
        if i is not None:
            keeper[h or ""] = max(i, keeper.get(h or "", i))
    want = []
    for i, u, h in rows:
        p = (h or "").encode()
        refers = keeper.get(h or "") if len(p) >= 1000 and keeper.get(h or "") != i else None
        want.append((i, (u or "about:blank").replace("\r\n", ""), len(p), hashlib.sha1(p).hexdigest(), refers,
                     None if refers is not None else p))
    assert sorted(map(repr, want)) == sorted(
        repr((r.id, r.url, r.payload_bytes, r.payload_digest, r.refers_to, r.payload if r.payload is None else bytes(r.payload))) for r in got)


def test_archives_merge(spark, scratch):
    """Payloads are moved to the largest id over both archives; a lone revisit keeps its reference."""
    long = "m" * 2000
    for name, ids in ("a", [1, 2, 5]), ("b", [3, 9]):
        write_archives(resolve_revisits(page_captures(pages(spark, [(i, "u", long) for i in ids]))), f"{scratch}/{name}", 100)
    both = read_archives(spark, scratch + "/a").union(read_archives(spark, scratch + "/b"))
    merged = {r.id: (r.refers_to, r.payload) for r in resolve_revisits(both).collect()}
    assert merged == {1: (9, None), 2: (9, None), 3: (9, None), 5: (9, None), 9: (None, long.encode())}
    lone = read_archives(spark, scratch + "/a").where("id < 5")
    assert [r.refers_to for r in resolve_revisits(lone).collect()] == [5, 5]


def test_any_bytes_and_gzipped_archives(spark, scratch):
    payload = bytes(range(256)) * 10
    df = spark.createDataFrame([(1, "u", None, payload, len(payload), hashlib.sha1(payload).hexdigest(), None)],
                               CAPTURES)
    write_archives(df, scratch + "/a", 100, compression="none")
    name = max((f for f in os.listdir(scratch + "/a") if f.startswith("part")), key=lambda f: os.path.getsize(f"{scratch}/a/{f}"))
    with open(f"{scratch}/a/{name}", "rb") as f:
        plain = f.read()
    assert [b.endswith(payload) for _, b in records(gzip.compress(plain) + gzip.compress(plain))] == [True, True]
    with pytest.raises(ValueError, match="breaks off"):
        list(records(plain[:-3]))
    assert bytes(read_archives(spark, scratch + "/a").first().payload) == payload
    os.makedirs(scratch + "/b")
    with open(scratch + "/b/damaged.warc", "wb") as f:
        f.write(plain.replace(b"\x07\x08\x09", b"\x07\x07\x09"))
    with pytest.raises(Exception, match="does not match its digest"):
        read_archives(spark, scratch + "/b").collect()


def test_no_pages(spark, scratch):
    write_archives(resolve_revisits(page_captures(pages(spark, []))), scratch + "/a", records_per_archive(page_captures(pages(spark, []))))
    assert read_archives(spark, scratch + "/a").collect() == []


def test_hot_keys_join_like_others(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("k"), "id")
    groups = rows.where("k <> '5'").groupBy("k").agg(F.count("*").alias("n"), F.min("id").alias("least"))
    got = join_groups(rows, groups, "k", "n", F.col("id"))
    assert got.columns == ["k", "id", "least"] and got.count() == 4999
    assert got.where("(k = 'hot' and least = 0) or least = id").count() == 4999
