import os
import random
from collections import Counter

import pytest

import corpus_pipeline
from corpus_pipeline import drop_near_duplicates, drop_repeated_passages, keep_good, mix, pack
from evlink.llm.tokens import encoder, tokenizer_file
from tests.llm.helpers import words

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, key double, row string, _range int"


def table(spark, rows):
    """Documents with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), 0.5, "r", 3) for i, t, s in rows], COLUMNS)


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: single ones, copies, repeated rows, and rows without text or id."""
    rng = random.Random(12)
    some = [(i, words(rng, rng.randint(60, 90)), rng.choice(["a", "b", None])) for i in range(40)]
    copies = [(100 + i, some[i][1], "b") for i in range(5)]
    odd = [(200, None, "a"), (201, "", "a"), (202, "one", None), (None, words(rng, 70), "a")]
    return some + copies + odd + some[:3] + odd[-1:]


def test_one_row_stays_of_near_duplicates_and_repeated_rows(spark, rows):
    got = drop_near_duplicates(spark, table(spark, rows), "")
    assert got.columns == table(spark, rows).columns
    assert Counter(r.doc_id for r in got.collect()) == Counter([*range(40), 200, 201, 202, None])
    # Nothing is left that the next stage would take for a repeated passage.
    cut = drop_repeated_passages(spark, got, "")
    assert cut.columns == got.columns
    assert sorted((str(r.doc_id), r.text, r.n_chars) for r in cut.collect()) == sorted(
        (str(r.doc_id), r.text or "", len(r.text or "")) for r in got.collect())


def test_repeated_passages_go_from_all_texts(spark, rows):
    passage = words(random.Random(5), 60)
    got = drop_repeated_passages(spark, table(spark, [(1, "x " + passage, "a"), (2, passage + " y", "a"), *rows[5:9]]), "")
    texts = {r.doc_id: r.text for r in got.collect()}
    assert texts[1].startswith("x") and len(texts[1]) < 5 and texts[2].endswith("y") and texts[5] == rows[5][1]


def test_short_texts_go_and_clean_ones_stay(spark, scratch, rows):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(scratch + "/labels.parquet")
    got = keep_good(spark, table(spark, rows), scratch)
    assert got.columns == table(spark, rows).columns
    assert Counter(r.doc_id for r in got.collect()) == Counter(i for i, t, _ in rows if t and len(t.split()) >= 10)


def test_the_mix_takes_each_document_once_or_twice(spark, rows):
    got = mix(spark, table(spark, rows), "")
    assert got.columns == table(spark, rows).columns
    before, after = (Counter(i for i, *_ in some) for some in (rows, [tuple(r) for r in got.collect()]))
    assert before.keys() == after.keys() and all(before[i] <= after[i] <= 2 * before[i] for i in before)


def test_packing_keeps_all_tokens(spark, rows):
    got = pack(spark, table(spark, rows), "").collect()
    assert sum(r.length for r in got) == sum(len(encoder(tokenizer_file()).encode(t or "")) + 1 for _, t, _ in rows)


def test_no_documents(spark, scratch):
    empty = table(spark, []).drop("key", "row", "_range")
    empty.write.parquet(scratch + "/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(scratch + "/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []


def test_a_whole_run(spark):
    got = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert got.count() > 0 and got.where("length > 2048").isEmpty()
