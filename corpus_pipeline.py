"""From raw documents to packed training sequences.

Each stage takes what the one before it kept: good documents, one of each group of near
duplicates, without passages that repeat across documents, mixed by source, and packed.
``run`` writes each stage's documents to the shared checkpoint folder and reads them back for
the next, so no stage repeats the work of an earlier one after an executor is lost.

All stages take any further columns along, whatever their names, and accept tables without rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlink.llm.line_quality import keep_good_documents, train_line_model
from evlink.llm.mixing import cycling_weights, mix_sources, repeat_by_mix
from evlink.llm.near_duplicates import near_duplicates
from evlink.llm.packing import pack_documents
from evlink.llm.queries import read
from evlink.llm.repeats import without_repeats
from evlink.llm.tokens import tokenizer_file
from evlink.session import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of ten words or more that are mostly content. A null text has no words, so it goes;
    repeated rows are judged alike. Without any labelled document the model keeps all that are long enough."""
    return keep_good_documents(docs, train_line_model(docs, read(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of the smallest id of each group that shares 80% of its five-word shingles.

    Of rows that share an id, one stays. Documents without words are like no other and all stay, and
    so do rows without an id, but for exact copies of these."""
    marks = (near_duplicates(docs).groupBy(F.col("doc_id").alias("_id"))
             .agg(F.min("kept").alias("_kept"), (F.count("*") > 1).alias("_repeated"))
             .where("not _kept or _repeated").checkpoint())
    marked = docs.join(marks, F.col("doc_id").eqNullSafe(F.col("_id")), "left").where(F.coalesce("_kept", F.lit(True)))
    repeated = marked.where("_repeated").select(*docs.columns)
    return (marked.where("_repeated is null").select(*docs.columns)
            .union(repeated.where("doc_id is not null").dropDuplicates(["doc_id"]))
            .union(repeated.where("doc_id is null").dropDuplicates(["text"])))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the 200-byte strings that occur more than once; ``n_chars`` follows.
    A null text becomes empty. Rows that repeat a long text lose it, so they are dropped before."""
    cut = without_repeats(docs, carry=docs.columns, as_text=True)
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return cut.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Half as many words again, by source in the proportions 3 : 1 : 2, each document at least once
    and at most twice. Repeated rows count one by one, and documents without words are taken once."""
    return repeat_by_mix(docs, mix_sources(docs, cycling_weights(3, 1, 2), least=1.0))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens. Null and empty texts are an end token alone."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    folder = new_work_dir(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
