"""Jobs over the tables of one data folder: each applies one operator to its whole table and
returns a digest of the result that is easy to compare between runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlink.llm.lexical import search
from evlink.llm.licenses import find_licenses
from evlink.llm.line_quality import rate_documents, train_line_model
from evlink.llm.mixing import cycling_weights, mix_sources
from evlink.llm.near_duplicates import near_duplicates
from evlink.llm.neighbours import nearest
from evlink.llm.packing import pack_documents
from evlink.llm.repeats import without_repeats
from evlink.llm.resharding import reshard, rewrite_shards
from evlink.llm.token_counts import count_tokens
from evlink.llm.tokens import tokenizer_file
from evlink.llm.warc import page_captures, read_archives, records_per_archive, resolve_revisits, write_archives
from evlink.session import new_work_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their pairs of neighbouring words."""
    return near_duplicates(read(spark, folder, "documents"), shingle_words=2)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict per document, from a line model fitted to the labelled ones."""
    documents = read(spark, folder, "documents")
    return rate_documents(documents, train_line_model(documents, read(spark, folder, "labels")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """A mix of all sources in the proportions 3 : 1 : 2, half as large again as the corpus."""
    return mix_sources(read(spark, folder, "documents"), cycling_weights(3, 1, 2))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur more than once."""
    cut = without_repeats(read(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 2048 tokens."""
    pieces = pack_documents(read(spark, folder, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def field_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, by the field they come from."""
    return count_tokens(read(spark, folder, "documents"), ["source", "lang", "text"], tokenizer_file())


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses whose usual notice stands in a document."""
    return find_licenses(read(spark, folder, "documents"))


def equal_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards of near equal bytes, made from forty that were dealt out by a hash of the text.
    The shards that change are written below the shared checkpoint folder."""
    text = F.coalesce("text", F.lit(""))
    placed = reshard(read(spark, folder, "documents"), F.pmod(F.crc32(text), F.lit(40)), 40)
    return rewrite_shards(placed, new_work_dir(spark, "shards")).select("doc_id", "size", F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"), "old_shard")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every vector whose id is divisible by 20, among all vectors."""
    return nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What web archives of all pages hold, read back from them: equal payloads of 1000 bytes or more
    are stored once, in the response with the largest page id."""
    archives = new_work_dir(spark, "archives")
    captures = page_captures(read(spark, folder, "pages"))
    write_archives(resolve_revisits(captures), archives, records_per_archive(captures))
    kind = F.when(F.col("refers_to").isNull(), F.lit("response")).otherwise(F.lit("revisit"))
    return read_archives(spark, archives, payloads=False).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", kind.alias("record_type"), "refers_to")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
