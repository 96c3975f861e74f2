"""Audits of topic partitions and consumer offsets.

Offsets are ordered within a (topic, partition), which can hold billions of records, so no
window here spans a whole partition. Offsets are cut into blocks of ``block`` offsets; a window
per (topic, partition, block) handles neighbours inside a block, and a window over the small
per-block summaries carries what earlier blocks contribute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evlink.functions.timecols import micros
from evlink.sources.messages import RECORD_ID, distinct_records

TP = ["topic", "partition"]
DEFAULT_BLOCK = 1 << 20


def partition_offset_ranges(messages: DataFrame) -> DataFrame:
    """Per topic partition: records, offset range, missing offsets inside it, time range."""
    recs = distinct_records(messages.select(*RECORD_ID, "timestamp"))
    return (recs.groupBy(*TP).agg(
        F.count(F.lit(1)).alias("n_records"), F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"), F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"))
        .withColumn("n_missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_records"))
        .select(*TP, "n_records", "min_offset", "max_offset", "n_missing", "min_ts", "max_ts"))


def _blocked(recs: DataFrame, block: int) -> DataFrame:
    return recs.withColumn("_block", F.floor(F.col("offset") / F.lit(block)))


def offset_gaps(messages: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Every maximal run of offsets missing between a partition's smallest and largest."""
    offs = _blocked(messages.select(*TP, "offset").distinct(), block)
    per_block = offs.groupBy(*TP, "_block").agg(F.min("offset").alias("_b_min"),
                                                F.max("offset").alias("_b_max"))
    prev_block = per_block.withColumn(
        "_prev_max", F.lag("_b_max").over(Window.partitionBy(*TP).orderBy("_block")))
    in_block = Window.partitionBy(*TP, "_block").orderBy("offset")
    prev = F.coalesce(F.lag("offset").over(in_block), F.col("_prev_max"))
    pairs = (offs.join(prev_block.select(*TP, "_block", "_b_min", "_prev_max"), [*TP, "_block"])
             .withColumn("_prev", F.when(F.col("offset") == F.col("_b_min"), F.col("_prev_max"))
                         .otherwise(prev)))
    return (pairs.where(F.col("_prev").isNotNull() & (F.col("offset") - F.col("_prev") > 1))
            .select(*TP, (F.col("_prev") + 1).alias("gap_start"),
                    (F.col("offset") - 1).alias("gap_end"),
                    (F.col("offset") - F.col("_prev") - 1).alias("gap_size")))


def record_lateness(messages: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Each distinct record with ``lateness_us``: the latest timestamp among lower offsets of its
    partition minus its own, when positive (else null)."""
    recs = _blocked(distinct_records(messages.select(*RECORD_ID, "timestamp")), block)
    per_block = recs.groupBy(*TP, "_block").agg(F.max("timestamp").alias("_b_max_ts"))
    earlier = Window.partitionBy(*TP).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.withColumn("_carry", F.max("_b_max_ts").over(earlier))
    in_block = (Window.partitionBy(*TP, "_block").orderBy("offset")
                .rowsBetween(Window.unboundedPreceding, -1))
    df = recs.join(carried.select(*TP, "_block", "_carry"), [*TP, "_block"])
    ahead = F.greatest(F.max("timestamp").over(in_block), F.col("_carry"))
    late = micros(ahead) - micros(F.col("timestamp"))
    return (df.withColumn("_late", late)
            .withColumn("lateness_us", F.when(F.col("_late") > 0, F.col("_late")))
            .drop("_late", "_carry", "_block"))


def timestamp_disorder(messages: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Per topic partition: records, records behind an earlier offset's time, worst lateness."""
    late = record_lateness(messages, block)
    return late.groupBy(*TP).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count("lateness_us").alias("n_late"),
        F.coalesce(F.floor(F.max("lateness_us") / 1000), F.lit(0)).cast("long")
        .alias("max_lateness_ms"))


# Candidate lateness allowances for a streaming watermark, in seconds:
# 0 s, 10 s, 2 min, 10 min, 1 h and 6 h.
ALLOWANCES_S = (0, 10, 120, 600, 3600, 21600)


def watermark_lateness(spark: SparkSession, messages: DataFrame, topics: list[str],
                       allowances_s=ALLOWANCES_S, block: int = DEFAULT_BLOCK) -> DataFrame:
    """For each allowance, how many records of ``topics`` are later than it."""
    late = record_lateness(messages.where(F.col("topic").isin(topics)), block)
    lat = F.coalesce(F.col("lateness_us"), F.lit(0))
    counts = late.agg(F.count(F.lit(1)).alias("n_records"),
                      *[F.count(F.when(lat > a * 1_000_000, 1)).alias(f"a{a}")
                        for a in allowances_s])
    stacked = F.array(*[F.struct(F.lit(a).cast("long").alias("allowance_s"),
                                 F.col(f"a{a}").alias("n_behind")) for a in allowances_s])
    return counts.select(F.inline(stacked), "n_records")


def latest_commits(offsets: DataFrame) -> DataFrame:
    """Each (group, topic, partition) with its latest commit: largest commit time, ties by the
    larger offset."""
    k = F.struct("commit_time", "committed_offset")
    return offsets.groupBy("group_id", *TP).agg(
        F.max_by("committed_offset", k).alias("committed_offset"),
        F.max("commit_time").alias("commit_time"))


def consumer_lag(offsets: DataFrame, messages: DataFrame) -> DataFrame:
    """How far each group's latest commit trails the end of each partition it reads."""
    ends = messages.groupBy(*TP).agg((F.max("offset") + 1).alias("log_end"))
    lag = F.when(F.col("log_end").isNotNull(),
                 F.greatest(F.col("log_end") - F.col("committed_offset"), F.lit(0)))
    return (latest_commits(offsets).join(ends, TP, "left")
            .select("group_id", *TP, "committed_offset", "commit_time", "log_end",
                    lag.alias("lag")))


def commit_regressions(offsets: DataFrame) -> DataFrame:
    """Commits whose offset is below the one committed just before (the group rewound).

    The window spans one partition's commits for one group: commits are periodic, so their
    number grows with time, not with the data volume.
    """
    w = Window.partitionBy("group_id", *TP).orderBy("commit_time", "committed_offset")
    df = offsets.select("group_id", *TP, "commit_time", "committed_offset", "metadata",
                        "leader_epoch").distinct()
    df = df.withColumn("previous_offset", F.lag("committed_offset").over(w))
    return (df.where(F.col("committed_offset") < F.col("previous_offset"))
            .select("group_id", *TP, "commit_time", "committed_offset", "previous_offset",
                    (F.col("previous_offset") - F.col("committed_offset")).alias("rewind")))


def start_offsets(offsets: DataFrame, messages: DataFrame, group_id: str,
                  topics: list[str]) -> DataFrame:
    """Where a group resumes in each partition of ``topics``: its latest committed offset, or
    the partition's first record when it never committed there."""
    parts = (messages.where(F.col("topic").isin(topics)).groupBy(*TP)
             .agg(F.min("offset").alias("_first")))
    commits = latest_commits(offsets.where((F.col("group_id") == group_id)
                                           & F.col("topic").isin(topics)))
    return (parts.join(commits.select(*TP, "committed_offset"), TP, "left")
            .select(*TP, F.coalesce(F.col("committed_offset"), F.col("_first"))
                    .alias("start_offset")))
