"""Joins on keys of which a few may hold any share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_HOT = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, count: str, spread: Column) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row per ``key`` (a string, not null) and
    says in ``count`` how many of the rows have it.

    Keys that hold at least a thousandth of what ``count`` adds up to can be a thousand at most. They
    are broadcast, so their rows stay where they are. The other rows are shuffled by key, those of hot
    keys by ``spread`` (any evenly spread value). ``groups`` is read three times.
    """
    total = groups.agg(F.sum(count)).first()[0] or 0
    others = [c for c in groups.columns if c not in (key, count)]
    packed = groups.select(F.col(key).alias("_key"), F.struct(*others).alias("_group"), count)
    hot = packed.where(F.col(count) * MOST_HOT >= total).drop(count).withColumnRenamed("_group", "_hot")
    rest = packed.where(F.col(count) * MOST_HOT < total).drop(count)
    marked = rows.join(F.broadcast(hot), F.col(key) == F.col("_key"), "left").drop("_key")
    place = F.when(F.col("_hot").isNull(), F.concat(F.lit("="), key)).otherwise(F.concat(F.lit("~"), spread.cast("string")))
    joined = marked.withColumn("_place", place).join(
        rest.withColumn("_place", F.concat(F.lit("="), "_key")).drop("_key"), "_place", "left")
    found = F.coalesce("_hot", "_group")
    return joined.where(found.isNotNull()).select(*rows.columns, *[found[c].alias(c) for c in others])
