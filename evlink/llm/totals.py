"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def random_key(seed: int, *columns: Column) -> Column:
    """A 64-bit key that is uniform over the rows' contents and the same in every run."""
    return F.xxhash64(F.lit(seed), *columns)


def with_running_total(rows: DataFrame, group: str, key: str, values: dict[str, str],
                       ties: list[str] | None = None, first: str | None = None) -> DataFrame:
    """Add, for each ``values`` entry {new column: column to sum}, the sum over the group's rows
    that sort before this one by ``first`` (an optional column of few, not negative integers),
    ``key`` (see ``random_key``) and then ``ties``.

    No group is sorted in one task: each is cut into equal ranges of its uniform keys, one per
    shuffle partition. The ranges' sums are added up first, then the rows of each range.
    ``group`` must not be null. ``rows`` is read twice; checkpoint it if it is costly.
    """
    spark = rows.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    span = F.shiftright((F.shiftright(key, 33) + (1 << 30)) * F.lit(ranges), 31).cast("int")
    if first:
        span = span + F.col(first) * ranges
    rows = rows.withColumn("_range", span)
    sums = rows.groupBy(group, "_range").agg(*[F.sum(v).alias(f"_{c}") for c, v in values.items()])
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(group, "_range", *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}")
                                          for c in values])
    within = (Window.partitionBy(group, "_range").orderBy(key, *(ties or []))
              .rowsBetween(Window.unboundedPreceding, -1))
    joined = rows.join(sums, [group, "_range"])
    for c, v in values.items():
        joined = joined.withColumn(c, F.col(f"_{c}") + F.coalesce(F.sum(v).over(within), F.lit(0)))
    return joined.drop("_range", *[f"_{c}" for c in values])
