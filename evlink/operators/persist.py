"""Durable stores keyed by transaction, where the first write of a key is kept.

A store is a Parquet folder partitioned by a column (``status``). Each run appends only keys the
store does not hold yet, so rerunning a job, or rerunning it after it failed part way, never
duplicates or changes a stored row. Spark's file commit makes each append all-or-nothing: a
failed job leaves no visible files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def read_store(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored rows, or None when nothing has been stored at ``path`` yet. Other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def upsert_first_write(rows: DataFrame, path: str, key: str | list[str] = "transaction",
                       partition_by: str | None = "status") -> DataFrame:
    """Append the rows whose key is not stored yet; return the rows that were new.

    ``rows`` must hold one row per key. The check reads only the key column of the store.
    """
    spark = rows.sparkSession
    stored = read_store(spark, path)
    keys = [key] if isinstance(key, str) else list(key)
    new = rows if stored is None else rows.join(stored.select(*keys), keys, "left_anti")
    writer = new.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return new


def stored_rows(rows: DataFrame, path: str) -> DataFrame:
    """The store that ``rows`` were written to, read back with their columns. The schema is theirs,
    so a store without any rows reads as empty."""
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
