"""Streams fed by the correlator's output folder: hourly outcome windows and enrichment."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from evlink.operators.context import enrich

# Status of control rows in a results stream; they move the watermark and are never counted.
CONTROL_STATUS = "\u0000control"


def results_stream(spark: SparkSession, results_dir: str, schema) -> DataFrame:
    return spark.readStream.schema(schema).parquet(results_dir)


def hourly_windows(results: DataFrame, delay: str) -> DataFrame:
    """Completed and expired transactions per one-hour window of last_seen (append mode: a
    window's row is written once, when the watermark passes its end)."""
    keep = F.when(F.col("last_seen").isNotNull(), F.col("status") != F.lit(CONTROL_STATUS)
                  ).otherwise(F.lit(False))
    return (results.withWatermark("last_seen", delay).where(keep)
            .groupBy(F.window("last_seen", "1 hour"), "status")
            .agg(F.count(F.lit(1)).alias("n_transactions"), F.sum("n_events").alias("n_events"))
            .select(F.col("window.start").alias("hour"), "status", "n_transactions", "n_events"))


def start_file_sink(df: DataFrame, out_dir: str, checkpoint_dir: str,
                    partition_by: str | None = None) -> StreamingQuery:
    w = (df.writeStream.format("parquet").option("path", out_dir)
         .option("checkpointLocation", checkpoint_dir).outputMode("append")
         .trigger(availableNow=True))
    if partition_by:
        w = w.partitionBy(partition_by)
    return w.start()


def control_row(spark: SparkSession, schema, at: datetime) -> DataFrame:
    """A results-shaped control row at time ``at``."""
    values = {f.name: None for f in schema.fields}
    values["status"] = CONTROL_STATUS
    values["last_seen"] = at
    return spark.createDataFrame([tuple(values[f.name] for f in schema.fields)], schema)


def enrich_stream(results: DataFrame, context: DataFrame) -> DataFrame:
    """Stream-static join of closed records with the current attributes."""
    return enrich(results, context)


def window_flush_time(as_of: datetime, delay: timedelta) -> datetime:
    """A time that closes every one-hour window up to ``as_of``."""
    return as_of + timedelta(hours=1) + delay + timedelta(milliseconds=1)
