"""Streaming intake: records that do not decode go to a quarantine table with their verdict."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from evlink.operators.persist import read_store, upsert_first_write
from evlink.sources.messages import rejected_records
from evlink.spec import DEFAULT_SPEC, CorrelationSpec

RECORD_KEY = ["topic", "partition", "offset"]


def start_quarantine(messages: DataFrame, quarantine_dir: str, checkpoint_dir: str,
                     spec: CorrelationSpec = DEFAULT_SPEC, available_now: bool = True
                     ) -> StreamingQuery:
    """Write each undecodable record of the required topics once to ``quarantine_dir``.

    Each micro-batch appends only records the table does not hold yet, so copies of a record,
    replayed batches and restarts never write a record twice.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rejects = rejected_records(batch, spec).dropDuplicates(RECORD_KEY)
        upsert_first_write(rejects, quarantine_dir, key=RECORD_KEY, partition_by=None)

    writer = (messages.writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame | None:
    """The quarantined records, or None when there have been none."""
    return read_store(spark, quarantine_dir)
