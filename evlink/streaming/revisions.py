"""A stream that emits each record in the micro-batch that closes it and corrects it later if needed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from evlink.functions.timecols import micros
from evlink.operators.increments import EPOCH, CorrelationState, timedelta


def emit_revisions(records: DataFrame, state: CorrelationState, checkpoint: str, delivered_column: str = "delivered_at",
                   **trigger) -> StreamingQuery:
    """Start a stream over topic records that name their delivery, and keep ``state`` up to date.

    ``trigger`` is as for ``DataStreamWriter.trigger`` (default: all that is there, then stop). A micro-batch takes its
    deliveries one after the other. After a failure it is run again, and the state skips
    the deliveries that it has committed, so no revision is lost or repeated. All records of a
    delivery have to come in one micro-batch, and deliveries in order of their time.
    """
    def work(batch: DataFrame, _: int) -> None:
        batch = batch.withColumn("_at", micros(F.col(delivered_column)))
        for row in batch.select("_at").distinct().orderBy("_at").collect():
            state.advance(batch.where(F.col("_at") == row["_at"]).drop("_at", delivered_column), EPOCH + timedelta(microseconds=row["_at"]))

    return (records.writeStream.foreachBatch(work).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
