"""Moving documents between shards so that all have their wanted size and the fewest bytes move."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evlink.llm.totals import with_running_total

OVERHEAD = 16  # bytes that a document takes besides its text


def cheapest_transfers(sizes: list[int], capacities: list[int], cost: np.ndarray | None = None) -> np.ndarray:
    """Bytes to move from each old shard to each new one at the least total cost: a minimum-cost
    flow, found by sending as much as fits along one cheapest path after another.

    ``cost[i, j]`` is the cost of a byte from i to j: nothing where it stays and one elsewhere,
    unless given. The capacities must hold all sizes.
    """
    old, new = len(sizes), len(capacities)
    if cost is None:
        cost = 1.0 - np.eye(old, new)
    flow, supply, room = np.zeros((old, new), np.int64), np.array(sizes, np.int64), np.array(capacities, np.int64)
    if supply.sum() > room.sum():
        raise ValueError("the new shards cannot hold all documents")
    while supply.any():
        # Distances over forward edges, and back over edges whose flow can be taken back.
        to_old, to_new = np.where(supply > 0, 0.0, np.inf), np.full(new, np.inf)
        from_old, from_new = np.full(new, -1), np.full(old, -1)
        while True:
            ahead = to_old[:, None] + cost
            better = ahead.min(axis=0) < to_new - 1e-9
            from_old[better], to_new = ahead.argmin(axis=0)[better], np.where(better, ahead.min(axis=0), to_new)
            back = np.where(flow > 0, to_new[None, :] - cost, np.inf)
            closer = back.min(axis=1) < to_old - 1e-9
            from_new[closer], to_old = back.argmin(axis=1)[closer], np.where(closer, back.min(axis=1), to_old)
            if not closer.any():
                break
        j = end = int(np.argmin(np.where(room > 0, to_new, np.inf)))
        path, most = [], room[end]
        while True:
            i = int(from_old[j])
            path.append((i, j, 1))
            if from_new[i] < 0:
                break
            j = int(from_new[i])
            path.append((i, j, -1))
            most = min(most, flow[i, j])
        most = min(most, supply[i])
        for a, b, sign in path:
            flow[a, b] += sign * most
        supply[i] -= most
        room[end] -= most
    return flow


def reshard(documents: DataFrame, old_shard: Column, shards: int, passes: int = 3,
            id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place documents in ``shards`` shards of near equal bytes, from where they are, ``old_shard``
    (0 to shards-1), moving the fewest bytes.

    A document takes the UTF-8 bytes of its text and 16 more; a null text has none. Each pass moves
    what the flow between the shards' sizes asks for, small documents first, and corrects what
    whole documents left over in the pass before. Equal rows stay together. Only the sizes of the
    shards reach Spark's driver.

    Returns the id, the text, ``size``, ``old_shard``, ``shard`` and ``slot`` (a document's place in
    its shard, from 0).
    """
    rows = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), old_shard.cast("int").alias("old_shard"),
        (F.coalesce(F.octet_length(text_column), F.lit(0)) + OVERHEAD).cast("long").alias("size"),
        F.xxhash64(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")), F.col(text_column).isNull()).alias("key"))
    blocks = (rows.groupBy("key", "old_shard").agg(F.count("*").alias("copies"), F.sum("size").alias("size"))
              .withColumn("shard", F.col("old_shard"))
              .withColumn("tier", (64 - F.length(F.bin("size"))).cast("int")).checkpoint())
    for _ in range(passes):
        held = dict(blocks.groupBy("shard").agg(F.sum("size")).collect())
        sizes = [held.get(s, 0) for s in range(shards)]
        total = sum(sizes)
        wanted = [total // shards + (s < total % shards) for s in range(shards)]
        flow = cheapest_transfers(sizes, wanted)
        # What stays comes first in a shard's order, then what goes to each other shard.
        plan, spark = [], documents.sparkSession
        for i in range(shards):
            at = 0
            for j in sorted(np.flatnonzero(flow[i]).tolist(), key=lambda j: (j != i, j)):
                plan.append((i, j, at, at + int(flow[i, j])))
                at += int(flow[i, j])
        if all(i == j for i, j, _, _ in plan):
            break
        plan = F.broadcast(spark.createDataFrame(plan, "shard int, to int, a long, b long"))  # shards, not data
        middle = F.col("before") + F.floor(F.col("size") / 2)
        blocks = (with_running_total(blocks, "shard", "key", {"before": "size"}, first="tier").withColumn("m", middle)
                  .join(plan, "shard").where("m >= a and m < b")
                  .select("key", "old_shard", "copies", "size", F.col("to").alias("shard"), "tier").checkpoint())
    placed = with_running_total(blocks, "shard", "key", {"slot": "copies"}).select("key", "old_shard", "shard", "slot")
    texts = rows.groupBy("key", "old_shard").agg(*[F.first(c).alias(c) for c in ("id", "text", "size")], F.count("*").alias("copies"))
    return (texts.join(placed, ["key", "old_shard"])
            .withColumn("copy", F.explode(F.sequence(F.lit(0), (F.col("copies") - 1).cast("int"))))
            .select(F.col("id").alias(id_column), F.col("text").alias(text_column), "size", "old_shard", "shard",
                    (F.col("slot") + F.col("copy")).cast("long").alias("slot")))


def write_affected_shards(placed: DataFrame, folder: str) -> DataFrame:
    """Write the shards that any document entered or left, one folder ``shard=N`` each, and return
    them read back. Shards that keep exactly their documents are not written."""
    moved = placed.where("shard <> old_shard")
    affected = moved.select(F.explode(F.array("shard", "old_shard")).alias("shard")).distinct()
    affected = sorted(r.shard for r in affected.collect())  # at most the number of shards
    placed.where(F.col("shard").isin(affected)).write.partitionBy("shard").mode("errorifexists").parquet(folder)
    schema = placed.schema
    return placed.sparkSession.read.schema(schema).parquet(folder)


def rewrite_shards(placed: DataFrame, folder: str) -> DataFrame:
    """Write the affected shards below ``folder`` and return all documents: those of the written
    shards as read back, and those of the shards that stay as they are."""
    written = write_affected_shards(placed, folder)
    new = [r.shard for r in written.select("shard").distinct().collect()]  # at most the number of shards
    # Nothing entered or left the other shards, so their documents are known before any is placed.
    kept = placed.where(~F.col("shard").isin(new) & ~F.col("old_shard").isin(new))
    return written.unionByName(kept)
