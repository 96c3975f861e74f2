"""Nearest neighbours by inner product, found with one-bit codes of randomly rotated vectors.

A vector is turned by a random rotation and only the signs of its coordinates are kept, packed to
bits, with two scalars: its length and how well the signs point along it. From these the inner
product with any query follows without bias, and with a bound on its error. Only vectors whose
bound reaches the best found so far are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, certainty: float = 3.0, block_rows: int = 8192,
            block_queries: int = 4096, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, itself left out.

    Returns ``query_id``, ``rank`` (from 1), the neighbour's ``vec_id`` and ``score`` (the inner
    product of the original vectors in double precision); ties go to the smaller id. Vectors that
    are null, zero, or hold nulls or values that are not finite take no part, nor do rows without an
    id. Vectors are compared with those of their own dimension. Of repeated rows, each is found.

    All rows are searched, in blocks of about ``block_rows``; each block meets each block of
    queries and hands on its best ``k``. ``certainty`` is the error bound in standard deviations.
    """
    usable = F.forall(vector_column, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector_column, lambda x: x != 0)
    rows = vectors.where(usable & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v"),
        F.size(vector_column).alias("dimension"), is_query.alias("asks"))
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, groups = max(1, -(-total // block_rows)), max(1, -(-asking // block_queries))

    def part(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    cells = (rows.where("asks").withColumn("block", every(blocks)).withColumn("group", part(groups)).withColumn("base", F.lit(0))
             .unionByName(rows.withColumn("block", part(blocks)).withColumn("group", every(groups)).withColumn("base", F.lit(1))))
    keys = ["dimension", "block", "group"]
    found = (cells.select(*keys, "base", "id", "v").repartition(*keys).sortWithinPartitions(*keys, "base", "id")
             .mapInArrow(lambda b: _search(b, k, certainty), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def rotation(dimension: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(dimension).normal(size=(dimension, dimension)))
    return q * np.sign(np.diag(r))


class Codes:
    """Packed signs of rotated vectors, with the scalars that correct the estimates."""

    def __init__(self, vectors: np.ndarray):
        self.dimension = vectors.shape[1]
        turned = vectors @ rotation(self.dimension)
        self.length = np.linalg.norm(vectors, axis=1)
        self.bits = np.packbits(turned > 0, axis=1)
        self.along = np.abs(turned).sum(axis=1) / np.sqrt(self.dimension) / self.length

    def bounds(self, query: np.ndarray, certainty: float) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest likely inner product of each vector with the query."""
        turned = np.zeros(8 * self.bits.shape[1])
        turned[:self.dimension] = query @ rotation(self.dimension) if len(query) else 0
        signs = 2.0 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) - 1
        table = turned.reshape(-1, 8) @ signs.T  # what each byte of a code adds
        total = np.zeros(len(self.bits))
        for byte, entries in enumerate(table):
            total += entries[self.bits[:, byte]]
        middle = self.length * total / np.sqrt(self.dimension) / self.along
        error = np.sqrt(np.maximum(1 - self.along**2, 0)) / self.along / np.sqrt(max(self.dimension - 1, 1))
        error = certainty * error * self.length * np.linalg.norm(query) + 1e-9
        return middle - error, middle + error


def _search(batches: Iterator[pa.RecordBatch], k: int, certainty: float) -> Iterator[pa.RecordBatch]:
    cell, queries, best = None, {}, {}
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in range(4)], axis=1)
        ids = batch.column(4).to_numpy()
        edges = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1), True])
        for a, b in zip(edges[:-1], edges[1:]):
            if tuple(keys[a, :3]) != cell:
                yield from _results(best)
                cell, queries, best = tuple(keys[a, :3]), {}, {}
            vectors = batch.column(5).slice(a, b - a).flatten().to_numpy().reshape(b - a, -1)
            if keys[a, 3] == 0:
                queries |= zip(ids[a:b].tolist(), vectors)
                continue
            codes, own = Codes(vectors), ids[a:b]
            for q, query in queries.items():
                scores, names = best.get(q, (np.zeros(0), np.zeros(0, np.int64)))
                low, high = codes.bounds(query, certainty)
                low[own == q] = -np.inf
                least = np.sort(np.r_[scores, low])[-k] if len(scores) + len(low) >= k else -np.inf
                near = np.flatnonzero((high >= least) & (own != q))
                scores = np.r_[scores, np.einsum("ij,j->i", vectors[near], query)]
                names = np.r_[names, own[near]]
                top = np.lexsort((names, -scores))[:k]
                best[q] = scores[top], names[top]
    yield from _results(best)


def _results(best: dict) -> Iterator[pa.RecordBatch]:
    if best:
        query = np.repeat(np.array(list(best), np.int64), [len(n) for _, n in best.values()])
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(np.concatenate([n for _, n in best.values()])),
                                          pa.array(np.concatenate([s for s, _ in best.values()]))], ["query_id", "vec_id", "score"])
