"""Packing of tokenized documents into training sequences of equal length and like cost."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evlink.llm.tokens import encoder

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1,
                   linear_cost: float = 1.0, quadratic_cost: float = 1 / 2048, pool_tokens: int = 4_000_000,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Put every document's token ids, ``end_id`` last, into sequences of at most ``capacity`` ids.

    Attention within a document costs its length times ``linear_cost`` plus its squared length times
    ``quadratic_cost``. Documents go, longest first, to the sequence of the lowest cost so far that
    has room for them. What fits nowhere whole is cut over the gaps that are left, so a pool of
    ``pool_tokens`` ids leaves less than one sequence empty. Each task packs its own documents pool
    by pool: nothing is shuffled, and memory holds one pool and the longest document.

    Returns one row per piece: ``doc_id``, ``start`` (ids of its document before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence. A null or empty text is the end id alone. Repeated rows are packed as often as they
    occur, and rows without an id like others.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, np.array([end_id], np.uint32)
        sequence = TaskContext.get().partitionId() << 32
        pool, held = [], 0
        for batch in batches:
            for i, text in zip(batch.column(0), batch.column(1)):
                ids = np.concatenate([encode(text.as_py() or ""), end])
                pool.append((i.as_py(), ids))
                held += len(ids)
                if held >= pool_tokens:
                    pieces, sequences = assign([len(x) for _, x in pool], capacity, linear_cost, quadratic_cost)
                    yield from _rows(pool, pieces, sequence)
                    sequence, pool, held = sequence + sequences, [], 0
        if pool:
            yield from _rows(pool, assign([len(x) for _, x in pool], capacity, linear_cost, quadratic_cost)[0], sequence)

    return rows.mapInArrow(pack, PIECES)


def assign(lengths: list[int], capacity: int, linear: float, quadratic: float) -> tuple[list[tuple], int]:
    """Pieces (document, start, length, sequence, offset) for documents of these lengths, and the
    number of sequences."""
    pieces, rest, full = [], [], 0
    for d, n in enumerate(lengths):
        whole = n // capacity
        pieces += [(d, k * capacity, capacity, full + k, 0) for k in range(whole)]
        full += whole
        if n % capacity:
            rest.append((n % capacity, d, whole * capacity))
    count = -(-sum(n for n, _, _ in rest) // capacity)
    room, cost, left = np.full(count, capacity), np.zeros(count), []

    def put(n: int, d: int, start: int, s: int) -> None:
        pieces.append((d, start, n, full + s, capacity - int(room[s])))
        room[s] -= n
        cost[s] += linear * n + quadratic * n * n

    for n, d, start in sorted(rest, key=lambda r: (-r[0], r[1])):
        s = int(np.argmin(np.where(room >= n, cost, np.inf)))
        if room[s] >= n:
            put(n, d, start, s)
        else:
            left.append((n, d, start))
    for n, d, start in left:
        while n:
            s = int(np.argmax(room))
            part = min(n, int(room[s]))
            put(part, d, start, s)
            n, start = n - part, start + part
    return pieces, full + count


def _rows(pool: list[tuple], pieces: list[tuple], sequence: int, size: int = 2000) -> Iterator[pa.RecordBatch]:
    for k in range(0, len(pieces), size):
        part = pieces[k:k + size]
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.array([pool[d][0] for d, *_ in part], pa.int64()),
            "start": pa.array([p[1] for p in part], pa.int64()),
            "length": pa.array([p[2] for p in part], pa.int64()),
            "ids": pa.array([pool[d][1][a:a + n].astype("<u4").tobytes() for d, a, n, _, _ in part], pa.binary()),
            "doc_tokens": pa.array([len(pool[d][1]) for d, *_ in part], pa.int64()),
            "sequence_id": pa.array([sequence + p[3] for p in part], pa.int64()),
            "offset": pa.array([p[4] for p in part], pa.int64())})
