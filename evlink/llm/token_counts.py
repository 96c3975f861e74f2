"""How many tokens each field of a document takes when the document is encoded as one text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evlink.llm.tokens import encoder

SEPARATOR = "\n"


def attribute(starts: np.ndarray, fields: np.ndarray) -> np.ndarray:
    """The field of each token. Token i covers the bytes starts[i] … starts[i+1]-1, field f those from
    fields[f] up to fields[f+1].

    A token that crosses from one field into others belongs to the one that holds most of its
    bytes, the earliest of equals.
    """
    first = np.searchsorted(fields, starts[:-1], "right") - 1
    last = np.searchsorted(fields, starts[1:] - 1, "right") - 1
    for t in np.flatnonzero(first != last):
        within = np.arange(first[t], last[t] + 1)
        held = np.minimum(fields[within + 1], starts[t + 1]) - np.maximum(fields[within], starts[t])
        first[t] += int(np.argmax(held))
    return first


def count_tokens(documents: DataFrame, fields: list[str], tokenizer: str, id_column: str = "doc_id") -> DataFrame:
    """Encode ``fields`` of each document, one per line, as a single text, and count tokens by field.

    Returns the id, ``n_tokens``, and ``<field>_tokens`` for each field; a line break counts for the
    field before it. A null field is empty. Repeated rows are counted each, a null id like others.
    Each text is encoded whole, one at a time.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"),
                            *[F.coalesce(F.col(f).cast("string"), F.lit("")).alias(f"f{i}") for i, f in enumerate(fields)])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        e = encoder(tokenizer)
        for batch in batches:
            counts = np.zeros((batch.num_rows, len(fields)), np.int64)
            for i, values in enumerate(zip(*batch.columns[1:])):
                values = [v.as_py() + SEPARATOR for v in values]
                values[-1] = values[-1][:-1]
                edges = np.cumsum([0, *(len(v.encode()) for v in values)])
                sizes = e.id_bytes[e.encode("".join(values))]
                counts[i] = np.bincount(attribute(np.r_[0, np.cumsum(sizes)], edges), minlength=len(fields)) if len(sizes) else 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts.sum(axis=1)), *[pa.array(c) for c in counts.T]],
                ["id", "n_tokens", *[f"c{i}" for i in range(len(fields))]])

    out = rows.mapInArrow(work, "id long, n_tokens long, " + ", ".join(f"c{i} long" for i in range(len(fields))))
    return out.toDF(id_column, "n_tokens", *[f"{f}_tokens" for f in fields])
