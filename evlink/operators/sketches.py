"""Approximate summaries: heavy hitters and stratified samples.

Heavy hitters use the Misra-Gries summary (Misra and Gries, 1982), which is mergeable
(Agarwal et al., "Mergeable Summaries", 2012): a summary of ``k`` counters over ``n`` items
under-counts any item by at most ``n / (k + 1)``, and the sum of such summaries over disjoint
parts under-counts by at most the sum of the parts' bounds. Each task keeps at most ``k``
counters, so memory is bounded whatever the data size or skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, key: str, support: float = 0.01, slack: float = 0.001
                  ) -> DataFrame:
    """Keys holding at least ``support`` of the rows, found in one bounded-memory pass.

    Every key with at least ``support * n`` rows is reported; none with fewer than
    ``(support - slack) * n``; each estimate ``approx_events`` is within ``slack * n`` below the
    true count. Each task summarises its rows in ``ceil(1 / slack)`` counters; the summaries are
    added per key by a distributed aggregate. The row without a key holds the number of rows.
    """
    k = math.ceil(1.0 / slack)
    schema = f"{key} string, _est long"

    # Defined here so that it is shipped to the Python workers by value.
    def misra_gries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters, n_rows = pd.Series(dtype="int64"), 0
        for batch in batches:
            n_rows += len(batch)
            counts = batch[key].value_counts(dropna=True)
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        yield pd.DataFrame({key: [*counters.index.astype(str), None], "_est": [*counters, n_rows]})

    sketch = df.select(key).mapInPandas(misra_gries, schema)
    # Written once, as both the estimates and the total come from it.
    merged = sketch.groupBy(key).agg(F.sum("_est").alias("approx_events")).checkpoint(eager=True)
    n = merged.where(F.col(key).isNull()).select("approx_events").scalar()
    return (merged.where(F.col(key).isNotNull() & (F.col("approx_events") >= F.lit(support - slack) * n))
            .select(key, F.col("approx_events").cast("long")))


def sample_by(df: DataFrame, column: str, values: list[str], fraction: float,
              seed: int | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``, within each value of
    ``column`` (a Bernoulli sample per stratum; no row is changed)."""
    return df.sampleBy(column, {v: fraction for v in values}, seed)
