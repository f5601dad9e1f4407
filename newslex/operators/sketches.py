"""Bounded-memory summaries computed per partition and merged by Spark."""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame


def _prune(counts: pd.Series, capacity: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (capacity+1)-th largest count, drop non-positive."""
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def misra_gries(df: DataFrame, column: str, capacity: int) -> DataFrame:
    """Per-partition Misra-Gries summaries of ``column``: rows (term, count, total).

    Each summary holds at most ``capacity`` counters; every counter
    undercounts its item by at most (partition rows) / (capacity + 1). One
    extra row per partition with a null term carries the partition's row
    count in ``total``. Summing the counters over partitions gives estimates
    within N / (capacity + 1) of the true counts.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            values = batch[column].dropna()
            total += len(batch)
            counts = counts.add(values.value_counts(), fill_value=0).astype("int64")
            counts = _prune(counts, capacity)
        out = pd.DataFrame({"term": counts.index.astype(object), "count": counts.values,
                            "total": 0})
        yield pd.concat([out, pd.DataFrame({"term": [None], "count": [0], "total": [total]})],
                        ignore_index=True)

    return df.select(column).mapInPandas(summarize, "term string, count long, total long")
