"""Bounded-memory frequency summaries.

:func:`heavy_hitters` keeps a Misra-Gries summary of ``k`` counters per input
partition (each Arrow batch is counted, merged into the summary and the
summary trimmed back to ``k`` counters), then merges the partition summaries:
counters are summed per item and the (k+1)-th largest sum is subtracted.  A
merged estimate never exceeds the true count and falls short of it by at most
N / (k + 1), where N is the number of items (Agarwal et al., "Mergeable
Summaries", 2012).  No task ever holds more than ``k`` counters plus one batch.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's Python code with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _trim(counts: pd.Series, k: int) -> pd.Series:
    """Keep at most ``k`` counters: subtract the (k+1)-th largest count and drop what is not positive."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def _summaries(column: str, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            items = batch[column].dropna()
            total += len(items)
            summary = _trim(summary.add(items.value_counts(), fill_value=0).astype("int64"), k)
        rows = pd.DataFrame({"item": summary.index.astype(str), "n": summary.values.astype("int64"), "total": 0})
        # One extra row carries the number of items this partition saw.
        yield pd.concat([rows, pd.DataFrame({"item": [None], "n": [0], "total": [total]})], ignore_index=True)

    return run


def heavy_hitters(items: DataFrame, column: str, k: int) -> tuple[DataFrame, int]:
    """Items of ``column`` that survive a merged Misra-Gries summary of ``k`` counters, and the item count N.

    Returns ``(item, n_est)`` rows and N, both from one pass over ``items``.
    """
    partial = items.select(column).mapInPandas(_summaries(column, k), "item string, n long, total long")
    partial = partial.checkpoint()
    total = partial.agg(F.sum("total")).first()[0] or 0
    summed = partial.where(F.col("item").isNotNull()).groupBy("item").agg(F.sum("n").alias("n"))
    # The (k+1)-th largest summed counter: a distributed top-(k+1), so only k+1 rows reach the driver.
    top = summed.orderBy(F.col("n").desc()).limit(k + 1).collect()
    cut = top[k]["n"] if len(top) > k else 0
    return summed.select("item", (F.col("n") - F.lit(cut)).alias("n_est")).where(F.col("n_est") > 0), total
