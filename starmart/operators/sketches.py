"""Frequent items in bounded memory (mergeable Misra-Gries summaries).

Each task keeps at most ``capacity`` counters for its partition.  After every
Arrow batch the counts are added in, and if more than ``capacity`` keys are held,
the (capacity+1)-th largest count is subtracted from all of them and keys at or
below zero are dropped.  Every subtraction removes at least capacity+1 times its
amount from the partition total, so a key's count is under-estimated by at most
rows / (capacity + 1).  Summaries of different partitions add up with the same
bound over all rows (Agarwal et al., "Mergeable Summaries", PODS 2012), so the
merge is an ordinary grouped sum over at most partitions * capacity rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _summarise(key: str, capacity: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[key].value_counts()
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters - cut
                counters = counters[counters > 0]
        yield pd.DataFrame(
            {key: counters.index.astype("int64"), "estimate": counters.values.astype("int64")}
        )

    return run


def frequent_items(
    df: DataFrame, key: str, support: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Keys holding at least ``support`` of the non-null rows of an integer column.

    Every key with at least support * N rows is returned, none with fewer than
    (support - error) * N, and each ``rows`` estimate lies between the true count
    minus error * N and the true count.  Memory per task is bounded by
    1 / error counters whatever the number of distinct keys.
    """
    if not 0 < error < support <= 1:
        raise ValueError("need 0 < error < support <= 1")
    capacity = math.ceil(1.0 / error)
    keys = df.select(F.col(key).cast("bigint").alias(key)).where(F.col(key).isNotNull())
    total = keys.count()
    summaries = keys.mapInPandas(_summarise(key, capacity), f"{key} bigint, estimate bigint")
    merged = summaries.groupBy(key).agg(F.sum("estimate").alias("rows"))
    floor = (support - error) * total
    return merged.where(F.col("rows") >= F.lit(floor)).select(key, "rows")
