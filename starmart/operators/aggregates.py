"""Grouped totals with the two null rules the reports use, and ordering helpers.

Money and other decimal measures are summed exactly and returned as doubles: a double
sum depends on how rows are split over partitions, an exact one does not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import exact_parts, parts_value, sum_parts


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_total(value: Column | str) -> Column:
    """Exact sum of a number or valid number text, returned as double; null when all null."""
    return parts_value(sum_parts(exact_parts(value)))


def exact_mean(value: Column | str) -> Column:
    """Mean of the non-null values: exact sum over the count; null if none."""
    return F.try_divide(exact_total(value), F.count(_col(value)))


def group_sum_known_keys(df: DataFrame, key: str, value: Column | str, alias: str) -> DataFrame:
    """Sum by key, pandas style: rows with a null key are dropped, and a group whose
    values are all null totals 0.0.  The null-key filter reaches the scan."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.coalesce(exact_total(value), F.lit(0.0)).alias(alias))
    )


def group_sum(df: DataFrame, key: str, value: Column | str, alias: str) -> DataFrame:
    """Sum by key, SQL style: a null key is its own group and an all-null group is null."""
    return df.groupBy(key).agg(exact_total(value).alias(alias))


def group_avg(df: DataFrame, key: str, value: Column | str, alias: str) -> DataFrame:
    """Unweighted mean by key, skipping null values; null for a group without values."""
    return df.groupBy(key).agg(exact_mean(value).alias(alias))


def grand_total(df: DataFrame, value: Column | str, alias: str) -> DataFrame:
    """One-row total of a column; 0.0 for empty input or when every value is null."""
    return df.agg(F.coalesce(exact_total(value), F.lit(0.0)).alias(alias))


def sort_desc(df: DataFrame, measure: str, ties: Sequence[str]) -> DataFrame:
    """Measure descending with nulls last, then the tie columns ascending, nulls last."""
    return df.orderBy(
        F.col(measure).desc_nulls_last(), *[F.col(t).asc_nulls_last() for t in ties]
    )


def top_n(df: DataFrame, measure: str, ties: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows of :func:`sort_desc`; Spark plans a per-task top-n and a
    final merge, never a full sort."""
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    return sort_desc(df, measure, ties).limit(n)
