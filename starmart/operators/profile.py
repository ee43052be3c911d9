"""Profiling of raw and prepared tables, returned as DataFrames.

Each profile is one aggregate pass over the table; the per-column layout comes
from the schema, which Spark already holds on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, floor, nan

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from starmart.functions.numbers import round_half_even
from starmart.functions.text import MISSING_TOKENS, is_missing
from starmart.operators.ranking import freeze
from starmart.operators.selection import value_sketch, values_at_ranks

TOTAL_LABEL = "__total__"


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def select_numeric(df: DataFrame) -> DataFrame:
    """Only the numeric columns."""
    return df.select(*numeric_columns(df))


def inspect_table(df: DataFrame) -> DataFrame:
    """One row per column in schema order: ordinal, column_name, data_type, and the
    table's row and column counts repeated on every row."""
    fields = df.schema.fields
    described = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("ordinal"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
            )
            for i, f in enumerate(fields)
        ]
    )
    counted = df.agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(F.explode(described).alias("c"), "rows").select(
        F.col("c.ordinal").cast("int").alias("ordinal"),
        F.col("c.column_name").alias("column_name"),
        F.col("c.data_type").alias("data_type"),
        F.col("rows"),
        F.lit(len(fields)).cast("int").alias("columns"),
    )


def missing_value_profile(df: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Missing cells per column (only columns that have any) plus a total row.

    A cell is missing when it is null or, in a text column, exactly a missing token, or NaN in
    a floating-point column.
    """
    counts = [
        F.count_if(
            is_missing(F.col(f.name), tokens)
            if isinstance(f.dataType, StringType)
            else F.col(f.name).isNull() | F.isnan(f.name)
            if isinstance(f.dataType, (DoubleType, FloatType))
            else F.col(f.name).isNull()
        )
        .cast("long")
        .alias(f.name)
        for f in df.schema.fields
    ]
    wide = df.agg(*counts)
    long = wide.unpivot([], [f.name for f in df.schema.fields], "column_name", "missing")
    per_column = long.where(F.col("missing") > 0)
    total = long.agg(F.lit(TOTAL_LABEL).alias("column_name"), F.sum("missing").alias("missing"))
    return per_column.unionByName(total)


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """Rows that repeat an earlier row in every column (k equal rows count k - 1).

    Null equals null, so all-null rows are duplicates too.  Rows are counted by a hash first, and
    only those whose hashes meet are compared, so whole rows without a double are not
    shuffled while the list of meeting hashes is small enough for Spark to broadcast.
    """
    hashed = df.withColumn("_row_hash", F.xxhash64(*df.columns))
    meeting = freeze(hashed.groupBy("_row_hash").count().where("count > 1").select("_row_hash"), "meeting_hashes")
    groups = hashed.join(meeting, "_row_hash", "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_rows")
    )


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def table_shape(df: DataFrame, label: str, label_column: str = "table_name") -> DataFrame:
    """One row: the label, the row count and the column count."""
    return df.agg(
        F.lit(label).alias(label_column),
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(df.columns)).cast("int").alias("columns"),
    )


def stack_frames(frames: Sequence[DataFrame]) -> DataFrame:
    """Union of frames with the same columns."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def preview_rows(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in the given order (a per-task top-n, not a full sort)."""
    return df.orderBy(*[F.col(c).asc() for c in order]).limit(n)


_SUMMARY_COLUMNS = ("count", "mean", "std", "min", "q25", "q50", "q75", "max")


def _moments(v: Column) -> list[Column]:
    return [
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    ]


def numeric_summary(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per numeric column.

    Quartiles interpolate linearly between order statistics (1, 2, 3, 10 gives
    1.75, 2.5, 4.75); NaN counts as the largest value.  Values other than the count are
    rounded to two places, halves to even.  An input without rows gives an empty result; a column
    without values gives count 0 and nulls.  The input is read two or three times, but
    neither sorted nor stored (:func:`starmart.operators.selection.values_at_ranks`).
    """
    columns = list(columns) if columns is not None else numeric_columns(df)
    first = []
    for c in columns:
        v = F.col(c).cast("double")
        ordered = F.when(~F.isnan(v), v)
        first.append(F.struct(*_moments(v), F.count(ordered).alias("ordered"), value_sketch(ordered).alias("sketch")).alias(c))
    rows, *found = df.agg(F.count(F.lit(1)), *first).first()
    stats = dict(zip(columns, found))
    places = {(c, p): (s["count"] - 1) * p for c, s in stats.items() if s["count"] for p in (0.25, 0.5, 0.75)}
    wanted: dict[str, set[int]] = {}
    for (c, _), place in places.items():
        wanted.setdefault(c, set()).update(r for r in (floor(place), ceil(place)) if r < stats[c]["ordered"])
    values = values_at_ranks(df, wanted, {c: (s["ordered"], s["sketch"]) for c, s in stats.items()})

    def quantile(c: str, p: float) -> float | None:
        if (place := places.get((c, p))) is None:
            return None
        low, high = (values.get((c, r), nan) for r in (floor(place), ceil(place)))
        return low if place == floor(place) else (ceil(place) - place) * low + (place - floor(place)) * high

    summary = [
        (c, s["count"], s["mean"], s["std"], s["min"], *[quantile(c, p) for p in (0.25, 0.5, 0.75)], s["max"])
        for c, s in stats.items()
        if rows
    ]
    measures = [c for c in _SUMMARY_COLUMNS if c != "count"]
    schema = "column_name string, count bigint, " + ", ".join(f"{c} double" for c in measures)
    return df.sparkSession.createDataFrame(summary, schema).select(
        "column_name", "count", *[round_half_even(F.col(c)).alias(c) for c in measures]
    )


def approx_numeric_summary(
    df: DataFrame, columns: Sequence[str] | None = None, accuracy: int = 10000
) -> DataFrame:
    """As :func:`numeric_summary`, unrounded, with approximate quartiles in bounded
    memory: each quartile is a value of the column whose rank is within
    ``n / accuracy`` of the exact rank."""
    columns = list(columns) if columns is not None else numeric_columns(df)
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        quartiles = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
        named = [quartiles[i].alias(name) for i, name in enumerate(("q25", "q50", "q75"))]
        aggs.append(F.struct(F.lit(c).alias("column_name"), *_moments(v), *named).alias(c))
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs).where(F.col("_rows") > 0)
    return wide.select(F.explode(F.array(*columns)).alias("s")).select("s.column_name", *[f"s.{c}" for c in _SUMMARY_COLUMNS])
