"""Primary- and foreign-key checks for Parquet tables, which enforce no keys.

The checks are DataFrame queries: they return the offending keys, or count the
rows that break a rule, so a loader can refuse a write before it starts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``column`` of the checked table refers to ``keys[key_column]``.

    Set ``unique`` for stored keys that occur once each, which need no ``distinct``."""

    column: str
    keys: DataFrame
    key_column: str
    unique: bool = False


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values that break a primary key: the null key and keys on two or more rows.

    Columns: the key, ``rows`` (rows carrying it) and ``reason`` ('null' or
    'repeated').  An empty result means the key is valid.  The count is an
    aggregate with map-side combining, so a hot key costs no more than others.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col(key).isNull() | (F.col("rows") > 1)).select(
        F.col(key),
        F.col("rows"),
        F.when(F.col(key).isNull(), F.lit("null")).otherwise(F.lit("repeated")).alias("reason"),
    )


def tag_orphans(df: DataFrame, references: Sequence[Reference]) -> tuple[DataFrame, list]:
    """Left-join each dimension's distinct keys and return the frame with one
    boolean column expression per reference: true when the reference is non-null
    and has no dimension row.  Spark broadcasts a small key set; a large one is a
    sort-merge join.  Adaptive execution splits a key that very many rows share only
    if the keys come straight from a shuffle, as those of a ``unique`` reference do."""
    flags = []
    for i, ref in enumerate(references):
        dim_keys = ref.keys.select(F.col(ref.key_column).alias(f"_ref{i}"))
        if not ref.unique:
            dim_keys = dim_keys.distinct()
        dim_keys = dim_keys.withColumn(f"_hit{i}", F.lit(True))
        df = df.join(dim_keys, F.col(ref.column) == F.col(f"_ref{i}"), "left")
        flags.append(F.col(ref.column).isNotNull() & F.col(f"_hit{i}").isNull())
    return df, flags


def foreign_key_violations(df: DataFrame, key: str, references: Sequence[Reference]) -> DataFrame:
    """Rows whose non-null reference has no row in its dimension.

    One row per (key, column) violation with the offending ``value``; a null
    reference is allowed, and a row with two orphaned references gives two rows.
    The checked table is read once for all references.
    """
    narrow = df.select(key, *[ref.column for ref in references])
    tagged, flags = tag_orphans(narrow, references)
    entries = F.array(
        *[
            F.when(
                flag,
                F.struct(
                    F.lit(ref.column).alias("column"),
                    F.col(ref.column).cast("bigint").alias("value"),
                ),
            )
            for ref, flag in zip(references, flags)
        ]
    )
    return (
        tagged.select(F.col(key), F.explode(entries).alias("_v"))
        .where(F.col("_v").isNotNull())
        .select(key, "_v.column", "_v.value")
    )


def check_keys(
    df: DataFrame,
    key: str,
    references: Sequence[Reference] = (),
    stored: DataFrame | None = None,
    buckets: int | None = None,
) -> tuple[int, int]:
    """(rows, violations): the number of rows of ``df`` and of rows breaking any key
    rule, each row counted once, from one aggregate pass.

    Rules: the primary key is non-null, unique within ``df`` and absent from
    ``stored`` (the rows already in the target table); every non-null reference
    exists in its dimension.  Reference checks tag each row; the key rules are then
    decided per key value from an aggregate, so no row-level self-join is needed.

    ``stored`` must hold every key once, as a checked table does.  If its table is bucketed by
    the key, pass the number of ``buckets``: the keys of ``df`` are then dealt alike, and the stored
    ones are read in place instead of being shuffled.
    """
    per_key = key_tallies(df, key, references, stored, buckets)
    key_broken = F.col(key).isNull() | (F.col("_n") > 1) | F.col("_stored").isNotNull()
    total = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
        F.coalesce(
            F.sum(F.when(key_broken, F.col("_n")).otherwise(F.col("_orphans"))), F.lit(0)
        ).alias("v"),
    ).first()
    return int(total["rows"]), int(total["v"])


def key_tallies(
    df: DataFrame, key: str, references: Sequence[Reference], stored: DataFrame | None, buckets: int | None
) -> DataFrame:
    """Per key value of ``df``: its rows ``_n``, those with an unknown reference ``_orphans``, and ``_stored``,
    true if the key is stored already, else null."""
    df, orphan_flags = tag_orphans(df, references)
    orphan = F.lit(False)
    for flag in orphan_flags:
        orphan = orphan | flag
    tagged = df.select(F.col(key), orphan.alias("_orphan"))
    if buckets:
        tagged = tagged.repartition(buckets, key)
    per_key = tagged.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("_orphan").cast("long")).alias("_orphans"),
    )
    if stored is None:
        return per_key.withColumn("_stored", F.lit(None).cast("boolean"))
    stored_keys = stored.select(F.col(key).alias("_stored_key")).withColumn("_stored", F.lit(True))
    return per_key.join(stored_keys, F.col(key) == F.col("_stored_key"), "left")


def count_violations(
    df: DataFrame,
    key: str,
    references: Sequence[Reference] = (),
    stored: DataFrame | None = None,
) -> int:
    """Number of rows breaking any key rule, each row counted once (see
    :func:`check_keys`)."""
    return check_keys(df, key, references, stored)[1]
