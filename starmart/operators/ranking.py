"""Cut-offs and order statistics over a global ranking, without a single-task window.

A running total over a globally sorted table is usually written as a window
without a partition, which moves every row into one task.  Here the table is
range-partitioned on the sort key instead (Spark samples the key to make
balanced ranges); each row keeps the number of its range, and the result is
written as Parquet in the shared work folder, which freezes the ranges and cuts
the lineage.  Only per-range totals (one row per range) go to the driver.  The
range where the running total crosses the threshold is then scanned on its own:
one ordinary-sized task.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.plans.workspace import new_run_folder


def freeze(df: DataFrame, label: str = "frozen") -> DataFrame:
    """Write a frame as Parquet in a fresh folder below the shared work folder and
    read it back: the plan above runs once, and the lineage is cut, so a lost
    executor never recomputes it."""
    path = new_run_folder(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def ranged(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted on ``order``, each tagged with its range
    number ``_part``; range k holds only keys at or after those of range k-1."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    return freeze(sorted_rows.withColumn("_part", F.spark_partition_id()), "ranges")


def smallest_prefix_reaching(
    df: DataFrame,
    value: str,
    order: list[Column],
    share: Decimal,
    partitions: int | None = None,
) -> tuple[int, Decimal, Decimal, int]:
    """Smallest k such that the first k rows in ``order`` hold at least ``share`` of
    the total of ``value`` (a non-negative decimal column).

    Returns (k, prefix total at k, grand total, row count).  k is 0 when the
    total is 0.
    """
    ranked = ranged(df, order, partitions)
    stats = (
        ranked.groupBy("_part")
        .agg(F.sum(value).alias("s"), F.count(F.lit(1)).alias("n"))
        .orderBy("_part")
        .collect()
    )
    total = sum((Decimal(r["s"]) for r in stats if r["s"] is not None), Decimal(0))
    rows = sum(int(r["n"]) for r in stats)
    if total == 0:
        return 0, Decimal(0), total, rows
    threshold = total * share
    before_sum, before_n = Decimal(0), 0
    crossing = None
    for r in stats:
        s = Decimal(r["s"] or 0)
        if before_sum + s >= threshold:
            crossing = r["_part"]
            break
        before_sum += s
        before_n += int(r["n"])
    inside = ranked.where(F.col("_part") == crossing)
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = inside.select(
        F.row_number().over(Window.orderBy(*order)).alias("_pos"),
        (F.sum(value).over(w) + F.lit(before_sum)).alias("_running"),
    )
    hit = (
        running.where(F.col("_running") >= F.lit(threshold))
        .orderBy("_pos")
        .select("_pos", "_running")
        .first()
    )
    return before_n + int(hit["_pos"]), Decimal(hit["_running"]), total, rows


def exact_quantiles(
    values: DataFrame,
    group: str,
    value: str,
    probabilities: list[float],
    partitions: int | None = None,
) -> dict:
    """Exact quantiles per group without holding a group in one task.

    ``values`` has one row per (group, value) observation; nulls are skipped.
    Quantiles interpolate linearly between order statistics (1, 2, 3, 10 gives
    1.75, 2.5, 4.75 for the quartiles).  Observations are first counted per
    distinct (group, value) — an aggregate, so a value repeated on a third of the
    rows collapses map-side — and the distinct values are range-partitioned.
    Per-range totals (one row per range and group) give each group's size and
    locate every wanted rank; only the ranges holding one are scanned again, with
    a running count, and only the wanted rows come back.  Meant for a handful of
    groups (such as the columns of a table): the per-range totals and the wanted
    positions go through the driver.  Returns ``{(group, p): quantile}``; groups
    without values are absent.
    """
    spark = values.sparkSession
    counted = (
        values.where(F.col(value).isNotNull())
        .groupBy(group, value)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    ranked = ranged(counted, [F.col(group), F.col(value)], partitions)
    stats = ranked.groupBy("_part", group).agg(F.sum("_n").alias("n")).collect()
    spans: dict = {}
    for r in sorted(stats, key=lambda r: r["_part"]):
        spans.setdefault(r[group], []).append((r["_part"], int(r["n"])))
    wanted = {}
    for g, parts in spans.items():
        n = sum(c for _, c in parts)
        for p in probabilities:
            h = (n - 1) * p
            for rank in {math.floor(h), math.ceil(h)}:
                start = 0
                for part, c in parts:
                    if start + c > rank:
                        wanted[(g, rank)] = (part, rank - start)
                        break
                    start += c
    if not wanted:
        return {}
    group_type = values.schema[group].dataType.simpleString()
    targets = spark.createDataFrame(
        [(part, g, i) for (g, _), (part, i) in wanted.items()],
        f"_part int, `{group}` {group_type}, _i bigint",
    )
    running = Window.partitionBy("_part", group).orderBy(F.col(value)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    candidates = ranked.join(F.broadcast(targets.select("_part", group).distinct()), ["_part", group])
    spans_of_values = candidates.select(
        "_part", group, value, (F.sum("_n").over(running) - F.col("_n")).alias("_from"), "_n"
    )
    picked = (
        spans_of_values.join(F.broadcast(targets), ["_part", group])
        .where((F.col("_i") >= F.col("_from")) & (F.col("_i") < F.col("_from") + F.col("_n")))
        .select("_part", group, "_i", value)
        .collect()
    )
    found = {(r["_part"], r[group], r["_i"]): r[value] for r in picked}
    at = {key: found[(part, key[0], i)] for key, (part, i) in wanted.items()}
    out = {}
    for g, parts in spans.items():
        n = sum(c for _, c in parts)
        for p in probabilities:
            h = (n - 1) * p
            lo, hi = math.floor(h), math.ceil(h)
            v_lo, v_hi = at[(g, lo)], at[(g, hi)]
            out[(g, p)] = v_lo if lo == hi else (hi - h) * v_lo + (h - lo) * v_hi
    return out
