"""Near-duplicate vectors by a forest of random-projection trees.

Every tree halves the vectors again and again at the median of a random direction.  Vectors near
a cut go to both sides, so close vectors rarely part.  Vectors that share a leaf in any tree
are compared by exact cosine, and linked ones are united.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from starmart.llm.components import connected_components, spanning_links
from starmart.llm.inner_products import usable
from starmart.llm.staging import staged
from starmart.sources.tables import read_table

SIMILARITY = 0.95
TREES = 4
LEAF_ROWS = 4096  # rows a leaf should hold, and rows of one side of a comparison
SAMPLE_ROWS = 50_000  # vectors from which the cuts are set; all vectors are placed
LEAST_SPREAD = 1e-9  # vectors closer than this along a cut's direction are one bundle, which no cut divides
SPILL = 1.0  # half width of the shared band at a cut, in deviations of a close pair's distance


@dataclass
class Node:
    """A cut with its two sides, or a leaf with its number."""

    leaf: int
    direction: np.ndarray | None = None
    cut: float = 0.0
    sides: tuple[Node, Node] | None = None


def grow(sample: np.ndarray, rows_each: float, leaf_rows: int, rng: np.random.Generator, leaf: int = 1) -> Node:
    """A tree over unit vectors, each standing for ``rows_each`` rows."""
    if len(sample) * rows_each <= leaf_rows or len(sample) < 64:
        return Node(leaf)
    direction = rng.standard_normal(sample.shape[1])
    direction /= np.linalg.norm(direction)
    places = sample @ direction
    if np.ptp(places) < LEAST_SPREAD:
        return Node(leaf)
    cut = float(np.median(places))
    sides = [grow(sample[side], rows_each, leaf_rows, rng, 2 * leaf + n) for n, side in enumerate((places <= cut, places > cut))]
    return Node(leaf, direction, cut, tuple(sides))


def leaves_of(node: Node, vectors: np.ndarray, rows: np.ndarray, band: float) -> Iterator[tuple[np.ndarray, int]]:
    """(rows, leaf number) for every leaf below ``node`` that some of the rows reach."""
    if node.sides is None or not len(rows):
        if len(rows):
            yield rows, node.leaf
        return
    places = vectors[rows] @ node.direction - node.cut
    yield from leaves_of(node.sides[0], vectors, rows[places <= band], band)
    yield from leaves_of(node.sides[1], vectors, rows[places > -band], band)


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors of equal length as rows of length one, in double precision."""
    rows = np.stack(vectors.to_list()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of extreme values finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def compare_tile(tile: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links between the two blocks of a tile that no earlier shared leaf has shown.

    Returns rows (a, null, n) with the number of vectors that ``a`` is linked to here, and rows
    (a, b, 0) with links that connect all that is linked.
    """
    low = (tile["block"] == tile["low"]).to_numpy()
    high = (tile["block"] == tile["high"]).to_numpy()
    ids, copies, vectors = tile["rep"].to_numpy(), tile["copies"].to_numpy(), unit_rows(tile["embedding"])
    leaf = tile["leaf"].iat[0]
    earlier, column = np.unique(np.concatenate([np.r_[x[x < leaf], -1] for x in tile["leaves"]]), return_inverse=True)
    shared = np.zeros((len(tile), len(earlier)), np.float32)
    shared[np.repeat(np.arange(len(tile)), [(x < leaf).sum() + 1 for x in tile["leaves"]]), column] = earlier[column] >= 0
    mine, theirs = np.flatnonzero(low), np.flatnonzero(high)
    same = tile["low"].iat[0] == tile["high"].iat[0]
    degree = np.zeros(len(tile), np.int64)

    def neighbours() -> Iterator[tuple[int, np.ndarray]]:
        for start in range(0, len(mine), 512):
            rows = mine[start : start + 512]
            near = vectors[rows] @ vectors[theirs].T >= similarity
            near &= rows[:, None] != theirs
            if near.any():
                near &= shared[rows] @ shared[theirs].T == 0
            degree[rows] += near @ copies[theirs]
            if not same:
                degree[theirs] += copies[rows] @ near
            for n in np.flatnonzero(near.any(axis=1)):
                yield int(rows[n]), theirs[near[n]]

    links = spanning_links(len(tile), neighbours())
    linked = np.flatnonzero(degree)
    counts = pd.DataFrame({"a": ids[linked], "b": pd.NA, "n": degree[linked]})
    pairs = pd.DataFrame([(ids[x], ids[y], 0) for x, y in links], columns=["a", "b", "n"])
    return pd.concat([counts, pairs]).astype({"a": "Int64", "b": "Int64", "n": "Int64"})


def near_duplicate_vectors(
    vectors: DataFrame, similarity: float = SIMILARITY, trees: int = TREES, leaf_rows: int = LEAF_ROWS
) -> DataFrame:
    """Link vectors whose cosine is at least ``similarity`` and unite what is linked.

    Takes ``vec_id`` and ``embedding`` (other columns are ignored) and returns ``vec_id,
    n_links, component_id, kept``, one row per distinct ``vec_id``.  Vectors that are null, zero
    or hold a null or non-finite component link with nothing, and vectors of different length do
    not link with each other.  Equal vectors are compared once, as one vector with copies.  Rows
    with a null id are left out.  Of a repeated id with several vectors, each vector's links
    count and the id belongs to one component.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint"), "embedding").where("vec_id is not null")
    good = rows.where(usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0))
    distinct = staged(
        good.distinct().groupBy("embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")), "distinct_vectors"
    )
    total = distinct.count()
    share = min(1.0, SAMPLE_ROWS / max(1, total))
    sample = distinct.where(F.pmod(F.xxhash64("rep"), F.lit(1_000_000)) < int(share * 1_000_000)).select("embedding").toPandas()
    forests: dict[int, list[Node]] = {}
    for width, group in sample.groupby(sample["embedding"].map(len)):
        rng = np.random.default_rng(width)
        forests[width] = [grow(unit_rows(group["embedding"]), 1 / share, leaf_rows, rng) for _ in range(trees)]
    shared = vectors.sparkSession.sparkContext.broadcast(forests)
    apart = SPILL * np.sqrt(2 - 2 * similarity)  # distance of a pair that is just close enough

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for width, group in frame.groupby(frame["embedding"].map(len)):
                units = unit_rows(group["embedding"])
                every, found = np.arange(len(group)), [[] for _ in range(len(group))]
                for n, tree in enumerate(shared.value.get(width, [Node(1)])):
                    for reached, leaf in leaves_of(tree, units, every, apart / np.sqrt(width) / 2):
                        for row in reached:
                            found[row].append((width << 40) + (n << 32) + leaf)
                yield group.assign(leaves=found)

    placed = staged(
        distinct.mapInPandas(place, StructType([*distinct.schema, StructField("leaves", ArrayType(LongType()))]))
        .withColumn("leaf", F.explode("leaves")),
        "forest_leaves",
    )
    sizes = staged(placed.groupBy("leaf").agg(F.ceil(F.count("*") / leaf_rows).cast("int").alias("blocks")), "leaf_sizes")
    # A leaf with more rows than one side of a comparison is compared block by block.
    tiles = (
        placed.join(sizes, "leaf")
        .withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .groupBy("leaf", "low", "high")
        .applyInPandas(lambda tile: compare_tile(tile, similarity), "a bigint, b bigint, n bigint")
    )
    found = staged(tiles, "vector_links")
    groups = connected_components(found.where("b is not null")).toDF("rep", "linked")
    degrees = found.where("b is null").groupBy("a").agg(F.sum("n").alias("others")).withColumnRenamed("a", "rep")
    judged = staged(distinct.join(degrees, "rep", "left").join(groups, "rep", "left"), "judged_vectors").select(
        "embedding", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("linked", "rep").alias("c")
    )
    return (
        rows.distinct()
        .join(judged, "embedding", "left")
        .groupBy("vec_id")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_links"), F.coalesce(F.min("c"), F.col("vec_id")).alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def run_near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all embeddings."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
