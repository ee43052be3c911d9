"""Exact top-k search by integer inner product over vectors stored dimension by dimension.

A tile compares one block of queries with one block of candidates.  Scores build up over a
few dimensions at a time; the length of what is left of both vectors bounds how much a
score can still change, and only candidates that can still reach the top k stay.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.tables import read_table

SCALE = 64
TOP = 20
QUERY_BLOCK = 8192
CANDIDATE_BLOCK = 4096
DIMENSIONS_AT_ONCE = 8


def usable(vector: Column) -> Column:
    """True for a vector without null, NaN or infinite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad


def scaled_columns(vectors: pa.ChunkedArray, width: int, scale: int = SCALE) -> np.ndarray:
    """Components times ``scale``, rounded down, one row per dimension; missing ones are 0."""
    lists = vectors.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    rows = np.repeat(np.arange(len(lengths)), lengths)
    places = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    columns = np.zeros((width, len(lengths)))
    columns[places, rows] = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    return columns


def best_in_tile(queries: np.ndarray, query_ids: np.ndarray, columns: np.ndarray, ids: np.ndarray, k: int) -> list[tuple]:
    """(query id, id, score) of each query's ``k`` best candidates, ties to smaller ids.

    An id with several vectors counts once, by its best score.
    """
    width = len(columns)
    enough = k + len(ids) - len(np.unique(ids))  # so many rows hold at least k ids
    order = np.argsort(-(columns**2).sum(axis=1), kind="stable")  # heavy dimensions first
    columns, queries = columns[order], queries[order].T
    edges = [*range(0, width, DIMENSIONS_AT_ONCE), width]
    left_of = lambda x: np.sqrt(np.add.reduceat(x**2, edges[:-1], axis=0)[::-1].cumsum(axis=0)[::-1]) if width else x
    rest, query_rest = left_of(columns), left_of(queries.T)
    found = []
    for n, (query, query_id) in enumerate(zip(queries, query_ids)):
        alive = np.flatnonzero(ids != query_id)
        score = np.zeros(len(alive))
        for step, (start, stop) in enumerate(zip(edges, edges[1:])):
            score += query[start:stop] @ columns[start:stop, alive]
            if stop < width and len(alive) > enough:
                spread = rest[step + 1, alive] * query_rest[step + 1, n] * (1 + 1e-9) + 1e-6
                floor = np.partition(score - spread, -enough)[-enough]
                keep = score + spread >= floor
                alive, score = alive[keep], score[keep]
        best = np.lexsort((ids[alive], -score))[:enough]
        if enough > k:
            best = best[np.sort(np.unique(ids[alive[best]], return_index=True)[1])][:k]
        found += zip([query_id] * len(best), ids[alive[best]].tolist(), score[best].tolist())
    return found


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int = TOP, scale: int = SCALE) -> DataFrame:
    """Each query's ``k`` candidates with the largest inner product of scaled vectors.

    Both frames hold ``vec_id`` and ``embedding``; other columns are ignored.  Returns
    ``query_id, rank, vec_id, score``, ties to the smaller ``vec_id``.  A query does not find its
    own id.  Rows with a null id, a null vector or a null or non-finite component take no part;
    repeated rows count once, and an id with several vectors by its best score; a shorter vector counts as filled up with zeros.  Scores are
    exact while they stay below 2^53.
    """
    tidy = lambda df: df.select(F.col("vec_id").cast("bigint"), "embedding").where(
        F.col("vec_id").isNotNull() & usable(F.col("embedding"))
    )
    queries, candidates = tidy(queries), tidy(candidates)
    size, width = candidates.agg(F.count("*"), F.max(F.size("embedding"))).first()
    asked, query_width = queries.agg(F.count("*"), F.max(F.size("embedding"))).first()
    width = max(width or 0, query_width or 0)
    blocks, query_blocks = max(1, -(-size // CANDIDATE_BLOCK)), max(1, -(-asked // QUERY_BLOCK))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.distinct().withColumn("q", block(query_blocks)).withColumn("c", every(blocks))
    right = candidates.distinct().withColumn("c", block(blocks)).withColumn("q", every(query_blocks))

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        rows = []
        if len(asked) and len(held):
            rows = best_in_tile(
                scaled_columns(asked["embedding"], width, scale), asked["vec_id"].to_numpy(),
                scaled_columns(held["embedding"], width, scale), held["vec_id"].to_numpy(), k,
            )
        query_id, vec_id, score = zip(*rows) if rows else ((), (), ())
        return pa.table(
            {"query_id": pa.array(query_id, pa.int64()), "vec_id": pa.array(vec_id, pa.int64()), "score": pa.array(map(int, score), pa.int64())}
        )

    found = left.groupBy("q", "c").cogroup(right.groupBy("q", "c")).applyInArrow(compare, "query_id bigint, vec_id bigint, score bigint")
    by_query = "query_id ORDER BY score DESC, vec_id"
    return (
        found.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.expr(f"row_number() OVER (PARTITION BY {by_query})"))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def run_top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all vectors."""
    vectors = read_table(spark, folder, "embeddings")
    return top_inner_products(vectors.where("vec_id % 20 = 0"), vectors)
