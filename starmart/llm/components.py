"""Connected components of link graphs, in one process and over the cluster."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.staging import staged


def spanning_links(n: int, neighbours: Iterable[tuple[int, np.ndarray]]) -> list[tuple[int, int]]:
    """At most ``n - 1`` links that connect what all the given links connect.

    ``neighbours`` yields (row, linked rows) with rows numbered from 0.  A dense
    group of copies thereby leaves a task as a tree, not as all of its pairs.
    """
    group = np.arange(n)
    links = []
    for row, linked in neighbours:
        others, first = np.unique(group[linked], return_index=True)
        new = others != group[row]
        if new.any():
            links += [(row, int(linked[k])) for k in first[new]]
            group[np.isin(group, others[new])] = group[row]
    return links


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node in ``links(a bigint, b bigint)``.

    Returns ``node, component``, one row per node that has a link; ``component`` is
    the smallest node reachable.  Links may repeat or run either way; rows with a
    null end and links from a node to itself are ignored; no links give no rows.

    Every round moves each node to the neighbour that comes first in a hashed order
    and contracts the graph, which shrinks it by a constant factor on any shape.
    Rounds are staged, so both sides of each join come straight from a shuffle and
    adaptive execution can split a node that very many links share.
    """
    forward = links.select("a", "b").where("a <> b")
    graph = staged(forward.unionByName(forward.selectExpr("b as a", "a as b")).distinct(), "links")
    reached = None
    place = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("id"))
    while not graph.isEmpty():
        moves = staged(
            graph.groupBy("a")
            .agg(F.min(place("b")).alias("first"))
            .select(F.col("a").alias("node"), F.least("first", place("a"))["id"].alias("to")),
            "moves",
        )
        if reached is None:
            reached = moves.withColumnRenamed("to", "root")
        else:
            reached = staged(
                reached.join(moves.withColumnRenamed("node", "root"), "root", "left").select(
                    reached["node"], F.coalesce("to", reached["root"]).alias("root")
                ),
                "reached",
            )
        graph = staged(
            graph.join(moves.selectExpr("node as a", "to as x"), "a")
            .join(moves.selectExpr("node as b", "to as y"), "b")
            .where("x <> y")
            .selectExpr("x as a", "y as b")
            .distinct(),
            "links",
        )
    if reached is None:
        return graph.selectExpr("a as node", "b as component")
    smallest = staged(reached.groupBy("root").agg(F.min("node").alias("component")), "roots")
    return reached.join(smallest, "root").select("node", "component")
