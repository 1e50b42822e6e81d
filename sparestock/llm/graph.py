"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparestock.llm.tables import keep

# Edges that one task takes at least; with fewer edges than this, a step needs no shuffle.
TASK_EDGES = 1 << 19


def _links(*ends: tuple[str, str]) -> Column:
    """Several links ``a, b`` from each row.  Unlike a union, this leaves a table of one partition in one."""
    return F.inline(F.array(*(F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in ends)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.select(_links(("a", "b"), ("b", "a")))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them; here ``a > b`` in every edge."""
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    return edges.join(low, "a").select(_links(("a", "low"), ("b", "low"))).where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for each node of the undirected edges ``a, b``: the smallest node reachable.

    Alternates large-star and small-star steps until the edges stay the same;
    they then form one star per component.  No step gathers a node's
    neighbours: each takes a minimum, which is combined before the shuffle,
    and joins it back, where Spark splits a node with very many neighbours.
    Edges with a null end and loops are ignored.  No edges give no rows.
    """
    current = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current = keep(current, "edges")
    before = None
    while True:
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark[0] == 0 or mark == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                current.select("b", "b").distinct()
            )
        if before is None and mark[0] < TASK_EDGES:
            # The links may lie in a file for each partition that found some; one task would open them one by one.
            current = keep(current.repartition(1), "edges")
        before = mark
        few = current.coalesce(mark[0] // TASK_EDGES + 1)
        current = keep(_small_star(_large_star(few)), "edges")
