"""Connected components of a graph given as links, for grouping near copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.session import materialize


def _with_least_neighbour(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with the smallest b of its a, or a itself if that is smaller."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return edges.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Return `node, component` for every node of `links (a, b)`; the component is its smallest node.

    Alternates two steps until the links are stars round the smallest nodes: every node hands its larger
    neighbours to its smallest one, then its smaller ones.  Links that form a long chain are halved in each
    round.  A hub's links are spread by the other end, so no step gathers them.  Links with a null end are
    ignored; a node linked only to itself is its own component.
    """
    links = links.select("a", "b").where("a is not null and b is not null")
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    loops = edges.where("a = b")
    edges, before = edges.where("a <> b"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_least_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _with_least_neighbour(large)
        edges = materialize(small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                            .unionByName(small.select("a", F.col("least").alias("b"))).distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    return (edges.unionByName(edges.select(F.col("b").alias("a"), "b")).unionByName(loops)
            .groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")))
