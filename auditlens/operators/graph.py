"""Reachability over the grant graph: who gained permissions from whom.

Breadth-first search as iterated joins: each round joins the current
frontier with the edge list on the grantor and keeps targets not seen
before (left anti join against the visited set).  Rounds run until the
frontier is empty, so the result is exact whatever the graph's depth.  The
visited set is written to the shared checkpoint folder every round, which
keeps the plan and lineage from growing with the depth and lets a round
restart from the previous one after an executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.session import materialize


def grant_edges(auths: DataFrame) -> DataFrame:
    """Distinct (grantor, grantee) pairs of ``add`` events."""
    return auths.where((F.col("action") == "add") & (F.col("user_id") != "") & (F.col("target_user_id") != "")) \
        .select(F.col("user_id").alias("src"), F.col("target_user_id").alias("dst")).distinct()


def busiest_grantor(edges: DataFrame) -> str | None:
    """The account with the most distinct grantees (ties: smallest name)."""
    top = edges.groupBy("src").count().orderBy(F.col("count").desc(), F.col("src")).limit(1).collect()
    return top[0]["src"] if top else None


def grant_chain_reach(edges: DataFrame, start: str) -> DataFrame:
    """Accounts reachable from ``start`` with their shortest hop count."""
    edges = materialize(edges)
    spark = edges.sparkSession
    visited = spark.createDataFrame([(start, 0)], "user_id string, hops int")
    frontier = visited.select("user_id")
    hops = 0
    while True:
        hops += 1
        reached = frontier.join(edges, frontier["user_id"] == edges["src"]).select(F.col("dst").alias("user_id"))
        new = reached.distinct().join(visited, "user_id", "left_anti")
        new = materialize(new)
        if new.isEmpty():
            break
        visited = materialize(visited.unionByName(new.withColumn("hops", F.lit(hops))))
        frontier = new
    return visited.where(F.col("user_id") != F.lit(start))
