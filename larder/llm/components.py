"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (columns a, b) the smallest node it can reach.

    Returns node, component (nodes without a link to another node are absent).
    Every pass replaces the links by as many or fewer links to smaller
    neighbours, first across all neighbours, then among the smaller ones, until
    every node points straight at its component's smallest node. No group of
    links is ever gathered: a node with very many links is only aggregated and
    joined. Each pass is written to the session's checkpoint folder.
    """
    links = links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct().checkpoint()
    before = None
    while (state := _signature(links)) != before:
        before = state
        both = links.union(links.select("low", "node"))
        nearest = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("nearest"))
        links = (both.where("low > node").join(nearest, "node")
                 .select(F.col("low").alias("node"), F.col("nearest").alias("low")).distinct())
        nearest = links.groupBy("node").agg(F.min("low").alias("nearest"))
        joined = links.join(nearest, "node").where("low <> nearest")
        links = (joined.select(F.col("low").alias("node"), F.col("nearest").alias("low"))
                 .union(nearest).distinct().checkpoint())
    component = links.select("node", F.col("low").alias("component"))
    return component.union(component.select("component", "component").distinct())


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(20)"))).first())
