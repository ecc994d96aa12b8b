"""Connected components of very large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import written


def _step(links: DataFrame, near: DataFrame) -> DataFrame:
    """Links every ``far`` end and its node to the node's smallest neighbour.

    The smallest neighbours are written first, so the join reads both sides
    through a shuffle whose large partitions Spark splits: a node with very
    many links doesn't land in one task.
    """
    least = written(near.groupBy("node").agg(F.min("other").alias("least")), "least")
    return links.join(least, "node")


def _state(edges: DataFrame) -> tuple:
    """Two tables of links with the same state are taken to be equal."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node
    that it is connected with, itself included.

    Alternates two steps until nothing changes. The first links a node's larger
    neighbours to its smallest one, the second does so with its smaller
    neighbours. Both keep components as they are, never add links, and shorten
    paths, so a few rounds suffice for long chains too. Every round is
    written to shared storage. Links with a null or equal ends are ignored; no
    links give no rows.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a IS NOT NULL AND b IS NOT NULL AND a > b").distinct(), "links")
    state = _state(edges)
    while True:
        both = edges.selectExpr("a AS node", "b AS other").union(edges.selectExpr("b AS node", "a AS other"))
        least = both.union(edges.selectExpr("b AS node", "b AS other"))
        larger = _step(both.where("other > node"), least).selectExpr("other AS a", "least AS b")
        edges = written(larger.where("a > b").distinct(), "large-star")
        smaller = edges.selectExpr("a AS node", "b AS other")
        joined = _step(smaller, smaller)
        edges = written(joined.selectExpr("node AS a", "least AS b").union(joined.selectExpr("other AS a", "least AS b"))
                        .where("a > b").distinct(), "small-star")
        before, state = state, _state(edges)
        if state == before:
            roots = edges.selectExpr("b AS node", "b AS component").distinct()
            return edges.selectExpr("a AS node", "b AS component").union(roots)
