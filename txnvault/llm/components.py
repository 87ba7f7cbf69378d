"""Connected components of a graph that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnvault.llm.store import stored


def _lowest(pairs: DataFrame) -> DataFrame:
    # Stored, so that the join with it can split a node that has very many links.
    return stored(pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "components-low")


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has one link to a smaller node, or is one that others link to."""
    roles = links.select(F.col("a").alias("node"), F.lit(1).alias("leaf")).unionByName(links.select(F.col("b").alias("node"), F.lit(0).alias("leaf")))
    both = (F.sum("leaf") > 1) | ((F.max("leaf") == 1) & (F.min("leaf") == 0))
    return roles.groupBy("node").agg(both.alias("both")).where("both").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``).

    Alternates two steps until all components are stars around their smallest
    node: link every node's larger neighbours to its smallest one, then its
    smaller neighbours and itself. Neighbours are only ever reduced to their
    minimum, never gathered, and each step is written to the shared folder.
    Repeated links and links from a node to itself change nothing.
    """
    ordered = lambda df: df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(ordered(links), "components")
    while not _are_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = stored(larger.where("a <> b").distinct(), "components-large")
        low = _lowest(larger)
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(ordered(smaller.unionByName(low.select("a", F.col("low").alias("b")))), "components-small")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
