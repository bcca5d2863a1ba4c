"""Connected components of a link table, as repeated star contractions in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.workspace import cut_lineage


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every linked node with the smallest node reachable from it.

    ``links`` holds undirected pairs of long ids. Returns ``node, component`` for
    every node that has a link to another one; nodes without links are left to
    the caller. Each step links a node's larger neighbours to its smallest one,
    then a node's smaller neighbours to the smallest, until every tree is a
    star. Only aggregations and joins are used, so a node with very many links
    is split like any skewed join key. Rows with a null end are ignored.
    """
    edges = (
        links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("hi") != F.col("lo")))
        .distinct()
    )
    edges = cut_lineage(edges)
    before = None
    while True:
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
            edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
        )
        nearest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(nearest, "u").where("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        smallest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        joined = large.join(smallest, "hi")
        edges = cut_lineage(
            joined.where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
            .unionByName(smallest.select("hi", F.col("m").alias("lo")))
            .distinct()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
                edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
            )
        before = now
