"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns ``a``, ``b``).

    ``root`` is the smallest node of the component. Edges are rewired to ever
    smaller neighbours, alternately from each node's larger neighbours and from
    its smaller ones, until every component is a star around its smallest node.
    The number of rounds grows with the logarithm of the longest path. Nothing
    is gathered per node: a minimum is aggregated and joined back, so a node
    with very many neighbours is no burden on one task.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    star = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    star, before = star.checkpoint(), None
    while True:
        both = star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        star = (both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                .distinct())
        least = star.groupBy("a").agg(F.min("b").alias("m"))
        star = (star.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                .unionByName(least.withColumnRenamed("m", "b")).distinct().checkpoint())
        now = star.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = star.select("b").distinct()
            return star.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                roots.select(F.col("b").alias("node"), F.col("b").alias("root")))
        before = now
