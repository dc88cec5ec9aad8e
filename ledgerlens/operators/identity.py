"""Vendor identities: name spellings linked through shared GSTINs.

Every register row carrying both a vendor name and a well-formed GSTIN links
the two. The identities are the connected components of that bipartite graph,
found over the distinct links, not the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import norm_key
from ledgerlens.operators.components import connected_components
from ledgerlens.operators.mapping import GSTIN_SHAPE
from ledgerlens.session import ensure_checkpoint_dir


def vendor_keys(df: DataFrame) -> DataFrame:
    """Name key (stripped, upper) and GSTIN key (stripped, upper, well-formed or null)."""
    g = norm_key(F.col("vendor_gstin"))
    return df.select(norm_key(F.col("vendor_name")).alias("name_key"),
                     F.when(g.rlike(GSTIN_SHAPE), g).alias("gstin_key")).filter(
        F.col("name_key").isNotNull() & (F.col("name_key") != ""))


def vendor_identity_clusters(purchase: DataFrame, gstr2b: DataFrame) -> DataFrame:
    """One row per vendor name key with its identity and the identity's size."""
    ensure_checkpoint_dir(purchase.sparkSession)
    rows = vendor_keys(purchase).unionByName(vendor_keys(gstr2b))
    edges = rows.filter(F.col("gstin_key").isNotNull()).select("name_key", "gstin_key").distinct().checkpoint()
    # GSTIN nodes sort before names, so each identity's root is its smallest GSTIN.
    graph = edges.select(F.concat(F.lit("g"), "gstin_key").alias("a"), F.concat(F.lit("n"), "name_key").alias("b"))
    nodes = connected_components(graph).select(
        F.substring("node", 1, 1).alias("kind"), F.expr("substring(node, 2)").alias("key"),
        F.expr("substring(root, 2)").alias("cluster_id"))
    name_label = nodes.filter("kind = 'n'").select(F.col("key").alias("name_key"), "cluster_id")
    names = rows.groupBy("name_key").agg(F.count(F.lit(1)).alias("n_rows"))
    sizes = nodes.groupBy("cluster_id").agg(F.count_if(F.col("kind") == "n").alias("n_names"),
                                            F.count_if(F.col("kind") == "g").alias("n_gstins"))
    # Sizes join the linked names only; names without a GSTIN have no cluster to join on.
    out = names.join(name_label.join(sizes, "cluster_id"), "name_key", "left")
    return out.select(
        "name_key", "cluster_id",
        F.when(F.col("cluster_id").isNull(), F.lit(1)).otherwise(F.col("n_names")).cast("bigint").alias("n_names"),
        F.coalesce("n_gstins", F.lit(0)).cast("bigint").alias("n_gstins"),
        F.col("n_rows").cast("bigint").alias("n_rows"))
