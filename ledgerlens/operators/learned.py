"""A header-to-field mapper learned from accepted mapping proposals.

Training examples are the accepted direct mappings: (register type,
normalised header, value profile of the column) -> canonical field. The model
is two small tables learned with aggregates:

* header votes: per (register type, normalised header) the field it was
  mapped to most often, with its support and share;
* value centroids: per (register type, field) the mean share of values shaped
  like a number, date, GSTIN, PAN, section or flag.

A column of a new file takes the voted field of its header when the header has
been seen, else the field whose centroid is nearest to its value profile. Each
field then keeps its best column and each column its best field. The centroid
table has one row per register type and field, a bounded size, so it is
broadcast; the header votes grow with the header vocabulary and are joined as
adaptive execution decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.mapping import named_files, normalise_header

SHAPES = ["share_number", "share_date", "share_gstin", "share_pan", "share_section", "share_flag"]


def _columns(files: DataFrame, profiles: DataFrame) -> DataFrame:
    f = named_files(files).filter(F.size("headers") > 0).select("file_id", "doc_type")
    return profiles.join(f, "file_id").withColumn("norm", normalise_header(F.col("column_name")))


def training_examples(accepted: DataFrame, files: DataFrame, profiles: DataFrame) -> DataFrame:
    direct = accepted.filter(F.col("kind") == "direct").select("file_id", "field", "source_column")
    cols = _columns(files, profiles)
    # A repeated header maps to its first occurrence, as the cell table names it.
    first = cols.groupBy("file_id", "column_name").agg(F.min("column_index").alias("column_index"))
    return direct.join(first, (direct.file_id == first.file_id) & (direct.source_column == first.column_name)).drop(
        first.file_id).join(cols.drop("column_name"), ["file_id", "column_index"])


def learn_header_model(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(header votes, value centroids) learned from training examples."""
    votes = examples.groupBy("doc_type", "norm", "field").agg(F.count(F.lit(1)).alias("support"))
    w = Window.partitionBy("doc_type", "norm").orderBy(F.col("support").desc(), "field")
    total = F.sum("support").over(Window.partitionBy("doc_type", "norm"))
    votes = votes.withColumn("share", F.col("support") / total).withColumn("r", F.row_number().over(w)).filter(
        "r = 1").drop("r")
    centroids = examples.groupBy("doc_type", "field").agg(
        *[F.avg(F.coalesce(F.col(s), F.lit(0.0))).alias(s) for s in SHAPES], F.count(F.lit(1)).alias("support"))
    return votes, centroids


def apply_header_model(files: DataFrame, profiles: DataFrame, votes: DataFrame, centroids: DataFrame) -> DataFrame:
    """Predicted field per column of every named file, one-to-one within a file."""
    cols = _columns(files, profiles)
    by_header = cols.join(votes.select("doc_type", "norm", "field", F.col("share").alias("score"),
                                       "support"), ["doc_type", "norm"]).withColumn(
        "method", F.lit("header"))
    unseen = cols.join(votes.select("doc_type", "norm"), ["doc_type", "norm"], "left_anti")
    c = centroids.select("doc_type", "field", "support", *[F.col(s).alias("c_" + s) for s in SHAPES])
    dist = sum((F.coalesce(F.col(s), F.lit(0.0)) - F.col("c_" + s)) ** 2 for s in SHAPES)
    near = unseen.join(F.broadcast(c), "doc_type").withColumn("score", 1 / (1 + F.sqrt(dist)))
    wn = Window.partitionBy("file_id", "column_index").orderBy(F.col("score").desc(), "field")
    near = near.withColumn("r", F.row_number().over(wn)).filter("r = 1").drop("r").withColumn(
        "method", F.lit("profile"))
    keep = ["file_id", "doc_type", "column_index", "column_name", "field", "method", "score", "support"]
    cand = by_header.select(*keep).unionByName(near.select(*keep))
    rank = F.when(F.col("method") == "header", 1.0 + F.col("score")).otherwise(F.col("score"))
    wf = Window.partitionBy("file_id", "field").orderBy(rank.desc(), "column_index")
    best = cand.withColumn("_rank", rank).withColumn("r", F.row_number().over(wf)).filter("r = 1").drop("r")
    wc = Window.partitionBy("file_id", "column_index").orderBy(F.col("_rank").desc(), "field")
    best = best.withColumn("r", F.row_number().over(wc)).filter("r = 1").drop("r", "_rank")
    return best.select(
        *keep[:6], F.col("score").cast("double").alias("score"), F.col("support").cast("bigint").alias("support"))


def held_out_accuracy(predicted: DataFrame, accepted: DataFrame) -> DataFrame:
    """Share of accepted direct mappings of the predicted files that the model reproduces."""
    truth = accepted.filter(F.col("kind") == "direct").select("file_id", "field", "source_column").join(
        predicted.select("file_id").distinct(), "file_id", "left_semi")
    j = truth.join(predicted.select("file_id", "field", F.col("column_name").alias("predicted")),
                   ["file_id", "field"], "left")
    return j.agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("predicted") == F.col("source_column")).alias("correct")).withColumn(
        "accuracy", F.col("correct") / F.col("n"))
