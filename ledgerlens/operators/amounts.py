"""Base, tax and total columns of uploaded files, told by their values alone.

Tax is a fixed share of the taxable amount, and so is the total a fixed
multiple. Columns that keep a steady ratio over the lines of a file therefore
belong together, whatever their headers say, and the ratios tell which is which.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import dedupe_names, money
from ledgerlens.operators.mapping import named_files

# A total is at most this multiple of its base, a tax at most this share of it.
MOST_TOTAL, MOST_TAX = 1.5, 0.5
# Ratios this close to one are those of equal columns.
EQUAL = 0.001


def steady_pairs(rows: DataFrame, min_lines: int, tolerance: float) -> DataFrame:
    """(file_id, small, large, share, n_lines): columns of a file with a steady ratio.

    Sums of products over the lines where both cells hold an amount, added up
    within each task first: what is shuffled grows with files and headers, not
    lines. Columns that hardly vary keep steady ratios by themselves and are left out.
    """
    amounts = F.filter(F.transform("cells", lambda cell, i: F.struct(i.alias("i"), money(cell).cast("double").alias("x"))),
                       lambda a: a["x"] != 0)
    pairs = F.flatten(F.transform("amounts", lambda a: F.transform(
        F.filter("amounts", lambda b: b["i"] > a["i"]), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    a, b = F.col("p.a.x"), F.col("p.b.x")
    sums = rows.select("file_id", amounts.alias("amounts")).select("file_id", F.explode(pairs).alias("p")).groupBy(
        "file_id", F.col("p.a.i").alias("first"), F.col("p.b.i").alias("second")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(a).alias("a"), F.sum(b).alias("b"),
        F.sum(a * a).alias("aa"), F.sum(a * b).alias("ab"), F.sum(b * b).alias("bb"))

    def varies(total: str, squares: str) -> Column:
        return F.col(squares) * F.col("n_lines") > F.col(total) * F.col(total) * (1 + 10 * tolerance ** 2)

    steady = (F.col("ab") > 0) & (F.col("ab") * F.col("ab") >= F.col("aa") * F.col("bb") * (1 - tolerance ** 2))
    # Of two equal columns the first counts as the larger one.
    ordered = F.col("aa") >= F.col("bb")
    return sums.filter((F.col("n_lines") >= min_lines) & steady & varies("a", "aa") & varies("b", "bb")).select(
        "file_id", F.when(ordered, F.col("second")).otherwise(F.col("first")).alias("small"),
        F.when(ordered, F.col("first")).otherwise(F.col("second")).alias("large"),
        F.when(ordered, F.col("ab") / F.col("aa")).otherwise(F.col("ab") / F.col("bb")).alias("share"), "n_lines")


def amount_columns(files: DataFrame, rows: DataFrame, min_lines: int = 5, tolerance: float = 0.01) -> DataFrame:
    """(file_id, doc_type, column_index, column_name, role, ratio, n_lines) of the columns whose role is proved.

    The role is 'base', 'tax' or 'total', ``ratio`` the column's multiple of the
    base, and ``n_lines`` the lines that prove it. Ratios may stray by
    ``tolerance`` of the amounts. Files whose tax rates differ from line to
    line, or with fewer than ``min_lines`` lines of amounts, have no rows.
    """
    pairs = steady_pairs(rows, min_lines, tolerance)
    # The largest column is never the smaller one of a pair.
    ends = pairs.select("file_id", F.explode(F.array(
        F.struct(F.col("small").alias("column_index"), F.lit(1).alias("smaller")),
        F.struct(F.col("large").alias("column_index"), F.lit(0).alias("smaller")))).alias("end")).select("file_id", "end.*")
    largest = ends.groupBy("file_id", "column_index").agg(F.sum("smaller").alias("smaller"), F.count(F.lit(1)).alias("links")).groupBy(
        "file_id").agg(F.min(F.struct("smaller", -F.col("links"), "column_index"))["column_index"].alias("large"))
    # One list for each file, no longer than its headers.
    parts = pairs.join(largest, ["file_id", "large"]).groupBy("file_id", "large").agg(
        F.collect_list(F.struct(F.col("small").alias("column_index"), "share", "n_lines")).alias("parts"), F.max("n_lines").alias("n_lines"))
    every = F.concat("parts", F.array(F.struct(F.col("large").alias("column_index"), F.lit(1.0).alias("share"), "n_lines")))
    base = F.array_min(F.filter(F.transform("every", lambda p: p["share"]), lambda share: share >= 1 / MOST_TOTAL))
    role = (F.when(F.col("ratio") <= MOST_TAX, "tax").when(F.abs(F.col("ratio") - 1) <= EQUAL, "base")
            .when(F.col("ratio") > 1, "total"))
    # Equal columns alone prove nothing.
    told = F.exists("every", lambda p: F.abs(p["share"] / F.col("base") - 1) > EQUAL)
    found = parts.select("file_id", every.alias("every")).withColumn("base", base).filter(told).select(
        "file_id", "base", F.explode("every").alias("p")).select(
        "file_id", "p.column_index", (F.col("p.share") / F.col("base")).alias("ratio"), "p.n_lines").withColumn("role", role)
    names = named_files(files).select("file_id", "doc_type", dedupe_names(F.col("headers")).alias("names"))
    return found.filter("role is not null").join(names, "file_id").filter(F.col("column_index") < F.size("names")).select(
        "file_id", "doc_type", "column_index", F.element_at("names", F.col("column_index") + 1).alias("column_name"),
        "role", "ratio", "n_lines")
