"""Mixing sources of text to target shares.

Every source gets a target number of words. The mix is a schedule of equal
slots, each holding one block of a source's words. Multiples of the golden
ratio, taken modulo one, fall evenly into the sources' cumulative shares, so
any stretch of the schedule has each source close to its share. A source's
documents are shuffled by hashed id and laid end to end; its slots take the
blocks of that stream in order, starting again at the first when they run out.
The stream is cut where the source's target is met, so the words taken do not
depend on how large a block is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir

GOLDEN = 0.6180339887498949
# Cells of the unit interval that bring slots and sources together by equality.
CELLS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: int) -> DataFrame:
    """``sizes`` (source, source_size) with a number, a target and its range of the unit interval.

    Sources in order of their names, null last, take ``weights`` in turn and
    divide ``share`` times all words by weight. No target exceeds ``most``
    times its source; what is above is shared again among the others. The level
    per weight that settles this is found with the sources in order of how soon
    they are full.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    place = (F.row_number().over(by_name) - 1).alias("number")
    out = sizes.select("*", place)
    out = out.withColumns({
        "weight": F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
        .cast("double"),
        "full": most * F.col("source_size").cast("double"),
        "wanted": share * F.sum("source_size").over(everything).cast("double")})
    filling = Window.orderBy(F.col("full") / F.col("weight"), "number")
    level = ((F.col("wanted") - F.coalesce(F.sum("full").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
    out = out.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("full"), F.col("level"))
    out = out.withColumn("target", F.least("full", F.coalesce(F.max(fits).over(everything), F.lit(float("inf")))
                                           * F.col("weight")))
    upto, whole = F.sum("target").over(Window.orderBy("number")), F.greatest("wanted", F.lit(1.0))
    return out.withColumns({"high": upto / whole, "low": (upto - F.col("target")) / whole}).select(
        "source", "source_size", "number", "target", "low", "high")


def schedule(spark: SparkSession, sources: DataFrame, slots: int) -> DataFrame:
    """(number, slot, rank): the source of every slot and the slot's place among that source's."""
    points = spark.range(slots).select(F.col("id").alias("slot"), ((F.col("id") + 0.5) * GOLDEN % 1).alias("at"))
    points = points.withColumn("cell", F.floor(F.col("at") * CELLS))
    ranges = sources.filter("high > low").select("number", "low", "high", F.explode(F.sequence(
        F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))).alias("cell"))
    dealt = points.join(ranges, "cell").filter("at >= low AND at < high")
    order = Window.partitionBy("number").orderBy("slot")
    return dealt.select("number", "slot", (F.row_number().over(order) - 1).alias("rank"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: int = 2,
        max_slots: int = 1 << 20, buckets: int = 1024) -> DataFrame:
    """``docs`` with each document's part in the mix.

    Added columns (replacing any of the same name): ``size`` in words,
    ``source_size``, ``target`` of the source, ``taken`` (words the mix takes
    from the document, repeats counted, at most ``most`` times its size) and
    ``slots`` (where the copies of the document start in the schedule).

    A null text has size 0, and documents of size 0 are never taken. A null
    source is a source of its own. Repeated rows count as separate documents.
    Every source gives its target, rounded up to whole words; the last document
    it gives may be cut there. The schedule has at most ``max_slots`` slots
    whatever the size of the data, and a source too small to be dealt one shares
    another's. A source is laid out in ``buckets`` pieces, so a large one is
    spread over many tasks.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = docs.select(F.struct("*").alias("doc"), "source", n_words().alias("size"),
                       F.xxhash64("doc_id").alias("shuffle"))
    rows = rows.withColumn("bucket", F.pmod("shuffle", F.lit(buckets)))
    pieces = rows.groupBy("source", "bucket").agg(F.sum("size").alias("words")).checkpoint()
    words = pieces.agg(F.sum("words")).first()[0] or 0
    block = max(1, -int(-share * words // max_slots))
    sources = source_targets(pieces.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, share, most).checkpoint()
    slots = -int(-share * words // block)
    places = schedule(spark, sources, slots).checkpoint()

    # Whole passes over a source and the words of the last, partial one; ``uses`` counts their blocks.
    quota = F.ceil("target").cast("long")
    sources = (sources.join(places.groupBy("number").agg(F.count(F.lit(1)).alias("n")), "number", "left")
               .withColumns({"passes": F.floor(quota / F.greatest("source_size", F.lit(1))),
                             "blocks": F.ceil(F.col("source_size") / block)})
               .withColumn("rest", quota - F.col("passes") * F.col("source_size"))
               .withColumn("uses", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / block)))
    shared = sources.filter("n IS NULL AND uses > 0").select(
        "number", F.floor((F.col("number") + 0.5) * GOLDEN % 1 * slots).alias("slot"), F.lit(0).alias("rank"))
    # A source's slots and the uses of its blocks differ by a few in number; both are spread over each other evenly.
    n = F.coalesce("n", F.lit(1))
    first, after = (F.ceil((F.col("rank") + i) * F.col("uses") / n) for i in (0, 1))
    starts = (places.unionByName(shared).join(sources.select("number", "n", "blocks", "uses"), "number")
              .withColumns({"first": first, "after": after}).filter("after > first")
              .select("number", "slot", "blocks", F.explode(F.sequence("first", F.col("after") - 1)).alias("use"))
              .groupBy("number", (F.col("use") % F.col("blocks")).alias("block"))
              .agg(F.sort_array(F.collect_list("slot")).alias("slots")))

    # The first row of every piece brings what came before it and its source's figures.
    before = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
    heads = pieces.withColumn("before", before)
    heads = heads.join(sources, heads.source.eqNullSafe(sources.source)).select(
        F.lit(None).cast(rows.schema["doc"].dataType).alias("doc"), heads.source, F.col("before").alias("size"),
        F.lit(None).cast("long").alias("shuffle"), "bucket",
        F.struct("number", "source_size", "target", "passes", "rest").alias("about"))
    stream = Window.partitionBy("source", "bucket").orderBy(
        F.col("about").isNull(), "shuffle", "doc.doc_id", "size")
    laid = (rows.withColumn("about", F.lit(None).cast(heads.schema["about"].dataType)).unionByName(heads)
            .withColumns({"end": F.sum("size").over(stream.rowsBetween(Window.unboundedPreceding, 0)),
                          "of": F.first("about", ignorenulls=True).over(
                              stream.rowsBetween(Window.unboundedPreceding, 0))})
            .filter(F.col("about").isNull()).withColumn("start", F.col("end") - F.col("size")))

    partial = F.greatest(F.least("end", "of.rest") - F.col("start"), F.lit(0))
    taken = F.col("of.passes") * F.col("size") + partial
    copies = F.col("of.passes") + (partial > 0).cast("int")
    laid = laid.select("doc", "size", F.col("of.source_size").alias("source_size"), F.col("of.target").alias("target"),
                       taken.cast("long").alias("taken"), copies.cast("int").alias("copies"),
                       F.col("of.number").alias("number"), F.floor(F.col("start") / block).alias("block"))
    added = ["size", "source_size", "target", "taken", "slots"]
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in added]
    out = laid.join(starts, ["number", "block"], "left")
    return out.select(*kept, *added[:4], F.when(F.col("taken") > 0, F.slice("slots", F.lit(1), F.col("copies"))).alias("slots"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The part of every document of the ``documents`` table in the mix of all sources."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mix(docs.select("doc_id", "source", "text")).drop("source", "text")
