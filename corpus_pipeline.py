"""From raw documents to a training mix, stage by stage.

Each stage takes all documents that the one before it kept and is written as
Parquet before the next one reads it, so a lost executor repeats one stage at
most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, mixing, quality, simhash, toxicity
from ledgerlens.session import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below 0.7 for toxicity."""
    words = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.keep_clean(docs, words)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score at least 0.5 for quality."""
    return quality.keep_good(docs, quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    return simhash.keep_one_of_each(docs)


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontamination.keep_unleaked(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the mix takes words from, with how many and where in the schedule."""
    return mixing.mix(docs).filter("taken > 0")


STAGES = [("toxicity", drop_toxic), ("quality", drop_poor), ("near duplicates", drop_near_duplicates),
          ("benchmark leaks", drop_leaked), ("source mix", mix_sources)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
