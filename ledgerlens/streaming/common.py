"""Shared pieces of the streaming jobs: sources, state folders, versioned output.

Each job reads one table as a stream of files from a folder, keeps its
progress in a checkpoint under the shared work folder, and writes every
micro-batch to its own ``batch_id=N`` partition with overwrite. A batch that
is re-run after a failure therefore replaces its own output instead of
duplicating it, and readers take, per key, the row of the latest batch.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import folder_exists, work_dir


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Table ``name`` of ``folder`` as a stream of Parquet files.

    A table stored as a directory streams the files landing in it; otherwise
    the files ``<name>.parquet`` and ``<name>-<anything>.parquet`` in the folder
    are the stream.
    """
    folder = folder.rstrip("/")
    as_dir = f"{folder}/{name}.parquet"
    if folder_exists(spark, as_dir):
        source, glob = as_dir, "*.parquet"
    else:
        source, glob = folder, f"{name}{{,-*}}.parquet"
    schema = spark.read.option("pathGlobFilter", glob).parquet(source).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def state_dir(spark: SparkSession, job: str, folder: str) -> str:
    """A stable folder for one job over one input folder: reruns resume it."""
    key = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/streams/{job}-{key}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace micro-batch ``batch_id``'s partition of the output at ``path``."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All micro-batch partitions written at ``path`` (empty before the first)."""
    if not folder_exists(spark, path):
        return spark.createDataFrame([], schema + ", batch_id bigint")
    return spark.read.parquet(path)


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the latest batch for each key."""
    last = df.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return df.join(last, [*keys, "batch_id"], "left_semi").drop("batch_id")


def latest_per_audit(df: DataFrame) -> DataFrame:
    """Rows of the latest batch for each audit.

    The list of audits is broadcast, one short row each, so that no row of
    ``df`` moves.
    """
    last = df.groupBy("audit_id").agg(F.max("batch_id").alias("batch_id"))
    return df.join(F.broadcast(last), ["audit_id", "batch_id"], "left_semi").drop("batch_id")


def run_available(query) -> None:
    """Block until the stream has processed everything available."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

