"""Running a plain Python function over the rows of a DataFrame, batch by batch.

Arrow batches keep nulls and 64-bit ids exact, and only the columns a function
asks for leave the JVM. A function gets one list per input column and returns
one list per output field, so it stays free of Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Rows given to a function at once; bounds what a worker holds as Python objects.
ROWS = 512


def map_rows(df: DataFrame, start: Callable[[], Callable], schema: str) -> DataFrame:
    """Rows that ``start()(*columns)`` returns for each slice of ``df``.

    ``start`` runs once per task and returns the function applied to every
    slice, so that models are unpacked once.
    """
    fields = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, work = to_arrow_schema(fields), start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                columns = work(*(c.to_pylist() for c in batch.slice(at, ROWS).columns))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, out, strict=True)], schema=out)

    return df.mapInArrow(run, fields)


def filter_rows(df: DataFrame, start: Callable[[], Callable], *columns: str) -> DataFrame:
    """The rows of ``df``, all columns unchanged, for which ``start()(*columns)`` says true."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                yield part.filter(pa.array(work(*(part.column(c).to_pylist() for c in columns)), pa.bool_()))

    return df.mapInArrow(run, df.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of the documents that no model learns labels from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents that are not held out.

    The sample is the documents whose hashed ids come first, so reruns agree.
    Only their ids are broadcast; texts stay where they are read. A document
    labelled more than once takes its highest label.
    """
    picked = (labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(picked), "doc_id").select("text", "label"))
