"""Hot keys: the salted pair join and ranking within a hot group are exact."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.operators import metrics as met
from ledgerlens.operators.ranking import position_in_group
from ledgerlens.sources.tables import AuditTables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_salted_pairs_equal_plain_pairs(spark, data_dir):
    t = AuditTables(spark, os.path.join(data_dir, "sf0.001"))
    plain = met.payment_invoice_pairs(t.purchase, t.tds)
    # A tiny per-task budget forces every busy vendor to be split into buckets.
    salted = met.payment_invoice_pairs(t.purchase, t.tds, pairs_per_task=7, partitions=5)
    assert plain.count() > 0
    assert _rows(salted) == _rows(plain)


def test_position_in_a_hot_group(spark):
    # One group holds most rows; ties on the order key are broken by id.
    rows = [(1 if i % 10 else 2, i % 37, i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g bigint, ts bigint, id bigint")
    order = [F.col("ts").desc(), F.col("id").desc()]
    got = position_in_group(df, ["g"], order, partitions=6)
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert _rows(got.select("g", "ts", "id", "position")) == _rows(want.select("g", "ts", "id", "position"))
