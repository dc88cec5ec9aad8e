"""Positions within groups that may be very large.

A window partitioned by the group puts a whole group in one task. Here rows
are range-partitioned on (group, order), which splits a hot group over many
partitions; each row is numbered within its (partition, group) slice, and the
slice sizes give every slice its offset within the group. The partitioned rows
are checkpointed once so both uses see the same partition of every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir


def position_in_group(df: DataFrame, group: list[str], order: list[Column], name: str = "position",
                      partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` = 1-based position of each row within its group by ``order``."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group]
    parted = (df.repartitionByRange(n, *keys, *order)
              .withColumn("_slice", F.spark_partition_id())
              .checkpoint())
    local = parted.withColumn("_local", F.row_number().over(
        Window.partitionBy("_slice", *group).orderBy(*order)))
    sizes = parted.groupBy("_slice", *group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    out = local.join(offsets, ["_slice", *group])
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("int")).drop("_slice", "_local",
                                                                                      "_offset")
