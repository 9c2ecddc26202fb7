"""Consecutive row numbers over a global order without a one-partition window.

``row_number()`` over an unpartitioned window moves every row to a single
task.  Instead the rows are range-partitioned and sorted on the order, each
partition numbers its rows locally, and a prefix sum over the per-partition
counts (one row per partition, a proven small broadcast) turns local numbers
into global ones.  The numbered rows are staged as Parquet first, because
range boundaries come from sampling and must not change between the two
passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeledger.session import run_folder

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row within its partition in the low 33 bits


def with_row_index(df: DataFrame, order: list[Column], name: str = "row_index",
                   num_partitions: int | None = None, stage_path: str | None = None) -> DataFrame:
    """Adds ``name``: the 0-based position of each row in ``order``.

    ``order`` must be a total order (ties broken) for the numbering to be
    reproducible.  The numbered rows are fixed by writing them to
    ``stage_path`` (a Parquet folder in the job's run folder; a fresh run
    folder under the checkpoint folder when not given).
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    stage_path = stage_path or run_folder(spark, "row-index")
    tagged.write.mode("overwrite").parquet(stage_path)
    tagged = spark.read.parquet(stage_path)
    counts = tagged.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), _LOCAL_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_off") + local)
        .drop("_part", "_mono", "_off")
    )
