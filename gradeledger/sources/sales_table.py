"""The append-only sales table and other Parquet sinks.

A sales table is a Parquet folder that only ever receives appends; it may be
layered over read-only earlier snapshots (``base_paths``), so a job can
append to a copy-free view of a table it must not modify.  Keys are unique
ignoring case because every append is anti-joined against the table first.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradeledger import schemas


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on its file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory())


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` and return the written table read back (lineage cut)."""
    df.write.mode(mode).partitionBy(*partition_by or []).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


class ParquetTable:
    """A Parquet folder with a fixed schema that jobs append to."""

    def __init__(self, spark: SparkSession, location: str, schema: T.StructType,
                 base_paths: tuple[str, ...] = ()):
        self.spark = spark
        self.location = location
        self.schema = schema
        self.base_paths = tuple(base_paths)

    def create_if_missing(self) -> None:
        if not path_exists(self.spark, self.location):
            empty(self.spark, self.schema).write.mode("append").parquet(self.location)

    def read(self) -> DataFrame:
        self.create_if_missing()
        paths = [*self.base_paths, self.location]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def append(self, rows: DataFrame) -> None:
        self.create_if_missing()
        rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]) \
            .write.mode("append").parquet(self.location)

    def overwrite(self, rows: DataFrame) -> None:
        rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]) \
            .write.mode("overwrite").parquet(self.location)


class SalesTable(ParquetTable):
    """The 39-column sales table: unique itemId ignoring case, append-only."""

    def __init__(self, spark: SparkSession, location: str, base_paths: tuple[str, ...] = ()):
        super().__init__(spark, location, schemas.SALES, base_paths)

    def keys(self) -> DataFrame:
        return self.read().select(F.lower(F.col("itemId")).alias("key"))

    def max_serial(self) -> DataFrame:
        """One-row frame holding the largest stored serialNumber (0 when empty)."""
        return self.read().agg(F.coalesce(F.max("serialNumber"), F.lit(0)).cast("bigint").alias("max_serial"))


def sales_table_over(spark: SparkSession, stored_path: str, run_dir: str) -> SalesTable:
    """A sales table whose stored rows are ``stored_path`` and whose appends go to the run folder."""
    return SalesTable(spark, os.path.join(run_dir, "sales"), base_paths=(stored_path,))
