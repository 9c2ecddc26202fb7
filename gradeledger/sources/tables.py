"""Read the landed and stored tables with their fixed schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gradeledger import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``data_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watchlist")


def search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_pages")


def stored_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_sales")


def population_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "population_docs")


def population(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "population")


def service_script(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_script")
