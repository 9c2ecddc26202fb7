"""Streaming jobs over the landed search pages of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gradeledger.operators import pages as P
from gradeledger.plans.sales_jobs import LANDING_RUN_TIME
from gradeledger.session import configure, run_folder
from gradeledger.sources import tables
from gradeledger.sources.sales_table import is_folder, sales_table_over
from gradeledger.streaming import ingest


def run_stream(spark: SparkSession, data_dir: str, landing: str, glob: str | None,
               run_dir: str, max_files_per_trigger: int | None = None, recursive: bool = False) -> str:
    """Run the ingest stream from ``landing`` into a sales table over the stored sales."""
    configure(spark)
    sales = sales_table_over(spark, tables.table_path(data_dir, "stored_sales"), run_dir)
    queries = P.watch_keys(tables.watchlist(spark, data_dir)).select("query_idx", "query_key", "tier")
    ingest.start_ingest(spark, landing, sales, run_dir, queries, LANDING_RUN_TIME, glob=glob,
                        max_files_per_trigger=max_files_per_trigger, recursive=recursive)
    return run_dir


def _run_over_pages(spark: SparkSession, data_dir: str) -> str:
    """Stream the search pages table, be it a folder of part files or a single file.

    A stream can't read a single file by its path, so its folder is read with the file's name as filter.
    """
    path = tables.table_path(data_dir, "search_pages")
    landing, glob = (path, None) if is_folder(spark, path) else os.path.split(path)
    return run_stream(spark, data_dir, landing, glob, run_folder(spark, "stream"))


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed search pages into the sales table; each unseen sale is appended once."""
    run_dir = _run_over_pages(spark, data_dir)
    return ingest.appended(spark, run_dir)


def stream_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watchlist tier, the sales the page stream appended, its duplicates and keyless hits."""
    run_dir = _run_over_pages(spark, data_dir)
    return ingest.tier_counts(spark, run_dir)
