"""Runs on one lasting sales table, each building on what earlier runs appended.

The table's folder holds ``sales`` (the rows appended by all runs) and ``runs``
(one row per run with its counts).  Rows stored before the first run can stay
where they are and are read beside them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeledger.plans import acquisition, ingest
from gradeledger.plans.sales_jobs import LANDING_RUN_TIME
from gradeledger.session import configure, run_folder
from gradeledger.sources import tables
from gradeledger.sources.fetch import Fetch, recorded
from gradeledger.sources.sales_table import ParquetTable, SalesTable

KINDS = ("daily_update", "backfill", "nightly_run")
RUNS = ("run_time timestamp, kind string, folder string, status string, queries bigint, failed bigint, up_to_date bigint, "
        "updated bigint, fetched bigint, inserted bigint, duplicates bigint, errors bigint")


class LastingTable:
    """A sales table with the log of its runs.

    ``stored`` names a read-only table with the rows that came before the first run.
    """

    def __init__(self, spark: SparkSession, location: str, stored: str | None = None) -> None:
        self.spark = spark
        self.sales = SalesTable(spark, f"{location}/sales", (stored,) if stored else ())
        log = spark.createDataFrame([], RUNS).schema
        self.log = ParquetTable(spark, f"{location}/runs", log)

    def run(self, kind: str, watchlist: DataFrame, pages: DataFrame | None = None, fetch: Fetch | None = None,
            run_time: dt.datetime | None = None) -> ingest.IngestRun:
        """One daily update or backfill over landed ``pages``, or one nightly run that gets its pages from ``fetch``.

        The count gate, known ids and serial numbers are those of the table as
        the run before left it.  A run that is repeated appends nothing.
        """
        if kind not in KINDS:
            raise ValueError(f"unknown kind of run {kind!r}; there are {', '.join(KINDS)}")
        run_time, folder = run_time or dt.datetime.now(dt.timezone.utc), run_folder(self.spark, kind)
        if kind == "nightly_run":
            run = acquisition.update_from_service(self.spark, watchlist, self.sales, fetch, folder, run_time)
        else:
            run = ingest.ingest(self.spark, watchlist, pages, self.sales, folder, run_time, daily=kind == "daily_update")
        total = self.spark.read.parquet(run.summary).where("batch is null")
        self.log.append(total.withColumns({"run_time": F.lit(run_time), "kind": F.lit(kind), "folder": F.lit(folder)}))
        return run


def lasting_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A daily update, a backfill and a nightly run one after another on one table: every appended sale with its run."""
    configure(spark)
    table = LastingTable(spark, run_folder(spark, "lasting"), tables.table_path(data_dir, "stored_sales"))
    watchlist, pages = tables.watchlist(spark, data_dir), tables.search_pages(spark, data_dir)
    service, appended = recorded(tables.service_script(spark, data_dir)), None
    for number, kind in enumerate(KINDS, 1):
        run = table.run(kind, watchlist, pages, service, LANDING_RUN_TIME)
        rows = ingest.appended_rows(spark, run).select("itemId", F.lit(number).alias("run"), "search_query", "serialNumber")
        appended = rows if appended is None else appended.unionByName(rows)
    return appended
