"""The daily update in rounds of doubling page ranges.

Round ``r`` (from 0) reads pages ``2^r - 1`` to ``2^(r+1) - 2`` of every
query still running.  A query stops in the round that holds its first hit
with a stored key, or its last kept page.  Reading newest pages first and
doubling the range keeps the number of rounds logarithmic in the longest
scan while most queries stop after a page or two.  Each round's hits are
written to the run folder, which also cuts the lineage between rounds.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeledger import PAGE_SIZE
from gradeledger.operators import incremental as I
from gradeledger.operators import pages as P
from gradeledger.plans import ingest
from gradeledger.session import configure, run_folder
from gradeledger.sources import tables
from gradeledger.sources.sales_table import write_parquet


def round_bounds(r: int) -> tuple[int, int]:
    return (1 << r) - 1, (1 << (r + 1)) - 2


def run_rounds(spark: SparkSession, watchlist: DataFrame, pages: DataFrame, stored: DataFrame,
               run_dir: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """Read stale queries round by round until every one has stopped.

    Returns the candidate hits read before each query's stop, with the
    round that read them (written under ``run_dir/rounds``).
    """
    gate = write_parquet(ingest.count_gate(watchlist, pages, stored, page_size), os.path.join(run_dir, "gate"))
    stale = gate.where("stale").select("query_idx", "query_key", "tier")
    index = write_parquet(P.page_index(P.of_queries(pages, stale), page_size, items=True), os.path.join(run_dir, "page_index"))
    kept = P.kept_pages(index, stale)
    last_page = kept.groupBy("query_idx").agg(F.max("page").alias("last_page"))
    active = write_parquet(stale.join(last_page, "query_idx"), os.path.join(run_dir, "active-0"))
    keys = I.stored_keys(stored)
    r = 0
    while not active.isEmpty():
        lo, hi = round_bounds(r)
        in_range = kept.where(F.col("page").between(lo, hi)).join(active.select("query_idx"), "query_idx", "left_semi")
        hits = P.with_item_key(P.explode_items(in_range, ["query_idx", "page", "query_key", "tier"], page_size))
        known = hits.where(F.col("key").isNotNull()).join(keys, "key", "left_semi")
        first_known = known.groupBy("query_idx").agg(F.min("seq").alias("stop_seq"))
        head = hits.join(first_known, "query_idx", "left").where(
            F.col("stop_seq").isNull() | (F.col("seq") < F.col("stop_seq"))).drop("stop_seq")
        write_parquet(head.withColumn("round", F.lit(r)),
                      os.path.join(run_dir, "rounds", f"r={r}"))
        stopped = first_known.select("query_idx").unionByName(
            active.where(F.col("last_page") <= hi).select("query_idx"))
        active = write_parquet(active.join(stopped, "query_idx", "left_anti"),
                               os.path.join(run_dir, f"active-{r + 1}"))
        r += 1
    path = os.path.join(run_dir, "rounds")
    if r == 0:
        return spark.createDataFrame([], "query_idx bigint, page int, pos int, seq bigint, item_id string, key string, round int")
    return spark.read.parquet(path).withColumn("round", F.col("r").cast("int")).drop("r")


def daily_update_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily update read in rounds; rows equal the daily update's, with their round."""
    configure(spark)
    watchlist = tables.watchlist(spark, data_dir)
    pages = tables.search_pages(spark, data_dir)
    stored = tables.stored_sales(spark, data_dir)
    cand = run_rounds(spark, watchlist, pages, stored, run_folder(spark, "daily-rounds"))
    winners = I.appended(cand, stored, ["query_idx", "seq"])
    return winners.select(F.col("item_id").alias("itemId"), "query_idx", "page", "pos", "round")
