"""Sales-side jobs over a folder of landed and stored tables.

Every function takes ``(spark, data_dir)``: ``data_dir`` holds
``watchlist``, ``search_pages``, ``stored_sales`` (and the population
tables) as Parquet.  Jobs that write put their output in a fresh run folder
under the session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeledger import PAGE_SIZE
from gradeledger.functions import json
from gradeledger.operators import hits as H
from gradeledger.operators import incremental as I
from gradeledger.operators import pages as P
from gradeledger.plans import ingest
from gradeledger.session import configure, run_folder
from gradeledger.sources import tables
from gradeledger.sources.sales_table import sales_table_over, write_parquet

# Load time stamped on rows appended from the landed tables: the day after
# the landings, so that reruns over the same landings are reproducible.
LANDING_RUN_TIME = dt.datetime(2025, 1, 3, tzinfo=dt.timezone.utc)


def _inputs(spark: SparkSession, data_dir: str):
    configure(spark)
    return (tables.watchlist(spark, data_dir), tables.search_pages(spark, data_dir),
            tables.stored_sales(spark, data_dir))


def _run_ingest(spark: SparkSession, data_dir: str, daily: bool, label: str,
                stop_before: int | None = None, resume: bool = False, **gate: bool) -> ingest.IngestRun:
    watchlist, pages, _ = _inputs(spark, data_dir)
    run_dir = run_folder(spark, label)
    sales = sales_table_over(spark, tables.table_path(data_dir, "stored_sales"), run_dir)
    run = ingest.ingest(spark, watchlist, pages, sales, run_dir, LANDING_RUN_TIME, daily,
                        stop_before=stop_before, **gate)
    if resume:
        run = ingest.ingest(spark, watchlist, pages, sales, run_dir, LANDING_RUN_TIME, daily, **gate)
    return run


def _appended_view(spark: SparkSession, run: ingest.IngestRun) -> DataFrame:
    return ingest.appended_rows(spark, run).select(
        "itemId", "query_idx", "page", "pos", "search_query", "tier")


def backfill(spark: SparkSession, data_dir: str, force: bool = False, ignore_accents: bool = False) -> DataFrame:
    """Load every unseen sale of every stale watched query into the sales table.

    ``force`` reads every query with a page 0, which repairs those that the
    count gate wrongly calls up to date; ``ignore_accents`` lets the gate count
    stored rows whatever their key's accents.
    Returns one row per appended sale with its query and page position.
    """
    run = _run_ingest(spark, data_dir, daily=False, label="backfill", force=force, ignore_accents=ignore_accents)
    return _appended_view(spark, run)


def daily_update(spark: SparkSession, data_dir: str, ignore_accents: bool = False) -> DataFrame:
    """Load only the new head of each stale query: hits before its first stored sale."""
    run = _run_ingest(spark, data_dir, daily=True, label="daily", ignore_accents=ignore_accents)
    return _appended_view(spark, run)


def _midpoint(spark: SparkSession, data_dir: str) -> int:
    row = tables.watchlist(spark, data_dir).agg(
        F.min("sheet_row").alias("lo"), F.max("sheet_row").alias("hi")).first()
    if row["lo"] is None:
        return 0
    return int((row["lo"] + row["hi"]) // 2)


def backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """A backfill stopped after committing the first half of the watchlist, then restarted.

    The restart reuses the staged run (gate and known keys as judged at the
    first start) and commits only the batches not yet recorded.  Returns all
    rows the two runs appended, which equal a single run's.
    """
    run = _run_ingest(spark, data_dir, daily=False, label="backfill-resume",
                      stop_before=_midpoint(spark, data_dir), resume=True)
    sales = spark.read.parquet(run.part("sales")).select("itemId")
    staged = ingest.appended_rows(spark, run)
    return staged.join(sales, "itemId", "left_semi").select(
        "itemId", "query_idx", "page", "pos", "search_query", "tier")


def _backfill_outcomes(spark: SparkSession, data_dir: str):
    watchlist, pages, stored = _inputs(spark, data_dir)
    gate, cand = ingest.candidate_hits(watchlist, pages, stored, False, run_folder(spark, "candidates"))
    winners = I.appended(cand, stored, ingest.ORDER)
    return watchlist, gate, ingest.per_query_outcomes(gate, cand, winners)


def insert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stale query, backfill hits counted as inserted, duplicate or error (nothing is written)."""
    _, _, outcomes = _backfill_outcomes(spark, data_dir)
    return outcomes.select("query_idx", "fetched", "inserted", "duplicates", "errors")


def sync_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill outcomes rolled up to batches of 50 watchlist rows and the run, with a status.

    The same summary a backfill run writes beside its appends, computed
    without writing.
    """
    watchlist, gate, outcomes = _backfill_outcomes(spark, data_dir)
    return ingest.summarize(watchlist, gate, outcomes)


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surrogate keys and load times given to the sales a backfill appends."""
    watchlist, pages, stored = _inputs(spark, data_dir)
    _, cand = ingest.candidate_hits(watchlist, pages, stored, False, run_folder(spark, "candidates"))
    winners = I.appended(cand, stored, ingest.ORDER).select("item_id", "query_idx", "seq")
    max_serial = stored.agg(F.coalesce(F.max("serialNumber"), F.lit(0))).scalar()
    stamped = ingest.audit_columns(winners, max_serial, LANDING_RUN_TIME, ingest.ORDER)
    return stamped.select(F.col("item_id").alias("itemId"), "serialNumber", "created_at", "updated_at")


def update_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tier, what today's daily update would add.

    queries_updated (stale queries with at least one candidate hit),
    fetched, inserted, duplicates and keyless errors; nothing is written.
    """
    watchlist, pages, stored = _inputs(spark, data_dir)
    _, cand = ingest.candidate_hits(watchlist, pages, stored, True, run_folder(spark, "candidates"))
    winners = I.appended(cand, stored, ingest.ORDER)
    per_query = I.outcome_counts(cand, winners, ["query_idx", "tier"])
    return per_query.groupBy("tier").agg(
        F.count("*").alias("queries_updated"),
        F.sum("fetched").alias("fetched"),
        F.sum("inserted").alias("inserted"),
        F.sum("duplicates").alias("duplicates"),
        F.sum("errors").alias("errors"),
    )


def late_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unseen sales a backfill catches but the daily update misses (older than a stored sale)."""
    watchlist, pages, stored = _inputs(spark, data_dir)
    _, cand = ingest.candidate_hits(watchlist, pages, stored, False, run_folder(spark, "candidates"))
    back = I.appended(cand, stored, ingest.ORDER)
    daily = I.appended(I.take_until_known(cand, stored), stored, ingest.ORDER)
    return back.join(daily.select("key"), "key", "left_anti").select(
        F.col("item_id"), "query_idx", "page", "pos")


def stale_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The count gate: which keyed queries with a page 0 have fewer stored rows than their total."""
    watchlist, pages, stored = _inputs(spark, data_dir)
    gate = ingest.count_gate(watchlist, pages, stored)
    return gate.select("query_idx", "query_key", "total_hits", "stored_count", "stale")


def accent_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The count gate with stored keys that match whatever their accents, and where that changes its decision."""
    watchlist, pages, stored = _inputs(spark, data_dir)
    plain = ingest.count_gate(watchlist, pages, stored).select("query_idx", F.col("stale").alias("plain"))
    return ingest.count_gate(watchlist, pages, stored, ignore_accents=True).join(plain, "query_idx").select(
        "query_idx", "stored_count", "total_hits", "stale", (F.col("stale") != F.col("plain")).alias("differs"))


def query_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sales per keyed watchlist row (0 when none), keys compared ignoring case."""
    watchlist, _, stored = _inputs(spark, data_dir)
    queries = P.keyed_queries(watchlist)
    counts = I.stored_counts(stored)
    joined = queries.join(counts, F.lower(queries.query_key) == counts.fold, "left")
    return joined.select("query_idx", "query_key",
                         F.coalesce(F.col("stored_count"), F.lit(0)).cast("bigint").alias("stored_count"))


def query_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyed watchlist row: stored count and newest and oldest stored sale time."""
    watchlist, _, stored = _inputs(spark, data_dir)
    queries = P.keyed_queries(watchlist)
    per_key = stored.groupBy(F.lower("search_query").alias("fold")).agg(
        F.count("*").alias("stored_count"), F.max("date").alias("newest"), F.min("date").alias("oldest"))
    joined = queries.join(per_key, F.lower(queries.query_key) == per_key.fold, "left")
    return joined.select("query_idx", F.coalesce("stored_count", F.lit(0)).cast("bigint").alias("stored_count"),
                         "newest", "oldest")


def _page_index(spark: SparkSession, pages: DataFrame, items: bool = True) -> DataFrame:
    """The page index, written to a run folder, so that the landings are read once."""
    return write_parquet(P.page_index(pages, items=items), run_folder(spark, "page-index"))


def _scan(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Stored sales, and the hits on kept pages of every keyed query."""
    watchlist, pages, stored = _inputs(spark, data_dir)
    queries = P.keyed_queries(watchlist).select("query_idx", "query_key", "tier")
    return stored, I.scanned_hits(_page_index(spark, pages), queries, PAGE_SIZE)


def paged_search_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hit on the kept pages of every keyed query with a page 0, newest first; no gate."""
    watchlist, pages, _ = _inputs(spark, data_dir)
    queries = P.keyed_queries(watchlist).select("query_idx")
    hits = P.explode_items(P.kept_pages(_page_index(spark, pages), queries), ["query_idx", "page", "total_hits"])
    return hits.select("query_idx", "page", "pos", "seq", json.text_or_number(F.col("item")).alias("item_id"), "total_hits")


def first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item key over scanned hits: the first hit in (query_idx, seq) and the copies."""
    _, hits = _scan(spark, data_dir)
    keyed = hits.where(F.col("key").isNotNull()).select("key", "item_id", "query_idx", "page", "pos", "seq")
    won = I.first_wins(keyed, "key", ingest.ORDER)
    return won.select(F.col("key").alias("item_key"), "item_id", "query_idx", "page", "pos", "copies")


def cross_query_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales that several watched queries return, the first query and where each is stored."""
    stored, hits = _scan(spark, data_dir)
    per_key = hits.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.countDistinct("query_idx").alias("queries"), F.min("query_idx").alias("first_query_idx"))
    multi = per_key.where(F.col("queries") >= 2)
    owners = stored.select(F.lower("itemId").alias("key"), F.col("search_query").alias("stored_under"))
    return multi.join(owners, "key", "left").select(
        F.col("key").alias("item_key"), "queries", "first_query_idx", "stored_under")


def gate_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queries the count gate calls up to date although their kept pages hold unseen sales."""
    watchlist, pages, stored = _inputs(spark, data_dir)
    index = _page_index(spark, pages)
    closed = I.gate(watchlist, index, stored).where(~F.col("stale")).select("query_idx", "stored_count", "total_hits")
    hits = I.scanned_hits(index, closed.select("query_idx"), PAGE_SIZE)
    unseen = I.new_hits(hits, stored).groupBy("query_idx").agg(F.countDistinct("key").alias("unseen"))
    return closed.join(unseen, "query_idx").select("query_idx", "stored_count", "total_hits", "unseen")


def incomplete_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed queries with a usable page 0 whose scan ended on a failed or missing page."""
    watchlist, pages, _ = _inputs(spark, data_dir)
    index = _page_index(spark, pages, items=False)
    bad = P.page_cutoff(index, pages, watchlist).where(F.col("reason").isin("failed", "missing"))
    return bad.join(index.where(F.col("page") == 0).select("query_idx", "total_hits"), "query_idx").select(
        "query_idx", F.col("stop_page").alias("bad_page"),
        (F.col("reason") == "failed").alias("landed"), "total_hits", "hits_kept")


def known_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hit of every page, flagged when its key is already stored under any query."""
    _, pages, stored = _inputs(spark, data_dir)
    hits = P.with_item_key(P.explode_hits(P.best_landings(pages), ["query_idx", "page"]))
    return I.flag_known(hits, stored).select("query_idx", "page", "pos", "known")


def new_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed hits of every page whose key is not stored, repeats among them kept."""
    _, pages, stored = _inputs(spark, data_dir)
    hits = P.with_item_key(P.explode_hits(P.best_landings(pages), ["query_idx", "page"]))
    return I.new_hits(hits, stored).select("query_idx", "page", "pos", "item_id")


def take_until_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyed query, scanned hits strictly before the first hit whose key is stored."""
    stored, hits = _scan(spark, data_dir)
    head = I.take_until_known(hits, stored)
    return head.select("query_idx", "page", "pos", "item_id")


def case_variant_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit item ids that equal a stored item id only when case is ignored."""
    _, pages, stored = _inputs(spark, data_dir)
    hits = P.with_item_key(P.explode_hits(P.usable_landings(pages), ["query_idx", "page"]))
    ids = hits.where(F.col("key").isNotNull()).select("key", "item_id").distinct()
    st = stored.select(F.lower("itemId").alias("key"), F.col("itemId").alias("stored_item_id"), "serialNumber")
    return ids.join(st, "key").where(F.col("item_id") != F.col("stored_item_id")).select(
        "item_id", "stored_item_id", "serialNumber")


def split_by_key(hits: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Hits with a usable item id and the rejects with their reason, each written to a table of its own in ``folder``.

    One pass writes both: the rows are split by partition.
    """
    judged = H.with_reject_reason(hits).withColumn("accepted", F.col("reason").isNull())
    split = write_parquet(judged, os.path.join(folder, "hits"), partition_by=["accepted"])
    return split.where("accepted").drop("accepted", "reason"), split.where("not accepted").drop("accepted")


def key_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits without a usable item id, with the reason; the accepted hits go on in the table beside them."""
    _, pages, _ = _inputs(spark, data_dir)
    hits = P.explode_hits(P.best_landings(pages), ["query_idx", "page"])
    _, rejects = split_by_key(hits, run_folder(spark, "key-quarantine"))
    return rejects.select("query_idx", "page", "pos", "reason")


def newest_first_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sales of each query ranked newest first and cut into pages of 50."""
    _, _, stored = _inputs(spark, data_dir)
    return I.newest_first_pages(stored, PAGE_SIZE)
