"""Jobs that fetch from the remote services: search pages, populations, the nightly run and repairs.

Pages are fetched in rounds.  Each round asks for twice as many pages per
search as the one before, lands all replies and keeps only searches that have
to go on.  What is returned reads the landed tables, so that using it again
makes no new request.

The registered jobs take ``(spark, data_dir)`` and are answered from the
``service_script`` table of recorded replies; the functions below them take any
fetch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeledger import PAGE_SIZE, schemas
from gradeledger.functions import json
from gradeledger.operators import incremental as I
from gradeledger.operators import pages as P
from gradeledger.operators import population as PO
from gradeledger.plans import ingest
from gradeledger.plans.population_jobs import REFRESH_RUN_TIME, add_missing_cards
from gradeledger.plans.sales_jobs import LANDING_RUN_TIME
from gradeledger.session import configure, run_folder
from gradeledger.sources import tables
from gradeledger.sources.fetch import POPULATION_URL, SEARCH_URL, Fetch, population_requests, recorded
from gradeledger.sources.sales_table import SalesTable, sales_table_over, write_parquet

_PAGE_COLUMNS = schemas.SEARCH_PAGES.names


def _land(requests: DataFrame, fetch: Fetch, path: str) -> DataFrame:
    return write_parquet(fetch(requests).select(*_PAGE_COLUMNS), path)


def _judged(landed: DataFrame, queries: DataFrame, stored: DataFrame, page_size: int, past_stored: bool,
            force: bool) -> DataFrame:
    """Each landed page with its hit count, stated total and whether its search goes on."""
    usable = P.usable_landings(landed)
    stats = P.page_stats(usable, page_size)
    judged = landed.select("query_idx", "page", "attempts").join(stats, ["query_idx", "page"], "left").join(
        queries.select("query_idx", "stored_count"), "query_idx")
    if past_stored:
        judged = judged.withColumn("known", F.lit(False))
    else:
        hits = P.with_item_key(P.explode_hits(usable, ["query_idx", "page"], page_size)).where("key is not null")
        known = hits.join(I.stored_keys(stored), "key", "left_semi").select("query_idx", "page").distinct()
        judged = judged.join(known.withColumn("known", F.lit(True)), ["query_idx", "page"], "left")
    current = F.lit(not force) & (F.col("page") == 0) & (F.col("total_hits") <= F.col("stored_count"))
    outcome = (F.when(F.col("n_hits").isNull(), "failed").when(current, "up_to_date")
               .when(F.col("terminal") == "empty", "empty").when(F.col("known"), "known")
               .otherwise(F.coalesce("terminal", F.lit("next"))))
    return judged.select("query_idx", "page", "attempts", F.coalesce("n_hits", F.lit(0)).cast("int").alias("hits"),
                         "total_hits", outcome.alias("outcome"))


def acquire_pages(watchlist: DataFrame, stored: DataFrame, fetch: Fetch, folder: str, search_url: str = SEARCH_URL,
                  page_size: int = PAGE_SIZE, past_stored: bool = False, force: bool = False) -> tuple[DataFrame, DataFrame]:
    """Fetch and land each search's result pages until it can stop.

    A search stops at a page that failed, is empty, short or the last by its
    stated total, or holds a stored sale; or at page 0 if the store has as many
    sales as the service states.  ``past_stored`` reads on past stored sales and
    ``force`` skips that comparison of counts.

    Returns the landed pages and one row per page with ``attempts``, ``hits`` and
    ``outcome``, both without pages that were fetched ahead in vain.
    """
    spark = watchlist.sparkSession
    queries = P.keyed_queries(watchlist).withColumn("fold", F.lower("query_key")).join(
        I.stored_counts(stored), "fold", "left").fillna(0, ["stored_count"]).select("query_idx", "query", "stored_count")
    queries = write_parquet(queries, f"{folder}/queries")
    todo, step = queries.select("query_idx", F.lit(0).alias("begin"), F.lit(0).alias("end")), 0
    while step == 0 or not todo.isEmpty():
        asked = todo.join(queries, "query_idx").select("query_idx", "query", F.explode(F.sequence("begin", "end")).alias("page"))
        requests = asked.withColumn("url", P.page_url(search_url, F.col("query"), F.col("page"), page_size))
        landed = _land(requests, fetch, f"{folder}/pages/step={step}")
        judged = write_parquet(_judged(landed, queries, stored, page_size, past_stored, force), f"{folder}/outcomes/step={step}")
        last = judged.groupBy("query_idx").agg(
            F.max("page").alias("page"), F.max_by("total_hits", "page").alias("total"), F.bool_and(F.col("outcome") == "next").alias("open"))
        begin = F.col("page") + 1
        todo = last.where("open").select("query_idx", begin.alias("begin"), F.least(
            begin * 2, F.ceil(F.col("total") / page_size)).cast("int").alias("end"))
        step += 1
    outcomes = spark.read.parquet(f"{folder}/outcomes").drop("step", "total_hits")
    stops = outcomes.where("outcome <> 'next'").groupBy("query_idx").agg(F.min("page").alias("stop"))
    used = outcomes.join(stops, "query_idx").where("page <= stop").drop("stop")
    pages = spark.read.parquet(f"{folder}/pages").select(*_PAGE_COLUMNS)
    return pages.join(stops, "query_idx").where("page <= stop").select(*_PAGE_COLUMNS), used


def refetch_pages(watchlist: DataFrame, pages: DataFrame, fetch: Fetch, folder: str, search_url: str = SEARCH_URL,
                  page_size: int = PAGE_SIZE) -> DataFrame:
    """Fetch and land again the pages that end a search because their landing failed or is missing.

    Goes on until every search ends at its last page or at a page that fails now
    too; the latter are written to ``incomplete`` in the folder.
    """
    spark = watchlist.sparkSession
    queries = write_parquet(P.keyed_queries(watchlist).select("query_idx", "query"), f"{folder}/queries")
    index = P.page_index(pages, page_size)  # its counts are taken before the shuffle, so parsed bodies stay where they are
    write_parquet(index.select("query_idx", "page", "n_hits", "total_hits", "terminal"), f"{folder}/stats/step=0")
    step, asked = 0, spark.createDataFrame([], "query_idx bigint, page int")
    while True:
        stats = spark.read.parquet(f"{folder}/stats").drop("step")
        bounds = stats.groupBy("query_idx").agg(F.ceil(F.max("total_hits") / page_size).alias("bound"))
        gaps = queries.join(P.scan_stops(stats), "query_idx", "left").where(
            "stop_kind is null or stop_kind = 'gap'").withColumn("page", F.coalesce("stop_page", F.lit(0)))
        open_ = gaps.join(asked, ["query_idx", "page"], "left_anti").join(bounds, "query_idx", "left")
        # The further the rounds go, the more missing pages behind the first are asked for at once.
        end = F.greatest("page", F.least(F.col("page") + 2**min(step, 20) - 1, F.coalesce("bound", F.lit(0)))).cast("int")
        wanted = open_.select("query_idx", "query", F.explode(F.sequence("page", end)).alias("page")).join(
            stats, ["query_idx", "page"], "left_anti").join(asked, ["query_idx", "page"], "left_anti")
        requests = wanted.withColumn("url", P.page_url(search_url, F.col("query"), F.col("page"), page_size))
        landed, step = _land(requests, fetch, f"{folder}/pages/step={step}"), step + 1
        if landed.isEmpty():
            break
        write_parquet(P.page_stats(P.usable_landings(landed), page_size), f"{folder}/stats/step={step}")
        asked = spark.read.parquet(f"{folder}/pages").select("query_idx", "page")
    gaps.select("query_idx", "page").write.parquet(f"{folder}/incomplete")
    return spark.read.schema(schemas.SEARCH_PAGES).parquet(f"{folder}/pages").select(*_PAGE_COLUMNS)


def _service(spark: SparkSession, data_dir: str) -> Fetch:
    configure(spark)
    return recorded(tables.service_script(spark, data_dir))


def request_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first result page of every watched search, requested and landed with status, tries, body and error."""
    fetch = _service(spark, data_dir)
    requests = P.keyed_queries(tables.watchlist(spark, data_dir)).select("query_idx", "query", F.lit(0).alias("page"))
    requests = requests.withColumn("url", P.page_url(SEARCH_URL, F.col("query"), F.col("page")))
    return _land(requests, fetch, run_folder(spark, "request-fetch"))


def _documents(targets: DataFrame, fetch: Fetch, path: str) -> DataFrame:
    landed = fetch(population_requests(targets, POPULATION_URL)).select(*schemas.POPULATION_DOCS.names)
    return write_parquet(landed, path)


def population_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The population document of every card id in the sales table; a card whose request fails has no row."""
    fetch = _service(spark, data_dir)
    targets = PO.target_ids(tables.stored_sales(spark, data_dir))
    return _documents(targets, fetch, run_folder(spark, "population-fetch")).where("status = 200")


def page_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result pages that today's update needs: one row per requested page with its outcome."""
    fetch = _service(spark, data_dir)
    _, outcomes = acquire_pages(tables.watchlist(spark, data_dir), tables.stored_sales(spark, data_dir), fetch,
                                run_folder(spark, "acquisition"))
    return outcomes


def store_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every unseen sale of every watched search, fetching again the pages whose landing failed."""
    fetch, folder = _service(spark, data_dir), run_folder(spark, "repair")
    watchlist, pages = tables.watchlist(spark, data_dir), tables.search_pages(spark, data_dir)
    again = refetch_pages(watchlist, pages, fetch, f"{folder}/refetch")
    sales = sales_table_over(spark, tables.table_path(data_dir, "stored_sales"), folder)
    run = ingest.ingest(spark, watchlist, pages.unionByName(again), sales, folder, LANDING_RUN_TIME, force=True)
    requested = again.select("query_idx", "page", F.lit(True).alias("refetched"))
    return ingest.appended_rows(spark, run).join(requested, ["query_idx", "page"], "left").select(
        "itemId", "query_idx", "page", "pos", F.coalesce("refetched", F.lit(False)).alias("refetched"))


def update_from_service(spark: SparkSession, watchlist: DataFrame, sales: SalesTable, fetch: Fetch, folder: str,
                        run_time: dt.datetime) -> ingest.IngestRun:
    """Fetch the result pages that today's update of ``sales`` needs and append their sales."""
    pages, _ = acquire_pages(watchlist, sales.read(), fetch, f"{folder}/search")
    return ingest.ingest(spark, watchlist, pages, sales, folder, run_time, daily=True)


def nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch new result pages, append their sales, then fetch and add populations of cards that lack them.

    One row per such card: the sales appended for it, whether a document came
    and how many population rows it added.
    """
    fetch, folder = _service(spark, data_dir), run_folder(spark, "nightly")
    sales = sales_table_over(spark, tables.table_path(data_dir, "stored_sales"), folder)
    run = update_from_service(spark, tables.watchlist(spark, data_dir), sales, fetch, folder, LANDING_RUN_TIME)

    existing = tables.population(spark, data_dir)
    have = existing.select(F.lower("gemrate_id").alias("fold"))
    cards = PO.target_ids(sales.read()).withColumn("fold", F.lower("gemrate_id")).join(have, "fold", "left_anti").drop("fold")
    cards = write_parquet(cards, f"{folder}/cards")
    docs = _documents(cards, fetch, f"{folder}/documents")
    added = add_missing_cards(spark, sales.read(), docs, tables.table_path(data_dir, "population"), f"{folder}/populations",
                              REFRESH_RUN_TIME)
    came = docs.where(P.usable_condition(F.col("status"), json.parse(F.col("body")))).select("gemrate_id", F.lit(True).alias("fetched"))
    sold = ingest.appended_rows(spark, run).groupBy(F.col("universalGemRateId").alias("gemrate_id")).agg(F.count("*").alias("new_sales"))
    grades = added.groupBy(F.col("requested_id").alias("gemrate_id")).agg(F.count("*").alias("grades_added"))
    report = cards.select("gemrate_id").join(sold, "gemrate_id", "left").join(came, "gemrate_id", "left").join(grades, "gemrate_id", "left")
    return report.select("gemrate_id", F.coalesce("new_sales", F.lit(0)).alias("new_sales"),
                         F.coalesce("fetched", F.lit(False)).alias("fetched"), F.coalesce("grades_added", F.lit(0)).alias("grades_added"))
