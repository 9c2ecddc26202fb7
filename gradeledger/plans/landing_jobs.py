"""Jobs over landed search responses and the watchlist: cleaning, keys,
validation and landing health.

Each function takes ``(spark, data_dir)`` where ``data_dir`` holds
``watchlist``, ``search_pages`` and ``stored_sales`` as Parquet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeledger.functions import cleaning, json
from gradeledger.functions.text import form_decode, percent_decode, query_key
from gradeledger.operators import hits as H
from gradeledger.operators import pages as P
from gradeledger.session import configure, run_folder
from gradeledger.sources import tables
from gradeledger.sources.fetch import SEARCH_URL
from gradeledger.sources.sales_table import write_parquet


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return tables.search_pages(spark, data_dir)


def _page_hits(spark: SparkSession, data_dir: str, fields: list[str]) -> DataFrame:
    """Hits of the best landing of each page, with the named hit keys extracted once."""
    hits = P.explode_hits(P.best_landings(_pages(spark, data_dir)), ["query_idx", "page"])
    return json.with_fields(hits, "hit", fields)


def _v(name: str):
    return F.col(f"_f_{name}")


def _k(name: str):
    return F.col(f"_f_{name}_kind")


def clean_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw hit numbers as integers or fixed-point decimals, NULL where unreadable."""
    h = _page_hits(spark, data_dir, ["bids", "hitIndex", "price", "listPrice", "hitScore"])
    return h.select(
        "query_idx", "page", "pos",
        cleaning.to_int(_v("bids"), _k("bids")).alias("bids"),
        cleaning.to_int(_v("hitIndex"), _k("hitIndex")).alias("hitIndex"),
        cleaning.to_decimal(_v("price"), 10, 2, _k("price")).alias("price"),
        cleaning.to_decimal(_v("listPrice"), 10, 2, _k("listPrice")).alias("listPrice"),
        cleaning.to_decimal(_v("hitScore"), 10, 3, _k("hitScore")).alias("hitScore"),
    )


def clean_timestamps(spark: SparkSession, data_dir: str, formats: Sequence[str] = cleaning.DATE_FORMATS) -> DataFrame:
    """Raw sale dates parsed into wall-clock timestamps, NULL when unreadable; ``formats`` lists those of texts without a 'T'."""
    h = _page_hits(spark, data_dir, ["date"])
    return h.select("query_idx", "page", "pos", cleaning.to_timestamp(_v("date"), _k("date"), formats).alias("date"))


def clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sale day: date text before 'T', read strictly as year-month-day."""
    h = _page_hits(spark, data_dir, ["date"])
    return h.select("query_idx", "page", "pos",
                    cleaning.to_date(cleaning.day_text(_v("date"), _k("date"))).alias("date_normal"))


def clean_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing flags read by truthiness; absent isEbayListing is false, absent scrapeSuccess true."""
    h = _page_hits(spark, data_dir, ["isEbayListing", "scrapeSuccess"])
    return h.select(
        "query_idx", "page", "pos",
        cleaning.flag(_v("isEbayListing"), False, _k("isEbayListing")).alias("isEbayListing"),
        cleaning.flag(_v("scrapeSuccess"), True, _k("scrapeSuccess")).alias("scrapeSuccess"),
    )


def condition_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """A hit's condition code read as a numeric grade (DECIMAL(3,1))."""
    h = _page_hits(spark, data_dir, ["condition"])
    return h.select("query_idx", "page", "pos",
                    cleaning.condition_grade(json.as_text(_v("condition"), _k("condition"))).alias("grade"))


def hit_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hit stamped with its page URL, raw query, tier and the day part of its date."""
    pages = _pages(spark, data_dir)
    hits = P.explode_hits(P.best_landings(pages), ["query_idx", "page", "url", "query"])
    enriched = H.enrich(hits, tables.watchlist(spark, data_dir))
    return enriched.select("query_idx", "page", "pos", "search_url", "search_query", "tier", "date_normal")


def verified_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hit marked verified when it carries a card id (present, not null, not '')."""
    hits = P.explode_hits(P.best_landings(_pages(spark, data_dir)), ["query_idx", "page"])
    return hits.select("query_idx", "page", "pos", H.verified(F.col("hit")).alias("verified"))


def sales_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hit of every landed page projected onto the 36 loaded sales columns.

    Pages behind a query's cut-off and pages of unwatched queries count too;
    the latter have '' as key and tier.
    """
    return conformed_hits(spark, data_dir).drop("item_id", "key")


def conformed_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of :func:`sales_conform` with ``item_id`` and ``key``, both NULL where a hit has no usable item id."""
    best = P.best_landings(_pages(spark, data_dir))
    queries = P.watch_keys(tables.watchlist(spark, data_dir)).select("query_idx", "query_key", "tier")
    hits = P.with_item_key(P.explode_hits(best, ["query_idx", "page", "url"]))
    hits = hits.join(queries, "query_idx", "left").fillna("", ["query_key", "tier"])
    return H.conform(hits.withColumnRenamed("url", "search_url"))


def hit_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each key seen in any hit: how often it is absent, null, text, number, boolean or other."""
    hits = P.explode_hits(P.usable_landings(_pages(spark, data_dir)), ["query_idx", "page"])
    return H.field_profile(hits)


def page_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable landing unnested into its hits, repeats included, with the stated total."""
    landings = P.usable_landings(_pages(spark, data_dir)).withColumn("total_hits", P.total_hits(F.col("doc")))
    hits = P.explode_hits(landings, ["query_idx", "page", "fetched_at", "total_hits"])
    return hits.select("query_idx", "page", "fetched_at", "pos", "total_hits",
                       json.text_or_number(json.get(F.col("hit"), "$.itemId")).alias("item_id"))


def page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landings that cannot be read, with the reason, written to their own table."""
    bad = P.page_quarantine(_pages(spark, data_dir))
    return write_parquet(bad, run_folder(spark, "page-quarantine"))


def page_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyed query: the page that ends its scan, why, and the hits kept."""
    pages = _pages(spark, data_dir)
    index = write_parquet(P.page_index(pages), run_folder(spark, "page-index"))
    return P.page_cutoff(index, pages, tables.watchlist(spark, data_dir))


def page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every result-page request of each keyed query, planned from its page-0 total.

    Queries whose stated total can only be a mistake are written to a report
    of their own; of these only page 0 is planned.
    """
    pages, watchlist = _pages(spark, data_dir), tables.watchlist(spark, data_dir)
    write_parquet(P.absurd_totals(pages, watchlist), run_folder(spark, "absurd-totals"))
    return P.page_requests(pages, watchlist, SEARCH_URL)


def source_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each keyed watchlist row's total as stated on page 0; -1 when page 0 never landed usable."""
    pages = _pages(spark, data_dir)
    totals = P.page_index(pages.where(F.col("page") == 0)).select("query_idx", "total_hits")
    queries = P.keyed_queries(tables.watchlist(spark, data_dir))
    return queries.join(totals, "query_idx", "left").select(
        "query_idx", F.coalesce(F.col("total_hits"), F.lit(-1).cast("bigint")).alias("total_hits"))


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query: landings, usable, failed, pages, max attempts, retried and time range."""
    pages = _pages(spark, data_dir)
    usable = P.usable_condition(F.col("status"), json.parse(F.col("body")))
    return pages.withColumn("_ok", F.coalesce(usable, F.lit(False))).groupBy("query_idx").agg(
        F.count("*").alias("landings"),
        F.count_if(F.col("_ok")).alias("usable"),
        F.count_if(~F.col("_ok")).alias("failed"),
        F.countDistinct("page").alias("pages"),
        F.max("attempts").alias("max_attempts"),
        F.count_if(F.col("attempts") > 1).alias("retried"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )


def query_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each watchlist row's query key: words joined by '_', case kept, '' when blank."""
    configure(spark)
    wl = tables.watchlist(spark, data_dir)
    return wl.select(F.col("sheet_row").alias("query_idx"), query_key(F.col("Queries")).alias("query_key"))


def _folded_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    wl = tables.watchlist(spark, data_dir)
    folded = F.lower(query_key(F.col("Queries")))
    return wl.select("sheet_row", "Queries", folded.alias("query_key")).where(F.col("query_key") != "")


def query_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys (case and spacing ignored) shared by at least two distinct raw query texts."""
    keys = _folded_keys(spark, data_dir)
    return keys.groupBy("query_key").agg(
        F.countDistinct("Queries").alias("variants"), F.count("*").alias("rows")
    ).where(F.col("variants") >= 2)


def watchlist_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watchlist rows repeating an earlier row's query once case and spacing are ignored.

    Columns: query_idx, first_query_idx (the earliest row with that key),
    query_key (lower-cased).
    """
    keys = _folded_keys(spark, data_dir)
    first = keys.groupBy("query_key").agg(F.min("sheet_row").alias("first_query_idx"))
    return keys.join(first, "query_key").where(F.col("sheet_row") > F.col("first_query_idx")).select(
        F.col("sheet_row").alias("query_idx"), "first_query_idx", "query_key")


def processed_queries(spark: SparkSession, data_dir: str, decode_twice: bool = True) -> DataFrame:
    """Queries already run, recovered from the search URLs stored with the sales.

    For each distinct URL: the first ``query`` parameter whose form-decoded
    value is non-empty, decoded once more (percent escapes only).  The
    second decoding matches how the queries were recovered historically but
    corrupts a query containing text like ``%41``; ``decode_twice=False``
    keeps the single, exact decoding.
    """
    configure(spark)
    urls = tables.stored_sales(spark, data_dir).select("search_url").distinct()
    query_part = F.regexp_extract("search_url", r"^[^?#]*\?([^#]*)", 1)
    params = urls.select("search_url", F.posexplode(F.split(query_part, "&")).alias("n", "param"))
    named = params.where(F.col("param").contains("=")).select(
        "search_url", "n",
        form_decode(F.substring_index("param", "=", 1)).alias("name"),
        form_decode(F.expr("substr(param, instr(param, '=') + 1)")).alias("value"))
    firsts = named.where((F.col("name") == "query") & (F.col("value") != "")).groupBy("search_url").agg(
        F.min_by("value", "n").alias("value"))
    value = percent_decode(F.col("value")) if decode_twice else F.col("value")
    return firsts.select(value.alias("query")).where(F.col("query").isNotNull()).distinct()


def approx_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct sale keys per query over all usable landings (HyperLogLog++, 1% rsd)."""
    pages = _pages(spark, data_dir)
    hits = P.with_item_key(P.explode_hits(P.usable_landings(pages), ["query_idx", "page"]))
    est = hits.groupBy("query_idx").agg(F.approx_count_distinct("key", rsd=0.01).alias("est_items"))
    landed = pages.select("query_idx").distinct()
    return landed.join(est, "query_idx", "left").select(
        "query_idx", F.coalesce(F.col("est_items"), F.lit(0)).cast("bigint").alias("est_items"))

