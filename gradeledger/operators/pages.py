"""Landed search pages: validation, de-duplication, unnesting and cut-off.

A landing is one stored response for one page of one watched query.  The
same page may be landed several times (retries, re-fetches); per
``(query_idx, page)`` the earliest usable landing is the page.  Pages are
read up to the first one that ends the scan: missing or failed, short
(fewer hits than a full page) or at the page bound implied by the stated
total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeledger import PAGE_SIZE
from gradeledger.functions import json
from gradeledger.functions.text import percent_encode, query_key


def watch_keys(watchlist: DataFrame) -> DataFrame:
    """Watchlist rows with their query key and tier ('' when the tier is NULL).

    Columns: query_idx, query, query_key, tier.
    """
    return watchlist.select(
        F.col("sheet_row").alias("query_idx"),
        F.col("Queries").alias("query"),
        query_key(F.col("Queries")).alias("query_key"),
        F.coalesce(F.col("Tier"), F.lit("")).alias("tier"),
    )


def keyed_queries(watchlist: DataFrame) -> DataFrame:
    """Watched queries with a non-empty key (blank rows are skipped)."""
    return watch_keys(watchlist).where(F.col("query_key") != "")


def usable_condition(status: Column, doc: Column) -> Column:
    return (status == 200) & json.is_object(doc)


def usable_landings(pages: DataFrame) -> DataFrame:
    """Landings with status 200 whose body is a JSON object, repeats included.

    Adds ``doc``, the parsed body as a variant.
    """
    return (
        pages.where(F.col("status") == 200)
        .withColumn("doc", json.parse(F.col("body")))
        .where(json.is_object(F.col("doc")))
    )


def page_quarantine(pages: DataFrame) -> DataFrame:
    """Landings that cannot be read, with the reason, repeats included.

    ``no_response`` (no status), ``http_error`` (status other than 200) or
    ``bad_body`` (status 200 without a JSON-object body).
    """
    doc = json.parse(F.col("body"))
    reason = (
        F.when(F.col("status").isNull(), F.lit("no_response"))
        .when(F.col("status") != 200, F.lit("http_error"))
        .when(~json.is_object(doc), F.lit("bad_body"))
    )
    return (
        pages.select("query_idx", "page", "fetched_at", "status", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def best_landings(pages: DataFrame) -> DataFrame:
    """The earliest usable landing of each (query_idx, page); ties go to the smaller body.

    Built as an aggregate (``min_by`` over (fetched_at, body)), so a page
    landed many times is reduced on the map side before the shuffle, and
    the parsed body travels with the winner instead of being parsed again.
    Columns: query_idx, page, query, url, fetched_at, doc.
    """
    usable = usable_landings(pages)
    first = usable.groupBy("query_idx", "page").agg(
        F.min_by(F.struct("doc", "url", "query", "fetched_at"), F.struct("fetched_at", "body")).alias("w")
    )
    return first.select(
        "query_idx", "page",
        F.col("w.query").alias("query"),
        F.col("w.url").alias("url"),
        F.col("w.fetched_at").alias("fetched_at"),
        F.col("w.doc").alias("doc"),
    )


def hits_array(doc: Column) -> Column:
    return F.try_variant_get(doc, "$.hits", "array<variant>")


def hit_items(doc: Column) -> Column:
    """The raw item id of each element of the hits array, as (is_hit, item); other parts of the hits are not copied."""
    found = F.try_variant_get(doc, "$.hits", "array<struct<itemId: variant>>")
    return F.transform(found, lambda hit: F.struct(hit.isNotNull().alias("is_hit"), hit["itemId"].alias("item")))


def total_hits(doc: Column) -> Column:
    """The page's stated total; 0 when absent or null."""
    return F.coalesce(F.try_variant_get(doc, "$.totalHits", "bigint"), F.lit(0).cast("bigint"))


def explode_hits(landings: DataFrame, keep: list[str], page_size: int = PAGE_SIZE) -> DataFrame:
    """One row per JSON-object element of each landing's hits array.

    ``pos`` is the element's index; ``seq = page * page_size + pos`` is its
    position in the query's newest-first result list.  ``hit`` holds the
    raw element and ``item`` its raw item id.  Absent or null arrays give no rows.
    """
    exploded = landings.select(*keep, F.posexplode(hits_array(F.col("doc"))).alias("pos", "hit"))
    exploded = exploded.where(json.is_object(F.col("hit"))).withColumn("item", json.get(F.col("hit"), "$.itemId"))
    return exploded.withColumn("seq", F.col("page").cast("bigint") * page_size + F.col("pos"))


def explode_items(index: DataFrame, keep: list[str], page_size: int = PAGE_SIZE) -> DataFrame:
    """Like :func:`explode_hits`, from a page index with ``items``; without the rest of each hit."""
    exploded = index.select(*keep, F.posexplode("items").alias("pos", "found")).where("found.is_hit")
    return exploded.select(*keep, "pos", F.col("found.item").alias("item"), (F.col("page").cast("bigint") * page_size + F.col("pos")).alias("seq"))


def with_hits(places: DataFrame, index: DataFrame) -> DataFrame:
    """Adds the raw ``hit`` to rows that name its place (query_idx, page, pos), from a page index with bodies."""
    placed = places.join(index.select("query_idx", "page", "doc"), ["query_idx", "page"])
    path = F.concat(F.lit("$.hits["), F.col("pos").cast("string"), F.lit("]"))
    return placed.withColumn("hit", F.variant_get("doc", path, "variant")).drop("doc")


def with_item_key(hits: DataFrame) -> DataFrame:
    """Adds ``item_id`` (text of a usable item id, NULL when keyless) and ``key`` (lower-cased) for the raw ``item``."""
    return hits.withColumn("item_id", json.item_key_text(F.col("item"))).withColumn("key", F.lower(F.col("item_id"))).drop("item")


def with_page_stats(landings: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Adds a landing's hit count ``n_hits``, stated total ``total_hits`` and ``terminal``: why a scan ends there."""
    probes = F.try_variant_get(F.col("doc"), "$.hits", "array<struct<_probe: variant>>")  # null for what is no object
    n_hits = F.coalesce(F.size(F.filter(probes, lambda hit: hit.isNotNull())), F.lit(0))
    counted = landings.withColumns({"n_hits": n_hits, "total_hits": total_hits(F.col("doc"))})
    bound = F.ceil(F.col("total_hits") / F.lit(page_size))
    return counted.withColumn("terminal", F.when(F.col("n_hits") == 0, F.lit("empty"))
                              .when(F.col("n_hits") < page_size, F.lit("short"))
                              .when(F.col("page") >= bound, F.lit("bound")))


def page_stats(best: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per usable page: hit count, stated total and whether the page ends the scan."""
    return with_page_stats(best, page_size).select("query_idx", "page", "n_hits", "total_hits", "terminal")


def page_index(pages: DataFrame, page_size: int = PAGE_SIZE, bodies: bool = False, items: bool = False) -> DataFrame:
    """One row per page with a usable landing: its earliest landing (ties: smaller body), hit count, total and scan end.

    Columns: query_idx, page, query, url, fetched_at, n_hits, total_hits,
    terminal, with ``bodies`` the parsed body ``doc``, and with ``items`` the raw
    item id of each hit, for jobs that need no more of it.  Jobs that look at
    pages in several ways write this table once and read it instead of the
    landings; a column store then gives them the counts without the bodies.
    """
    columns = ["query", "url", "fetched_at", "n_hits", "total_hits", "terminal"] + ["doc"] * bodies + ["items"] * items
    landings = with_page_stats(_parsed(pages), page_size)
    if items:
        landings = landings.withColumn("items", hit_items(F.col("doc")))
    return _first_usable(landings, columns)


def _parsed(pages: DataFrame) -> DataFrame:
    """Landings with status 200, their parsed body ``doc`` and whether it is ``usable``.

    A filter on the parsed body would be moved in front of the parser and parse every body twice.
    """
    landings = pages.where(F.col("status") == 200).withColumn("doc", json.parse(F.col("body")))
    return landings.withColumn("usable", json.is_object(F.col("doc")))


def _first_usable(landings: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of each page's earliest usable landing (ties: smaller body); pages without one are left out."""
    order = F.struct(~F.col("usable"), "fetched_at", "body")
    first = landings.groupBy("query_idx", "page").agg(F.min_by(F.struct("usable", *columns), order).alias("w"))
    return first.where("w.usable").select("query_idx", "page", *[F.col(f"w.{name}").alias(name) for name in columns])


def first_totals(pages: DataFrame) -> DataFrame:
    """The stated total of each page 0 with a usable landing, as in the page index: (query_idx, page, total_hits)."""
    landings = _parsed(pages.where(F.col("page") == 0)).withColumn("total_hits", total_hits(F.col("doc")))
    return _first_usable(landings, ["total_hits"])


#: Queries whose ids are sent to every task: at 8 bytes each, some megabytes.
SENT_QUERIES = 500_000


def of_queries(pages: DataFrame, queries: DataFrame) -> DataFrame:
    """The landings of some queries; others are dropped before anything is shuffled, unless the queries are very many."""
    wanted = queries.select("query_idx").distinct()
    few = wanted.limit(SENT_QUERIES + 1).count() <= SENT_QUERIES
    return pages.join(F.broadcast(wanted) if few else wanted, "query_idx", "left_semi")


def _first_gap(stats: DataFrame) -> DataFrame:
    """Smallest page number >= 0 without a usable landing, per query present in ``stats``."""
    present = stats.select("query_idx", "page")
    candidates = present.select("query_idx", (F.col("page") + 1).alias("page")).unionByName(
        present.select("query_idx", F.lit(0).alias("page"))
    )
    gaps = candidates.join(present, ["query_idx", "page"], "left_anti")
    return gaps.groupBy("query_idx").agg(F.min("page").alias("gap"))


def scan_stops(stats: DataFrame) -> DataFrame:
    """Per query with at least one usable page: the page that ends its scan.

    ``stop_page`` is the first page that is missing or failed (``gap``) or
    terminal; ``stop_kind`` is 'gap' or the terminal reason.
    """
    terminal = stats.where(F.col("terminal").isNotNull()).groupBy("query_idx").agg(
        F.min(F.struct("page", "terminal")).alias("t")
    )
    gaps = _first_gap(stats)
    joined = gaps.join(terminal, "query_idx", "left")
    use_gap = F.col("t").isNull() | (F.col("gap") < F.col("t.page"))
    return joined.select(
        "query_idx",
        F.when(use_gap, F.col("gap")).otherwise(F.col("t.page")).alias("stop_page"),
        F.when(use_gap, F.lit("gap")).otherwise(F.col("t.terminal")).alias("stop_kind"),
    )


def kept_pages(index: DataFrame, queries: DataFrame) -> DataFrame:
    """Pages 0..stop of the given queries in a page index (only queries with a page 0 keep any).

    ``queries`` needs a ``query_idx`` column; its other columns are carried.
    """
    stops = scan_stops(index.select("query_idx", "page", "terminal"))
    pages = index.join(stops, "query_idx").where(F.col("page") <= F.col("stop_page"))
    return pages.join(queries, "query_idx")


def page_cutoff(index: DataFrame, pages: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per keyed query: the page that ends its scan, why, and the hits kept before it.

    ``index`` is the page index of the landings ``pages``.
    Columns: query_idx, stop_page, reason ('failed', 'missing', 'empty',
    'short', 'bound'), hits_kept.
    """
    stops = scan_stops(index.select("query_idx", "page", "terminal"))
    queries = keyed_queries(watchlist).select("query_idx")
    q = queries.join(stops, "query_idx", "left").select(
        "query_idx",
        F.coalesce(F.col("stop_page"), F.lit(0)).alias("stop_page"),
        F.coalesce(F.col("stop_kind"), F.lit("gap")).alias("stop_kind"),
    )
    landed = pages.select("query_idx", "page").distinct().withColumn("landed", F.lit(True))
    with_landed = q.join(
        landed, (q.query_idx == landed.query_idx) & (q.stop_page == landed.page), "left"
    ).select(q.query_idx, q.stop_page, q.stop_kind, F.coalesce(landed.landed, F.lit(False)).alias("landed"))
    # Pages behind the stop count nothing, but must not take their query out of the result.
    kept = with_landed.join(index.select("query_idx", "page", "n_hits"), "query_idx", "left").withColumn(
        "n", F.when(F.col("page") <= F.col("stop_page"), F.col("n_hits")))
    reason = F.when(
        F.col("stop_kind") == "gap", F.when(F.col("landed"), F.lit("failed")).otherwise(F.lit("missing"))
    ).otherwise(F.col("stop_kind"))
    return kept.groupBy("query_idx", "stop_page", reason.alias("reason")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("hits_kept")
    ).select("query_idx", F.col("stop_page").cast("int").alias("stop_page"), "reason", "hits_kept")


#: Pages that one request plan may hold for one query; a larger total can only be a mistake of the service.
MOST_PAGES = 10_000_000


def page_url(base_url: str, query: Column, page: Column, page_size: int = PAGE_SIZE) -> Column:
    """Request URL of a result page; the query is percent-encoded and page 0 has no ``page`` parameter."""
    return F.concat(
        F.lit(base_url), F.lit("&query="), percent_encode(query),
        F.when(page > 0, F.concat(F.lit("&page="), page.cast("string"))).otherwise(F.lit("")),
        F.lit(f"&limit={page_size}&filters=&sort=date&direction=desc"),
    )


def _planned_totals(pages: DataFrame, watchlist: DataFrame, page_size: int) -> DataFrame:
    """Keyed queries with a page 0, its stated total and the last page that this implies."""
    totals = page_index(pages.where(F.col("page") == 0), page_size).select("query_idx", "total_hits")
    last = F.greatest(F.ceil(F.col("total_hits") / F.lit(page_size)), F.lit(0))
    return keyed_queries(watchlist).join(totals, "query_idx").withColumn("last", last)


def page_requests(pages: DataFrame, watchlist: DataFrame, base_url: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """Plan every result-page request of each keyed query from its page-0 total.

    Pages 0..ceil(total / page_size), inclusive (page 0 only when the total
    is 0 or less).  ``base_url`` is the search endpoint with its fixed leading
    parameters, e.g. ``https://host/search?index=archive``.  Of the queries in
    :func:`absurd_totals` only page 0 is planned.
    """
    queries = _planned_totals(pages, watchlist, page_size)
    last = F.when(F.col("last") < MOST_PAGES, F.col("last")).otherwise(0).cast("int")
    planned = queries.select("query_idx", "query", F.explode(F.sequence(F.lit(0), last)).alias("page"))
    url = page_url(base_url, F.col("query"), F.col("page"), page_size)
    return planned.select("query_idx", "page", url.alias("url"))


def absurd_totals(pages: DataFrame, watchlist: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Keyed queries whose stated total asks for ``MOST_PAGES`` pages and more: (query_idx, query, total_hits)."""
    return _planned_totals(pages, watchlist, page_size).where(F.col("last") >= MOST_PAGES).select("query_idx", "query", "total_hits")
