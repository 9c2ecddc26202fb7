"""Incremental logic: the count gate, known keys, early stop and first-wins.

Sale keys compare ignoring case (``key`` = lower-cased item id).  Every
per-query or per-key step is an aggregate (partial on the map side, so a
hot query or key is reduced before the shuffle) joined back many-to-one,
never a window over all hits of one query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeledger.functions.text import fold_accents
from gradeledger.operators import pages as P


def stored_counts(stored: DataFrame) -> DataFrame:
    """Stored rows per query key, compared ignoring case: (fold, stored_count)."""
    return stored.groupBy(F.lower(F.col("search_query")).alias("fold")).agg(
        F.count("*").alias("stored_count")
    )


def stored_keys(stored: DataFrame) -> DataFrame:
    """Lower-cased stored item ids (may repeat; use with semi/anti joins)."""
    return stored.select(F.lower(F.col("itemId")).alias("key"))


def distinct_stored_keys(stored: DataFrame) -> DataFrame:
    return stored_keys(stored).distinct()


def gate(watchlist: DataFrame, index: DataFrame, stored: DataFrame, ignore_accents: bool = False) -> DataFrame:
    """The count gate for every keyed query with a page 0 in the page index.

    Stored rows belong to a query if their key is the same, whatever its case;
    with ``ignore_accents`` also whatever its accents.
    Columns: query_idx, query, query_key, tier, total_hits, stored_count,
    stale (stored_count < total_hits).
    """
    queries = P.keyed_queries(watchlist)
    counts = stored_counts(stored)
    with_total = queries.join(index.where(F.col("page") == 0).select("query_idx", "total_hits"), "query_idx")
    fold = F.lower("query_key")
    if ignore_accents:
        counts = counts.select(fold_accents(F.col("fold")).alias("fold"), "stored_count").groupBy("fold").agg(
            F.sum("stored_count").alias("stored_count"))
        fold = fold_accents(F.col("query_key"))
    joined = with_total.withColumn("_fold", fold).join(counts, F.col("_fold") == F.col("fold"), "left")
    stored_count = F.coalesce(F.col("stored_count"), F.lit(0)).cast("bigint")
    return joined.select(
        "query_idx", "query", "query_key", "tier", "total_hits",
        stored_count.alias("stored_count"),
        (stored_count < F.col("total_hits")).alias("stale"),
    )


def scanned_hits(index: DataFrame, queries: DataFrame, page_size: int) -> DataFrame:
    """Hits on kept pages of ``queries`` with item keys, from a page index with items or bodies.

    Columns: query_idx, page, pos, seq, url, fetched_at, item_id, key, plus the
    columns of ``queries`` and, where the index has no items, ``hit``.
    """
    kept = P.kept_pages(index, queries)
    keep = ["query_idx", "page", "url", "fetched_at"] + [c for c in queries.columns if c != "query_idx"]
    explode = P.explode_items if "items" in index.columns else P.explode_hits
    return P.with_item_key(explode(kept, keep, page_size))


def flag_known(hits: DataFrame, stored: DataFrame) -> DataFrame:
    """Adds ``known``: the hit is keyed and its key is a stored item id."""
    keys = distinct_stored_keys(stored).select(F.col("key").alias("_stored"), F.lit(True).alias("known"))
    # Hits without a key can't match; a text of their own each keeps them out of one partition.
    wanted = F.coalesce(F.col("key"), F.concat_ws(" ", F.lit("\0"), "query_idx", "seq"))
    return hits.join(keys, wanted == F.col("_stored"), "left").drop("_stored").withColumn(
        "known", F.coalesce(F.col("known"), F.lit(False)))


def new_hits(hits: DataFrame, stored: DataFrame) -> DataFrame:
    """Keyed hits whose key is not stored (repeats among themselves kept)."""
    return hits.where(F.col("key").isNotNull()).join(stored_keys(stored), "key", "left_anti")


def take_until_known(hits: DataFrame, stored: DataFrame) -> DataFrame:
    """Per query, the hits strictly before its first hit whose key is stored.

    Unseen hits after that point are dropped, so this is not an anti-join.
    The stop is a per-query minimum (a partial aggregate) joined back.
    """
    known = hits.where(F.col("key").isNotNull()).join(stored_keys(stored), "key", "left_semi")
    stops = known.groupBy("query_idx").agg(F.min("seq").alias("stop_seq"))
    return (
        hits.join(stops, "query_idx", "left")
        .where(F.col("stop_seq").isNull() | (F.col("seq") < F.col("stop_seq")))
        .drop("stop_seq")
    )


def first_wins(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Of the rows sharing ``key``, keep the first in ``order`` and count the copies.

    An aggregate with ``min_by`` rather than a window, so a key held by a
    third of all rows is combined on the map side.  Returns the winning
    rows' columns plus ``copies``.
    """
    cols = [c for c in rows.columns if c != key]
    agg = rows.groupBy(key).agg(
        F.min_by(F.struct(*cols), F.struct(*order)).alias("w"),
        F.count("*").alias("copies"),
    )
    return agg.select(key, *[F.col(f"w.{c}").alias(c) for c in cols], "copies")


def appended(candidates: DataFrame, stored: DataFrame, order: list[str]) -> DataFrame:
    """The candidates an append in ``order`` inserts: one per unseen key.

    A keyed candidate is inserted unless its key is stored or an earlier
    candidate holds it.  Returns the winning rows plus ``copies`` (how many
    unseen candidates share the key).
    """
    fresh = candidates.where(F.col("key").isNotNull()).join(stored_keys(stored), "key", "left_anti")
    return first_wins(fresh, "key", order)


def outcome_counts(candidates: DataFrame, winners: DataFrame, by: list[str]) -> DataFrame:
    """fetched, inserted, duplicates and errors per group.

    Keyless candidates are errors, winners are inserted, every other keyed
    candidate is a duplicate, so fetched = inserted + duplicates + errors.
    """
    seen = candidates.groupBy(*by).agg(
        F.count("*").alias("fetched"),
        F.count_if(F.col("key").isNull()).alias("errors"),
    )
    won = winners.groupBy(*by).agg(F.count("*").alias("inserted"))
    joined = seen.join(won, by, "left").withColumn("inserted", F.coalesce(F.col("inserted"), F.lit(0)))
    return joined.select(
        *by, "fetched", "inserted",
        (F.col("fetched") - F.col("inserted") - F.col("errors")).alias("duplicates"),
        "errors",
    )


def newest_first_pages(stored: DataFrame, page_size: int = 50) -> DataFrame:
    """Rank stored sales of each query newest first and cut them into pages.

    Order: date descending (NULLs last), then itemId.  Columns:
    search_query, itemId, page, pos.  The rank is a global index over a
    range-partitioned sort minus the first index of the query, so one query
    holding a large share of the table is spread over many tasks.
    """
    from gradeledger.operators.sequence import with_row_index

    order = [F.col("search_query"), F.col("date").desc_nulls_last(), F.col("itemId")]
    indexed = with_row_index(stored.select("search_query", "itemId", "date"), order, "idx")
    starts = indexed.groupBy("search_query").agg(F.min("idx").alias("start"))
    ranked = indexed.join(starts.withColumnRenamed("search_query", "_query"), F.col("search_query").eqNullSafe(F.col("_query")))
    ranked = ranked.withColumn("r", F.col("idx") - F.col("start"))
    return ranked.select(
        "search_query", "itemId",
        F.floor(F.col("r") / page_size).cast("int").alias("page"),
        (F.col("r") % page_size).cast("int").alias("pos"),
    )
