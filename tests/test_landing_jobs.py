"""Per-hit cleaning jobs against a plain-Python statement of the rules, over every hit."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import landing_reference as ref
from conftest import rows_of, scale_dir, spark_rows
from gradeledger.plans import landing_jobs as L

SCALES = ["sf0.01", "odd"]


def _hits(data_dir):
    return list(ref.hits(os.path.join(data_dir, "search_pages.parquet")))


def _get(h, k):
    return h[k] if k in h else ref.ABSENT


@pytest.mark.parametrize("scale", SCALES)
def test_clean_numbers(spark, scale):
    data_dir = scale_dir(scale)
    want = rows_of((q, p, pos, ref.to_int(_get(h, "bids")), ref.to_int(_get(h, "hitIndex")),
                    ref.to_decimal(_get(h, "price"), 10, 2), ref.to_decimal(_get(h, "listPrice"), 10, 2),
                    ref.to_decimal(_get(h, "hitScore"), 10, 3)) for q, p, pos, h in _hits(data_dir))
    assert spark_rows(L.clean_numbers(spark, data_dir)) == want


@pytest.mark.parametrize("scale", SCALES)
def test_clean_dates_and_times(spark, scale):
    data_dir = scale_dir(scale)
    hits = _hits(data_dir)
    want = rows_of((q, p, pos, ref.day(h.get("date"))) for q, p, pos, h in hits)
    assert spark_rows(L.clean_dates(spark, data_dir)) == want
    want = rows_of((q, p, pos, ref.timestamp(h.get("date"))) for q, p, pos, h in hits)
    assert spark_rows(L.clean_timestamps(spark, data_dir)) == want


@pytest.mark.parametrize("scale", SCALES)
def test_clean_flags_and_grades(spark, scale):
    data_dir = scale_dir(scale)
    hits = _hits(data_dir)
    want = rows_of((q, p, pos, ref.truthy(_get(h, "isEbayListing"), False), ref.truthy(_get(h, "scrapeSuccess"), True))
                   for q, p, pos, h in hits)
    assert spark_rows(L.clean_flags(spark, data_dir)) == want
    want = rows_of((q, p, pos, ref.condition(h.get("condition"))) for q, p, pos, h in hits)
    assert spark_rows(L.condition_grades(spark, data_dir)) == want


@pytest.mark.parametrize("scale", SCALES)
def test_page_requests_match_landed_urls(spark, scale):
    data_dir = scale_dir(scale)
    planned = L.page_requests(spark, data_dir)
    watch = spark.read.parquet(os.path.join(data_dir, "watchlist.parquet")).select(
        F.col("sheet_row").alias("query_idx"), F.col("Queries").alias("query"))
    # Landings that point at a watchlist row but carry another query text cannot share its URL.
    landed = spark.read.parquet(os.path.join(data_dir, "search_pages.parquet")).join(
        watch, ["query_idx", "query"]).select("query_idx", "page", "url").distinct()
    joined = planned.join(landed.withColumnRenamed("url", "landed_url"), ["query_idx", "page"])
    assert joined.count() > 0
    assert joined.where("url <> landed_url").count() == 0


import json
from urllib.parse import parse_qs, unquote, urlparse

import pyarrow.parquet as pq


def _usable(data_dir):
    for r in pq.read_table(os.path.join(data_dir, "search_pages.parquet")).to_pylist():
        if r["status"] != 200 or r["body"] is None:
            continue
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        if isinstance(doc, dict):
            yield r, doc


def _kind(v):
    if v is None:
        return "json_null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "text"
    return "other"


@pytest.mark.parametrize("scale", SCALES)
def test_hit_profile_and_page_hits(spark, scale):
    data_dir = scale_dir(scale)
    hits, page_rows = [], []
    for r, doc in _usable(data_dir):
        total = doc.get("totalHits")
        total = total if isinstance(total, int) and not isinstance(total, bool) else 0
        arr = doc.get("hits") if isinstance(doc.get("hits"), list) else []
        for pos, h in enumerate(arr):
            if isinstance(h, dict):
                hits.append(h)
                v = h.get("itemId")
                item = v if isinstance(v, str) else (json.dumps(v) if isinstance(v, (int, float))
                                                     and not isinstance(v, bool) else None)
                page_rows.append((r["query_idx"], r["page"], r["fetched_at"], pos, total, item))
    assert spark_rows(L.page_hits(spark, data_dir)) == rows_of(page_rows)
    fields = {k for h in hits for k in h}
    want = []
    for f in fields:
        kinds = [_kind(h[f]) for h in hits if f in h]
        want.append((f, len(hits) - len(kinds), kinds.count("json_null"), kinds.count("text"),
                     kinds.count("number"), kinds.count("boolean"), kinds.count("other")))
    assert spark_rows(L.hit_field_profile(spark, data_dir)) == rows_of(want)


@pytest.mark.parametrize("scale", SCALES)
def test_key_quarantine_and_enrich(spark, scale):
    from gradeledger.plans import sales_jobs as S

    data_dir = scale_dir(scale)
    rejects, enriched = [], []
    tiers = {w["sheet_row"]: w["Tier"] for w in pq.read_table(os.path.join(data_dir, "watchlist.parquet")).to_pylist()}
    pages = ref.best_pages(os.path.join(data_dir, "search_pages.parquet"))
    raw = {(r["query_idx"], r["page"]): r for r, _ in _usable(data_dir)}
    best_rows = {}
    for r, doc in _usable(data_dir):
        k = (r["query_idx"], r["page"])
        if k not in best_rows or (r["fetched_at"], r["body"]) < (best_rows[k]["fetched_at"], best_rows[k]["body"]):
            best_rows[k] = r
    for (q, p), doc in pages.items():
        arr = doc.get("hits") if isinstance(doc.get("hits"), list) else []
        for pos, h in enumerate(arr):
            if not isinstance(h, dict):
                continue
            if "itemId" not in h:
                rejects.append((q, p, pos, "absent"))
            elif h["itemId"] is None:
                rejects.append((q, p, pos, "null"))
            elif h["itemId"] in ("", False) or (isinstance(h["itemId"], (int, float)) and h["itemId"] == 0):
                rejects.append((q, p, pos, "empty"))
            d = h.get("date")
            r = best_rows[(q, p)]
            enriched.append((q, p, pos, r["url"], r["query"], tiers.get(q) or "",
                             d.split("T", 1)[0] if isinstance(d, str) else None))
    assert raw
    assert spark_rows(S.key_quarantine(spark, data_dir)) == rows_of(rejects)
    assert spark_rows(L.hit_enrich(spark, data_dir)) == rows_of(enriched)


@pytest.mark.parametrize("scale", SCALES)
def test_processed_queries(spark, scale):
    data_dir = scale_dir(scale)
    urls = {r["search_url"] for r in pq.read_table(os.path.join(data_dir, "stored_sales.parquet"),
                                                    columns=["search_url"]).to_pylist()}
    want = set()
    for u in urls:
        values = parse_qs(urlparse(u).query).get("query")
        if values:
            want.add(unquote(values[0]))
    assert spark_rows(L.processed_queries(spark, data_dir)) == rows_of((w,) for w in want)
