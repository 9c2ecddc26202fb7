"""Stores, appends and the stream: round trips, brute-force checks and rerun properties."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import rows_of, scale_dir, spark_rows
from gradeledger import schemas
from gradeledger.plans import ingest, sales_jobs, stream_jobs
from gradeledger.session import run_folder
from gradeledger.sources import snapshot, tables
from gradeledger.sources.sales_table import sales_table_over

SCALES = ["sf0.01", "odd"]


def _arrivals(data_dir):
    """Every hit of every usable landing, repeats included, in arrival order."""
    rows = []
    for r in pq.read_table(os.path.join(data_dir, "search_pages.parquet")).to_pylist():
        if r["status"] != 200 or r["body"] is None:
            continue
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("hits"), list):
            continue
        for pos, h in enumerate(doc["hits"]):
            if isinstance(h, dict):
                rows.append((r["fetched_at"], r["query_idx"], r["page"], pos, h))
    return sorted(rows, key=lambda x: x[:4])


def _key(h):
    if "itemId" not in h:
        return None
    v = h["itemId"]
    if v is None or v is False or v == "" or (isinstance(v, (int, float)) and not isinstance(v, bool) and v == 0):
        return None
    return v if isinstance(v, str) else json.dumps(v)


def _first_unseen(data_dir):
    stored = {s["itemId"].lower() for s in pq.read_table(
        os.path.join(data_dir, "stored_sales.parquet"), columns=["itemId"]).to_pylist()}
    out, seen = [], set(stored)
    for fetched, q, p, pos, h in _arrivals(data_dir):
        k = _key(h)
        if k is None or k.lower() in seen:
            continue
        seen.add(k.lower())
        out.append((k, q, p, pos, fetched))
    return out


def test_snapshot_round_trip_keeps_odd_text(spark, tmp_path):
    # Made-up rows with the text shapes a CSV snapshot tends to lose.
    texts = ["", None, " ", "\\N", "a\\b", 'say "hi", ok', "line1\nline2", "\r\n", "\\n", "\\\n\\\\r", "ends\\", "\u2028", "tab\there", "é ★ 漢", "x" * 5000]
    rows = [(i, t, Decimal("12.34") if i % 2 else None, dt.datetime(2024, 3, 1, 10, 0, 0, 123456))
            for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id long, t string, price decimal(10,2), at timestamp_ntz")
    path = str(tmp_path / "snap")
    assert snapshot.export_snapshot(df, path)
    back = snapshot.load_snapshot(spark, path, df.schema)
    assert spark_rows(back) == spark_rows(df)
    assert snapshot.load_snapshot(spark, str(tmp_path / "missing"), df.schema).count() == 0
    assert not snapshot.export_snapshot(df.limit(0), str(tmp_path / "empty"))


def test_one_large_snapshot_file_is_read_by_several_tasks(spark, tmp_path):
    df = spark.range(60_000).select("id", F.concat(F.lit("line\n"), F.sha2(F.col("id").cast("string"), 256)).alias("t"))
    snapshot.export_snapshot(df.coalesce(1), str(tmp_path / "snap"))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        back = snapshot.load_snapshot(spark, str(tmp_path / "snap"), df.schema)
        tasks = back.select(F.spark_partition_id()).distinct().count()
        assert tasks > 3 and back.exceptAll(df).isEmpty() and back.count() == 60_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_second_backfill_appends_nothing(spark):
    data_dir = scale_dir("sf0.01")
    run_dir = run_folder(spark, "rerun")
    sales = sales_table_over(spark, tables.table_path(data_dir, "stored_sales"), run_dir)
    args = (tables.watchlist(spark, data_dir), tables.search_pages(spark, data_dir), sales)
    first = ingest.ingest(spark, *args, os.path.join(run_dir, "first"), sales_jobs.LANDING_RUN_TIME)
    added = ingest.appended_rows(spark, first).count()
    assert added > 0
    assert sales.read().count() == tables.stored_sales(spark, data_dir).count() + added
    second = ingest.ingest(spark, *args, os.path.join(run_dir, "second"), sales_jobs.LANDING_RUN_TIME)
    assert ingest.appended_rows(spark, second).count() == 0
    assert sales.read().count() == tables.stored_sales(spark, data_dir).count() + added
    summary = spark.read.parquet(first.summary).where("batch IS NULL").first()
    assert summary["fetched"] == summary["inserted"] + summary["duplicates"] + summary["errors"]
    assert summary["inserted"] == added


def test_sales_schema_is_kept_by_appends(spark):
    data_dir = scale_dir("sf0.001")
    run_dir = run_folder(spark, "schema")
    sales = sales_table_over(spark, tables.table_path(data_dir, "stored_sales"), run_dir)
    assert sales.read().schema == schemas.SALES


def test_forced_backfill_reaches_gate_closed_queries(spark):
    data_dir = scale_dir("sf0.01")
    watchlist, pages, stored = (tables.watchlist(spark, data_dir), tables.search_pages(spark, data_dir),
                                tables.stored_sales(spark, data_dir))
    gate, gated = ingest.candidate_hits(watchlist, pages, stored, False, run_folder(spark, "gated"))
    _, forced = ingest.candidate_hits(watchlist, pages, stored, False, run_folder(spark, "forced"), force=True)
    closed = gate.where("NOT stale").select("query_idx")
    assert forced.count() >= gated.count()
    assert forced.join(closed, "query_idx", "left_semi").count() > 0
    assert gated.join(closed, "query_idx", "left_semi").count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_stream_tier_counts(spark, scale):
    data_dir = scale_dir(scale)
    tiers = {w["sheet_row"]: (w["Tier"] or "") for w in pq.read_table(
        os.path.join(data_dir, "watchlist.parquet")).to_pylist()}
    seen = {s["itemId"].lower() for s in pq.read_table(
        os.path.join(data_dir, "stored_sales.parquet"), columns=["itemId"]).to_pylist()}
    counts = {}
    for _, q, _, _, h in _arrivals(data_dir):
        c = counts.setdefault(tiers.get(q, ""), [0, 0, 0])
        k = _key(h)
        if k is None:
            c[2] += 1
        elif k.lower() in seen:
            c[1] += 1
        else:
            seen.add(k.lower())
            c[0] += 1
    want = rows_of((t, *c) for t, c in counts.items())
    assert spark_rows(stream_jobs.stream_tier_counts(spark, data_dir)) == want
