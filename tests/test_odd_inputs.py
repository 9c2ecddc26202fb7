"""Inputs that the landed tables seldom hold; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gradeledger import schemas
from gradeledger.functions import cleaning, grades
from gradeledger.operators import incremental, pages, population
from gradeledger.plans import ingest, landing_jobs, population_jobs, sales_jobs, stream_jobs
from gradeledger.sources import watchlist
from gradeledger.sources.sales_table import SalesTable

from conftest import scale_dir

DAY = dt.datetime(2025, 1, 2)


def page(query_idx, number, hits, status=200, total=500):
    body = json.dumps({"totalHits": total, "hits": hits}) if status == 200 else None
    return (query_idx, f"q{query_idx}", number, f"u{query_idx}/{number}", status, 1, body, None, DAY)


def hits(n, start=0):
    return [{"itemId": f"i{start + k}"} for k in range(n)]


def test_cutoff_keeps_queries_that_stop_at_page_0(spark):
    landed = spark.createDataFrame([page(1, 0, None, 500), page(1, 1, hits(3)), page(2, 0, []), page(2, 1, hits(5)),
                                    page(3, 0, [*hits(49), None]), page(3, 1, hits(50, 90))], schemas.SEARCH_PAGES)
    watched = spark.createDataFrame([(k, f"q{k}", "T1", None) for k in (1, 2, 3)], schemas.WATCHLIST)
    got = {r.query_idx: tuple(r)[1:] for r in pages.page_cutoff(pages.page_index(landed), landed, watched).collect()}
    assert got == {1: (0, "failed", 0), 2: (0, "empty", 0), 3: (0, "short", 49)}


def test_one_absurd_total_stops_no_other_plan(spark):
    landed = spark.createDataFrame([page(1, 0, hits(1), total=10**15), page(2, 0, hits(1), total=60)], schemas.SEARCH_PAGES)
    watched = spark.createDataFrame([(k, f"q{k}", "T1", None) for k in (1, 2)], schemas.WATCHLIST)
    got = pages.page_requests(landed, watched, "https://host/search?index=a").collect()
    assert sorted((r.query_idx, r.page) for r in got) == [(1, 0), (2, 0), (2, 1), (2, 2)]
    assert [(r.query_idx, r.total_hits) for r in pages.absurd_totals(landed, watched).collect()] == [(1, 10**15)]


def test_planned_urls_follow_the_watchlist_not_the_landing(spark, tmp_path):
    spark.createDataFrame([page(1, 0, hits(1), total=3)], schemas.SEARCH_PAGES).write.parquet(str(tmp_path / "search_pages.parquet"))
    spark.createDataFrame([(1, "a b", "T1", None)], schemas.WATCHLIST).write.parquet(str(tmp_path / "watchlist.parquet"))
    got = landing_jobs.page_requests(spark, str(tmp_path)).where("page = 0").first()
    assert got.url == "https://search.salesfeed.test/search?index=archive&query=a%20b&limit=50&filters=&sort=date&direction=desc"


def test_page_index_takes_the_earliest_landing_and_on_ties_the_smaller_body(spark):
    late = dt.datetime(2025, 1, 3)
    rows = [page(1, 0, hits(2)), page(1, 0, hits(1)), page(1, 0, hits(1)), page(1, 1, hits(50), total=51), page(1, 2, None, status=500)]
    rows.append((*page(1, 1, hits(4))[:-1], late))
    got = pages.page_index(spark.createDataFrame(rows, schemas.SEARCH_PAGES)).collect()
    assert sorted((r.page, r.n_hits, r.total_hits, r.terminal) for r in got) == [(0, 2, 500, "short"), (1, 50, 51, None)]


def test_sales_without_a_query_are_ranked_too(spark):
    rows = [(None, "b", DAY), (None, "a", DAY), (None, "c", None), ("q", "d", DAY)]
    got = incremental.newest_first_pages(spark.createDataFrame(rows, "search_query string, itemId string, date timestamp_ntz"), 2)
    assert {tuple(r) for r in got.collect()} == {(None, "a", 0, 0), (None, "b", 0, 1), (None, "c", 1, 0), ("q", "d", 0, 0)}


def test_grade_keys_with_a_line_end_are_unknown(spark):
    key = F.col("key")
    got = spark.createDataFrame([("g9",), ("g9\n",)], "key string").select(grades.grade_type(key), grades.grade_value(key, F.lit("PSA")))
    assert [tuple(r) for r in got.collect()] == [("numeric", 9), ("unknown", None)]


def test_accepted_hits_go_on_beside_the_rejects(spark, tmp_path):
    found = [{"itemId": "a"}, {"itemId": ""}, {}, {"itemId": 7}]
    rows = pages.explode_hits(pages.page_index(spark.createDataFrame([page(1, 0, found)], schemas.SEARCH_PAGES), bodies=True), ["query_idx", "page"])
    accepted, rejects = sales_jobs.split_by_key(rows, str(tmp_path))
    assert sorted(r.pos for r in accepted.collect()) == [0, 3] and "hit" in accepted.columns
    assert sorted((r.pos, r.reason) for r in rejects.collect()) == [(1, "empty"), (2, "absent")]


@pytest.fixture()
def odd_documents(spark, tmp_path):
    grader = lambda name, **grades: {"grader": name, "card_total_grades": sum(grades.values()), "grades": grades}
    bodies = [{"gemrate_id": None, "population_data": [grader("psa", g10=3, g9=2), '{"grader": "psa", "grades": {"g8": 4}}', 7, grader("sgc", g9=3_000_000_000)]}]
    rows = [(f"card{k}", "q", f"u{k}", 200, 1, json.dumps(b), None, DAY) for k, b in enumerate(bodies)]
    names = "gemrate_id string, search_query string, url string, status int, attempts int, body string, error string, fetched_at timestamp"
    spark.createDataFrame(rows, names).write.parquet(str(tmp_path / "population_docs.parquet"))
    return str(tmp_path)


def test_population_rows_survive_odd_elements_and_null_ids(spark, odd_documents):
    docs = spark.read.parquet(f"{odd_documents}/population_docs.parquet")
    rows = population.flatten(docs, ["url"])
    kept, repeats = population.keep_first_grades(rows, ["url", "e", "i"])
    assert sorted((r.e, r.grade_key, r.grade_count) for r in kept.collect()) == [(0, "g10", 3), (0, "g9", 2)]
    assert repeats.count() == 0
    got = population_jobs.population_consistency(spark, odd_documents).collect()
    assert sorted((r.e, r.counted, r.reported) for r in got) == [(0, 5, 5), (3, 3_000_000_000, 3_000_000_000)]


def test_dates_with_a_line_end_are_unreadable(spark):
    rows = spark.createDataFrame([('"2024-03-01"',), (r'"2024-03-01\n"',)], "j string").select(cleaning.to_timestamp(F.parse_json("j")))
    assert [r[0] for r in rows.collect()] == [dt.datetime(2024, 3, 1), None]


def test_only_blank_headers_are_renamed(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text("Queries,_cost,\na,1,x\n")
    assert watchlist.read_sheet(spark, str(tmp_path / "sheet.csv"), "csv").columns == ["Queries", "_cost", "Column_3"]


def test_stream_reads_one_file_and_a_folder_alike(spark, tmp_path):
    source = scale_dir("sf0.001")
    for name in ("watchlist", "stored_sales", "search_pages"):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        table.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    ids = lambda folder: sorted(r.itemId for r in stream_jobs.stream_ingest(spark, folder).collect())
    assert ids(str(tmp_path)) == ids(source) != []


def test_whole_hits_are_read_only_for_appended_and_rejected_ones(spark, tmp_path):
    found = [{"itemId": "A", "title": "stored"}, {"itemId": "b", "title": "new"}, "no hit", {"title": "no id"}, {"itemId": "B", "title": "again"}]
    landed = spark.createDataFrame([page(1, 0, found)], schemas.SEARCH_PAGES)
    watched = spark.createDataFrame([(1, "q1", "T1", None)], schemas.WATCHLIST)
    sales = SalesTable(spark, str(tmp_path / "sales"))
    sales.append(spark.createDataFrame([("a", 7)], "itemId string, serialNumber long").select(
        *[F.col(f.name) if f.name in ("itemId", "serialNumber") else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.SALES]))
    run = ingest.ingest(spark, watched, landed, sales, str(tmp_path / "run"), DAY)
    assert [(r.itemId, r.title, r.pos, r.serialNumber) for r in ingest.appended_rows(spark, run).collect()] == [("b", "new", 1, 8)]
    assert [(r.pos, r.reason, json.loads(r.hit)) for r in spark.read.parquet(run.quarantine).collect()] == [(3, "absent", {"title": "no id"})]
    assert "hit" not in spark.read.parquet(run.candidates).columns


def test_an_earlier_landing_without_a_body_gives_way_to_a_usable_one(spark):
    broken = (*page(1, 0, [])[:6], "[1]", None, DAY - dt.timedelta(days=1))
    landed = spark.createDataFrame([broken, page(1, 0, hits(2)), (*page(2, 0, [])[:6], "{", None, DAY)], schemas.SEARCH_PAGES)
    assert [(r.query_idx, r.n_hits) for r in pages.page_index(landed).collect()] == [(1, 2)]
    assert [(r.query_idx, r.total_hits) for r in pages.first_totals(landed).collect()] == [(1, 500)]
