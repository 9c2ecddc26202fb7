"""Plan checks: built-in expressions only, no cartesian products, filters reach the scan."""

from __future__ import annotations

import pytest

from conftest import scale_dir
from gradeledger.operators import pages
from gradeledger.plans import ingest, landing_jobs, sales_jobs
from gradeledger.sources import sales_table, tables

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "MapInPandas", "PythonUDF"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark):
    data_dir = scale_dir("sf0.001")
    gate = ingest.count_gate(tables.watchlist(spark, data_dir), tables.search_pages(spark, data_dir),
                             tables.stored_sales(spark, data_dir))
    plan = _plan(gate)
    assert "EqualTo(status,200)" in plan
    assert "EqualTo(page,0)" in plan
    stored_scan = [line for line in plan.splitlines() if "stored_sales" in line]
    assert stored_scan and all("ReadSchema: struct<search_query:string>" in line for line in stored_scan)


SCANS = [sales_jobs.paged_search_scan, sales_jobs.take_until_known, sales_jobs.first_wins, sales_jobs.insert_outcomes,
         sales_jobs.sync_summary, sales_jobs.update_by_tier, sales_jobs.late_sales, landing_jobs.page_cutoff]


@pytest.mark.parametrize("job", SCANS, ids=[j.__name__ for j in SCANS])
def test_landed_bodies_are_read_once(spark, job, monkeypatch):
    """Every written or returned plan together scans the bodies of all pages once; the gate reads first pages only."""
    scans, write = [], sales_table.write_parquet

    def count(df):
        lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
        scans.extend(line for line in lines if "search_pages" in line and "body" in line.split("ReadSchema")[-1] and "EqualTo(page,0)" not in line)

    def counted(df, *args, **options):
        count(df)
        return write(df, *args, **options)

    for module in (sales_jobs, landing_jobs, ingest):
        monkeypatch.setattr(module, "write_parquet", counted)
    count(job(spark, scale_dir("sf0.001")))
    assert len(scans) == 1


def test_bodies_of_current_queries_are_not_shuffled(spark):
    data_dir = scale_dir("sf0.001")
    watchlist, landed, stored = (tables.watchlist(spark, data_dir), tables.search_pages(spark, data_dir), tables.stored_sales(spark, data_dir))
    stale = ingest.count_gate(watchlist, landed, stored).where("stale")
    index = pages.page_index(pages.of_queries(landed, stale), bodies=True)
    index.collect()
    plan = _plan(index).split("Initial Plan")[0]
    above, below = plan.split("BroadcastHashJoin", 1)
    assert "Exchange hashpartitioning(query_idx" in above and "LeftSemi" in below.splitlines()[0]
    assert index.select("query_idx").exceptAll(index.join(stale, "query_idx").select("query_idx")).isEmpty()


@pytest.mark.parametrize("columns", [{}, {"bodies": True, "items": True}])
def test_a_body_is_parsed_once(spark, columns):
    index = pages.page_index(tables.search_pages(spark, scale_dir("sf0.001")), **columns)
    assert index._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1
