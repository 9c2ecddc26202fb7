"""Sales jobs against their reference SQL on the small and odd tables."""

from __future__ import annotations

import pytest

from gradeledger.plans import reference_sql as R
from gradeledger.plans import sales_jobs as S

from conftest import duck_rows, scale_dir, spark_rows

CASES = [
    ("backfill", S.backfill, R.BACKFILL_APPENDS),
    ("daily_update", S.daily_update, R.DAILY_APPENDS),
    ("insert_outcomes", S.insert_outcomes, R.BACKFILL_OUTCOMES_PER_QUERY),
    ("stale_queries", S.stale_queries, R.STALE_QUERIES),
    ("query_counts", S.query_counts, R.QUERY_COUNTS),
    ("first_wins", S.first_wins, R.FIRST_WINS),
    ("late_sales", S.late_sales, R.LATE_SALES),
    ("paged_search_scan", S.paged_search_scan, R.PAGED_SEARCH_SCAN),
    ("audit_columns", S.audit_columns, R.AUDIT_COLUMNS),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, job, sql):
    data_dir = scale_dir(scale)
    got = spark_rows(job(spark, data_dir))
    want = duck_rows(sql, data_dir)
    assert len(got) == len(want)
    assert got == want


from gradeledger.plans import rounds as RD


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rounds_and_resume_equal_single_runs(spark, scale):
    data_dir = scale_dir(scale)
    assert spark_rows(RD.daily_update_rounds(spark, data_dir)) == duck_rows(R.DAILY_APPENDS_WITH_ROUND, data_dir)
    assert spark_rows(S.backfill_resume(spark, data_dir)) == duck_rows(R.BACKFILL_APPENDS, data_dir)
