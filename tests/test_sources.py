"""The fetch stage with a scripted transport, and the watchlist loader on a headed CSV."""

from __future__ import annotations

import time

from gradeledger.sources import fetch
from gradeledger.sources.watchlist import load_watchlist, read_sheet


def scripted():
    """Made-up responses for the test: per URL a list of (status, body, error) by attempt."""
    script = {
        "u-ok": [(200, '{"totalHits": 1, "hits": []}', None)],
        "u-retry": [(503, None, "busy"), (None, None, "timed out"), (200, "{}", None)],
        "u-dead": [(404, None, "not found")] * 5,
    }

    def call(url):
        steps = script[url]
        call.seen[url] = call.seen.get(url, 0) + 1
        return steps[min(call.seen[url], len(steps)) - 1]

    call.seen = {}
    return call


def test_fetch_retries_and_keeps_failures_as_rows(spark):
    requests = spark.createDataFrame([(1, "u-ok"), (2, "u-retry"), (3, "u-dead")], "id long, url string")
    rows = {r["id"]: r for r in fetch.fetch(requests, scripted(), partitions=1, backoff=()).collect()}
    assert (rows[1]["status"], rows[1]["attempts"]) == (200, 1)
    assert (rows[2]["status"], rows[2]["attempts"], rows[2]["body"]) == (200, 3, "{}")
    assert (rows[3]["status"], rows[3]["attempts"], rows[3]["body"], rows[3]["error"]) == (404, 3, None, "not found")
    assert all(r["fetched_at"] is not None for r in rows.values())


def test_request_rate_holds_for_all_clients_together(spark):
    """The scripted reply is the time at which it was asked for."""
    requests = spark.range(16).selectExpr("concat('u', id) as url")
    for partitions in (1, 4):
        rows = fetch.fetch(requests, lambda url: (200, str(time.time()), None), partitions=partitions, min_interval=0.1).collect()
        asked = sorted(float(r["body"]) for r in rows)
        assert len(asked) == 16 and asked[-1] - asked[0] >= 0.1 * (16 - partitions) - 0.05


def test_watchlist_csv_with_blank_header_and_cells(spark, tmp_path):
    path = tmp_path / "sheet.csv"
    # A made-up sheet: a blank header, blank cells and an unknown column.
    path.write_text("Queries,Tier,,Notes\n1986 Star card,T1,x,n\n,T2,,\n  a  b ,,y,\n", encoding="utf-8")
    sheet = read_sheet(spark, str(path), "csv")
    assert sheet.columns == ["Queries", "Tier", "Column_3", "Notes"]
    kept = read_sheet(spark, str(path), "csv", ["Tier", "Missing", "Queries"])
    assert kept.columns == ["Tier", "Queries"]
    loaded = load_watchlist(spark, str(path), "csv").orderBy("query_idx").collect()
    assert [tuple(r) for r in loaded] == [(0, "", "T2"), (1, "  a  b ", ""), (2, "1986 Star card", "T1")]
