"""Fetching jobs against a plain walk through the recorded replies, one page after the other."""

from __future__ import annotations

import json
import math
from urllib.parse import quote

import pyarrow.parquet as pq
import pytest
from conftest import scale_dir

from gradeledger.plans import acquisition


class Service:
    """The recorded replies and the stored sales as plain dictionaries."""

    def __init__(self, folder: str) -> None:
        self.rows = lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        self.script = {}
        for row in sorted(self.rows("service_script"), key=lambda r: r["script_id"]):
            self.script.setdefault(row["url"], row["replies"])
        stored = self.rows("stored_sales")
        self.known = {r["itemId"].lower() for r in stored}
        self.counts = {}
        for r in stored:
            key = (r["search_query"] or "").lower()
            self.counts[key] = self.counts.get(key, 0) + 1
        self.queries = [(r["sheet_row"], r["Queries"], "_".join((r["Queries"] or "").split())) for r in self.rows("watchlist")]
        self.queries = sorted(q for q in self.queries if q[2])

    def get(self, query: str, page: int):
        """Tries and the page as a dictionary, None if it failed."""
        number = f"&page={page}" if page else ""
        url = f"{acquisition.SEARCH_URL}&query={quote(query, safe='/')}{number}&limit=50&filters=&sort=date&direction=desc"
        for tries, reply in enumerate(self.script.get(url, [])[:3], 1):
            if reply["status"] == 200:
                return tries, parsed(reply["body"])
        return 3, None


def parsed(body):
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return None
    return doc if isinstance(doc, dict) else None


def hits_of(doc):
    hits = doc.get("hits")
    return [(k, h) for k, h in enumerate(hits if isinstance(hits, list) else []) if isinstance(h, dict)]


def item(hit):
    value = hit.get("itemId")
    return str(value) if value else None


def walk(service: Service):
    for idx, query, key in service.queries:
        page, outcome = 0, "next"
        while outcome == "next":
            tries, doc = service.get(query, page)
            hits = hits_of(doc) if doc is not None else []
            total = (doc or {}).get("totalHits") or 0
            if doc is None:
                outcome = "failed"
            elif page == 0 and total <= service.counts.get(key.lower(), 0):
                outcome = "up_to_date"
            elif not hits:
                outcome = "empty"
            elif any(item(h) and item(h).lower() in service.known for _, h in hits):
                outcome = "known"
            elif len(hits) < 50:
                outcome = "short"
            elif page >= math.ceil(total / 50):
                outcome = "bound"
            yield (idx, page, tries, len(hits), outcome), hits
            page += 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_acquisition_requests_what_a_walk_needs(spark, scale):
    found = acquisition.page_acquisition(spark, scale_dir(scale))
    assert found.columns == ["query_idx", "page", "attempts", "hits", "outcome"]
    expected = [row for row, _ in walk(Service(scale_dir(scale)))]
    assert sorted(map(tuple, found.collect())) == sorted(expected) and expected


def with_lost_pages(folder) -> str:
    """The small tables without the landings of every third search, which a repair has to fetch again."""
    for name in ["watchlist", "stored_sales", "service_script", "search_pages"]:
        table = pq.read_table(f"{scale_dir('sf0.01')}/{name}.parquet")
        if name == "search_pages":
            table = table.filter([i % 3 > 0 for i in table["query_idx"].to_pylist()])
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def test_repair_loads_every_unseen_sale(spark, tmp_path):
    folder = with_lost_pages(tmp_path)
    service, best = Service(folder), {}
    for r in service.rows("search_pages"):
        if r["status"] == 200 and parsed(r["body"]) is not None:
            at = r["query_idx"], r["page"]
            best[at] = min(best.get(at, (r["fetched_at"], r["body"])), (r["fetched_at"], r["body"]))
    seen, expected = set(service.known), []
    for idx, query, _ in service.queries:
        page = 0
        while True:
            again = (idx, page) not in best
            doc = service.get(query, page)[1] if again else parsed(best[idx, page][1])
            if doc is None:
                break
            for pos, hit in hits_of(doc):
                if item(hit) and item(hit).lower() not in seen:
                    seen.add(item(hit).lower())
                    expected.append((item(hit), idx, page, pos, again))
            if len(hits_of(doc)) < 50 or page >= math.ceil((doc.get("totalHits") or 0) / 50):
                break
            page += 1
    assert sorted(map(tuple, acquisition.store_repair(spark, folder).collect())) == sorted(expected)
    assert any(row[4] for row in expected)


def test_nightly_run_appends_the_head_of_each_search(spark):
    folder = scale_dir("sf0.01")
    service, sold, taken, stopped = Service(folder), {}, set(), set()
    for (idx, _, _, _, outcome), hits in walk(service):
        for _, hit in hits if outcome != "up_to_date" else []:
            key = (item(hit) or "").lower()
            if key in service.known:
                stopped.add(idx)
            if key and idx not in stopped and key not in taken:
                taken.add(key)
                sold[hit.get("universalGemRateId")] = sold.get(hit.get("universalGemRateId"), 0) + 1
    have = {r["gemrate_id"].lower() for r in service.rows("population")}
    ids = {i for i in {*sold, *(r["universalGemRateId"] for r in service.rows("stored_sales"))} if i and i.lower() not in have | {"null"}}
    found = {r["gemrate_id"]: r for r in acquisition.nightly_run(spark, folder).collect()}
    assert {i: r["new_sales"] for i, r in found.items()} == {i: sold.get(i, 0) for i in ids}
    for i, r in found.items():
        replies = service.script.get(acquisition.POPULATION_URL + i, [])[:3]
        body = next((x["body"] for x in replies if x["status"] == 200), None)
        assert r["fetched"] == (parsed(body) is not None) and (r["fetched"] or r["grades_added"] == 0)
    assert any(r["grades_added"] for r in found.values())
