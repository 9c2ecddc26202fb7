"""Population jobs against a plain-Python statement of the same rules."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

import population_reference as ref
from conftest import rows_of, scale_dir, spark_rows
from gradeledger.plans import population_jobs as PJ

SCALES = ["sf0.01", "odd"]


def _valid(card):
    return card is not None and card != "" and card.lower() != "null"


@pytest.mark.parametrize("scale", SCALES)
def test_flatten_and_collisions(spark, scale):
    data_dir = scale_dir(scale)
    docs = ref.earliest(ref.load_docs(os.path.join(data_dir, "population_docs.parquet")))
    rows = [r for rid, d in docs.items() for r in ref.grade_rows(rid, ref.parse_object(d["body"]))]
    got = spark_rows(PJ.population_flatten(spark, data_dir).select(
        "requested_id", "e", "grade_key", "grade_count", "gemrate_id", "grading_company"))
    want = rows_of((r["requested_id"], r["e"], r["grade_key"], r["grade_count"], r["gemrate_id"],
                    r["grading_company"]) for r in rows)
    assert got == want
    _, repeats = ref.keep_first(rows)
    got = spark_rows(PJ.grade_collisions(spark, data_dir))
    want = rows_of((r["requested_id"], r["grading_company"], r["grade_key"], r["grade_count"],
                    r["winner_key"]) for r in repeats)
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_refresh_and_summary(spark, scale):
    data_dir = scale_dir(scale)
    sales = pq.read_table(os.path.join(data_dir, "stored_sales.parquet"),
                          columns=["universalGemRateId", "search_query"]).to_pylist()
    pairs = {(s["universalGemRateId"], s["search_query"]) for s in sales if _valid(s["universalGemRateId"])}
    targets = {}
    for card, query in pairs:
        targets[card] = min(query, targets.get(card, query))
    docs = ref.earliest(ref.load_docs(os.path.join(data_dir, "population_docs.parquet")))
    rows, ok = [], 0
    for card in sorted(targets):
        if card in docs:
            got_rows = ref.grade_rows(card, ref.parse_object(docs[card]["body"]))
            ok += bool(got_rows)
            rows += [dict(r, search_query=targets[card]) for r in got_rows]
    kept, _ = ref.keep_first(rows)
    want = rows_of((r["gemrate_id"], r["grading_company"], r["grade_type"], r["grade_value"],
                    r["grade_count"], r["search_query"]) for r in kept)
    assert spark_rows(PJ.population_refresh(spark, data_dir)) == want
    summary = PJ.population_summary(spark, data_dir).first()
    assert tuple(summary) == (len(pairs), len(pairs) - len(targets), len(targets), ok, len(targets) - ok)


@pytest.mark.parametrize("scale", SCALES)
def test_consistency_and_mismatch(spark, scale):
    data_dir = scale_dir(scale)
    docs = ref.earliest(ref.load_docs(os.path.join(data_dir, "population_docs.parquet")))
    want_c, want_m = [], []
    for rid, d in docs.items():
        doc = ref.parse_object(d["body"])
        payload = doc.get("gemrate_id")
        if not isinstance(payload, str) or payload != rid:
            text = payload if isinstance(payload, str) else None
            want_m.append((rid, text, text is not None and text.lower() == rid.lower()))
        data = doc.get("population_data")
        for e, el in enumerate(data if isinstance(data, list) else []):
            if not isinstance(el, dict):
                continue
            grades = el.get("grades") if isinstance(el.get("grades"), dict) else {}
            counted = sum(v for v in grades.values() if type(v) is int and 0 < v < 2**31)
            reported = el["card_total_grades"] if "card_total_grades" in el else 0
            match = None if reported is None else counted == reported
            want_c.append((rid, e, ref.company(el.get("grader")), counted, reported, match))
    assert spark_rows(PJ.population_consistency(spark, data_dir)) == rows_of(want_c)
    assert spark_rows(PJ.population_id_mismatch(spark, data_dir)) == rows_of(want_m)


def _docs_and_rows(data_dir):
    docs = ref.earliest(ref.load_docs(os.path.join(data_dir, "population_docs.parquet")))
    rows = [r for rid, d in docs.items() for r in ref.grade_rows(rid, ref.parse_object(d["body"]))]
    return docs, rows


@pytest.mark.parametrize("scale", SCALES)
def test_replace_and_diff(spark, scale):
    data_dir = scale_dir(scale)
    _, rows = _docs_and_rows(data_dir)
    kept, _ = ref.keep_first(rows)
    want = rows_of((r["gemrate_id"], r["grading_company"], r["grade_type"], r["grade_value"], r["grade_count"])
                   for r in kept)
    assert spark_rows(PJ.population_replace(spark, data_dir)) == want

    def key(g, c, t, v):
        return (g.lower() if g is not None else None, c, t, v)

    new, old = {}, {}
    for r in rows:
        k = key(r["gemrate_id"], r["grading_company"], r["grade_type"], r["grade_value"])
        new[k] = new.get(k, 0) + r["grade_count"]
    pop = pq.read_table(os.path.join(data_dir, "population.parquet")).to_pylist()
    for p in pop:
        k = key(p["gemrate_id"], p["grading_company"], p["grade_type"], p["grade_value"])
        old[k] = old.get(k, 0) + p["grade_count"]
    both = {k[0] for k in new} & {k[0] for k in old}
    want = []
    for k in set(new) | set(old):
        if k[0] not in both:
            continue
        o, n = old.get(k), new.get(k)
        change = "added" if o is None else "removed" if n is None else "changed" if o != n else "same"
        want.append((*k, o, n, change))
    assert spark_rows(PJ.population_diff(spark, data_dir)) == rows_of(want)


@pytest.mark.parametrize("scale", SCALES)
def test_resume_adds_only_missing_cards(spark, scale):
    data_dir = scale_dir(scale)
    sales = pq.read_table(os.path.join(data_dir, "stored_sales.parquet"),
                          columns=["universalGemRateId", "search_query"]).to_pylist()
    targets = {}
    for s in sales:
        card = s["universalGemRateId"]
        if _valid(card):
            targets[card] = min(s["search_query"], targets.get(card, s["search_query"]))
    pop = pq.read_table(os.path.join(data_dir, "population.parquet")).to_pylist()
    done = {p["gemrate_id"].lower() for p in pop}
    old_keys = {(p["gemrate_id"].lower(), p["grading_company"], p["grade_type"], p["grade_value"])
                for p in pop if p["grade_value"] is not None}
    docs = ref.earliest(ref.load_docs(os.path.join(data_dir, "population_docs.parquet")))
    rows = []
    for card in sorted(targets):
        if card.lower() in done or card not in docs:
            continue
        rows += [dict(r, search_query=targets[card]) for r in ref.grade_rows(card, ref.parse_object(docs[card]["body"]))]
    kept, _ = ref.keep_first(rows)
    kept = [r for r in kept if r["grade_value"] is None or
            ((r["gemrate_id"] or "").lower(), r["grading_company"], r["grade_type"], r["grade_value"]) not in old_keys]
    want = rows_of((r["gemrate_id"], r["grading_company"], r["grade_type"], r["grade_value"], r["grade_count"],
                    r["search_query"]) for r in kept)
    assert spark_rows(PJ.population_resume(spark, data_dir)) == want


@pytest.mark.parametrize("scale", SCALES)
def test_grade_classes_and_grader_names(spark, scale):
    data_dir = scale_dir(scale)
    classes, names = set(), set()
    for d in ref.load_docs(os.path.join(data_dir, "population_docs.parquet")):
        if d["status"] != 200:
            continue
        doc = ref.parse_object(d["body"])
        if doc is None or not isinstance(doc.get("population_data"), list):
            continue
        for el in doc["population_data"]:
            if not isinstance(el, dict):
                continue
            raw = el.get("grader") if isinstance(el.get("grader"), str) else None
            comp = ref.company(raw)
            names.add((raw, comp))
            for k in (el.get("grades") or {}) if isinstance(el.get("grades"), dict) else {}:
                classes.add((comp, k, *ref.classify(k, comp)))
    assert spark_rows(PJ.grade_classes(spark, data_dir)) == rows_of(classes)
    assert spark_rows(PJ.grader_names(spark, data_dir)) == rows_of(names)
