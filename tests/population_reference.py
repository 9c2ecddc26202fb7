"""A plain-Python statement of the population rules, used as a brute-force check."""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

CODES = {"psa": "PSA", "beckett": "BGS", "sgc": "SGC"}


def load_docs(path):
    return pq.read_table(path).to_pylist()


def parse_object(body):
    if body is None:
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def earliest(docs):
    best = {}
    for d in docs:
        if d["status"] != 200 or parse_object(d["body"]) is None:
            continue
        k = d["gemrate_id"]
        if k not in best or (d["fetched_at"], d["body"]) < (best[k]["fetched_at"], best[k]["body"]):
            best[k] = d
    return best


def company(grader):
    if not isinstance(grader, str):
        return ""
    return CODES.get(grader.lower(), grader.upper())


def dec1(text):
    try:
        v = Decimal(text).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
    except ArithmeticError:
        return None
    return v if abs(v) < 100 else None


def classify(key, comp):
    if key in ("auth", "gA"):
        return "auth", None
    if key == "g10":
        return "gem_mint", Decimal("10.0") if comp == "PSA" else Decimal("9.5")
    if key == "g10b":
        return "gem_mint", Decimal("9.5")
    if key == "g10p":
        return "pristine", Decimal("10.0")
    if key == "perfect":
        return "perfect", Decimal("10.0")
    m = re.fullmatch(r"g([0-9]+)(?:_([0-9]+))?", key)
    if m:
        return "numeric", dec1(m.group(1) + ("." + m.group(2) if m.group(2) is not None else ""))
    return "unknown", None


def text_or_blank(d, k):
    if k not in d:
        return ""
    v = d[k]
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


def grade_rows(requested_id, doc):
    out = []
    data = doc.get("population_data")
    if not isinstance(data, list):
        return out
    for e, el in enumerate(data):
        if not isinstance(el, dict):
            continue
        comp = company(el.get("grader"))
        grades = el.get("grades")
        if not isinstance(grades, dict):
            continue
        for i, (key, count) in enumerate(grades.items()):
            if type(count) is int and 0 < count < 2**31:
                gtype, gvalue = classify(key, comp)
                out.append(dict(requested_id=requested_id, e=e, i=i, grade_key=key, grade_count=count,
                                gemrate_id=text_or_blank(doc, "gemrate_id"), grading_company=comp,
                                grade_type=gtype, grade_value=gvalue))
    return out


def keep_first(rows):
    seen = {}
    kept, repeats = [], []
    for r in sorted(rows, key=lambda r: (r["requested_id"], r["e"], r["i"])):
        if r["grade_value"] is None:
            kept.append(r)
            continue
        k = ((r["gemrate_id"] or "").lower() if r["gemrate_id"] is not None else None,
             r["grading_company"], r["grade_type"], r["grade_value"])
        if k in seen:
            repeats.append(dict(r, winner_key=seen[k]))
        else:
            seen[k] = r["grade_key"]
            kept.append(r)
    return kept, repeats
