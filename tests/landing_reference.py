"""A plain-Python statement of the per-hit cleaning rules, used as a brute-force check."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0           " \
     "     　"
ABSENT = object()


def best_pages(path):
    """Per (query_idx, page): the parsed earliest usable landing (ties: smaller body)."""
    best = {}
    for row in pq.read_table(path).to_pylist():
        if row["status"] != 200 or row["body"] is None:
            continue
        try:
            doc = json.loads(row["body"], parse_float=Decimal)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        k = (row["query_idx"], row["page"])
        if k not in best or (row["fetched_at"], row["body"]) < (best[k][0], best[k][1]):
            best[k] = (row["fetched_at"], row["body"], doc)
    return {k: v[2] for k, v in best.items()}


def hits(path):
    for (q, p), doc in best_pages(path).items():
        arr = doc.get("hits")
        if not isinstance(arr, list):
            continue
        for pos, h in enumerate(arr):
            if isinstance(h, dict):
                yield q, p, pos, h


def to_int(v):
    if v is ABSENT or v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v if -2**31 <= v < 2**31 else None
    if isinstance(v, Decimal):
        if not v.is_finite():
            return None
        i = int(v)
        return i if -2**31 <= i < 2**31 else None
    if isinstance(v, str):
        s = v.strip(WS)
        if re.fullmatch(r"[+-]?[0-9]+", s):
            i = int(s)
            return i if -2**31 <= i < 2**31 else None
    return None


def to_decimal(v, precision, scale):
    if v is ABSENT or v is None:
        return None
    if isinstance(v, bool):
        d = Decimal(int(v))
    elif isinstance(v, (int, Decimal)):
        d = Decimal(v)
    elif isinstance(v, str):
        s = v.strip(WS)
        if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
            return None
        d = Decimal(s)
    else:
        return None
    try:
        q = d.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return q if abs(q) < Decimal(10) ** (precision - scale) else None


def truthy(v, default):
    if v is ABSENT:
        return default
    if v is None:
        return False
    if isinstance(v, (bool, int, Decimal)):
        return v != 0
    return len(v) > 0


def day(v):
    if not isinstance(v, str):
        return None
    text = v.split("T", 1)[0]
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def timestamp(v):
    if not isinstance(v, str):
        return None
    s = v
    try:
        if "T" in s:
            m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?"
                             r"(Z|[+-][0-9]{2}:[0-9]{2})?", s)
            if not m:
                return None
            frac = Decimal(m.group(7)[:7]) if m.group(7) else Decimal(0)
            base = dt.datetime(int(m.group(1)), int(m.group(2)), int(m.group(3)), int(m.group(4)),
                               int(m.group(5)), int(m.group(6) or 0))
            return base + dt.timedelta(seconds=1) if frac >= Decimal("0.5") else base
        m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})", s)
        if m:
            return dt.datetime(int(m.group(3)), int(m.group(1)), int(m.group(2)), int(m.group(4)), int(m.group(5)))
        m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?: ([0-9]{2}):([0-9]{2}):([0-9]{2}))?", s)
        if m:
            return dt.datetime(*[int(g) for g in m.groups() if g is not None])
        m = re.fullmatch(r"(Mon|Tue|Wed|Thu|Fri|Sat|Sun), ([0-9]{1,2}) ([A-Z][a-z]{2}) ([0-9]{4}) "
                         r"([0-9]{2}):([0-9]{2}):([0-9]{2})", s)
        if m and m.group(3) in MONTHS:
            return dt.datetime(int(m.group(4)), MONTHS.index(m.group(3)) + 1, int(m.group(2)),
                               int(m.group(5)), int(m.group(6)), int(m.group(7)))
    except ValueError:
        return None
    return None


def condition(v):
    if not isinstance(v, str) or v == "":
        return None
    c = v.strip(WS).lower()
    value = None
    if re.fullmatch(r"g[0-9]+_[0-9]+", c):
        a, b = c[1:].split("_")
        value = f"{int(a)}.{int(b)}"
    elif re.fullmatch(r"g[0-9]+", c):
        value = c[1:]
    elif c.startswith("g") and "_" not in c[1:] and re.fullmatch(
            r"g[" + WS + r"]*[+-]?([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", c):
        value = c[1:].strip(WS)
    elif re.fullmatch(r"[0-9]+", c.replace(".", "").replace("_", "")):
        if "_" in c:
            if re.fullmatch(r"[0-9]*_[0-9]*", c):
                value = c.replace("_", ".")
        elif re.fullmatch(r"[0-9]+\.?[0-9]*|\.[0-9]+", c):
            value = c
    if value is None:
        return None
    try:
        q = Decimal(value).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return q if abs(q) < 100 else None
