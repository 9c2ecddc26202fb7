"""Golden cases for the column rules, on small values built here (including odd ones)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gradeledger.functions import cleaning, grades, json
from gradeledger.functions.text import form_decode, grading_company, percent_decode, percent_encode, query_key

ABSENT = object()


def _values(spark, raws, fn):
    """Apply ``fn`` to the ``v`` key of one JSON object per raw JSON value (ABSENT: no key)."""
    docs = ["{}" if r is ABSENT else '{"v": %s}' % r for r in raws]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "i int, d string")
    out = df.select("i", fn(json.get(F.parse_json("d"), "$.v")).alias("o")).orderBy("i")
    return [r["o"] for r in out.collect()]


def test_integers(spark):
    raws = ['"12"', '" 12 "', "3.7", "true", '"3.7"', '""', "null", ABSENT, '"+5"', '"1_000"', "99999999999"]
    assert _values(spark, raws, cleaning.to_int) == [12, 12, 3, 1, None, None, None, None, 5, None, None]


def test_decimals(spark):
    raws = ['"12.5"', '"1e3"', '"1,200"', '"$5"', '""', "12.345", "false", '"12345678901"', ABSENT]
    got = _values(spark, raws, lambda c: cleaning.to_decimal(c, 10, 2))
    assert got == [Decimal("12.50"), Decimal("1000.00"), None, None, None, Decimal("12.35"), Decimal("0.00"),
                   None, None]


def test_timestamps(spark):
    raws = ['"2024-03-01T23:30:00-05:00"', '"2024-03-01T10:00:00.5Z"', '"2024-03-01T10:00:00.499Z"',
            '"05/04/2024 10:05"', '"2024-03-01 10:00:00"', '"2024-03-01"', '"Mon, 04 Mar 2024 10:00:00"',
            '"Tue, 05 Mar 2024 10:00:00"', "1709287200", '"03/01/2024"', '"garbage"']
    assert _values(spark, raws, cleaning.to_timestamp) == [
        dt.datetime(2024, 3, 1, 23, 30), dt.datetime(2024, 3, 1, 10, 0, 1), dt.datetime(2024, 3, 1, 10, 0),
        dt.datetime(2024, 5, 4, 10, 5), dt.datetime(2024, 3, 1, 10, 0), dt.datetime(2024, 3, 1),
        dt.datetime(2024, 3, 4, 10, 0), None, None, dt.datetime(2024, 3, 1), None]


def test_timestamps_in_given_formats(spark):
    raws = ['"2024.03.01"', '"Sat 02 Mar 2024"', '"03/01/2024"', '"2024-03-01T10:00:00Z"']
    assert _values(spark, raws, lambda c: cleaning.to_timestamp(c, formats=["yyyy.MM.dd", "EEE dd MMM yyyy"])) == [
        dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2), None, dt.datetime(2024, 3, 1, 10, 0)]
    with pytest.raises(ValueError, match="QQ"):
        cleaning.to_timestamp(F.lit(None), formats=["QQ yyyy"])


def test_dates(spark):
    raws = ['"2024-03-01T23:30:00Z"', '"2024-3-1"', '"2024-03-01 10:00:00"', '"2024-02-30"',
            '"05/04/2024 10:05"', "20240301", "null"]
    got = _values(spark, raws, lambda c: cleaning.to_date(cleaning.day_text(c)))
    assert got == [dt.date(2024, 3, 1), dt.date(2024, 3, 1), None, None, None, None, None]


def test_flags(spark):
    raws = ['"false"', '"0"', "1", '""', "0", "[]", "{}", "null", "[0]", ABSENT]
    assert _values(spark, raws, lambda c: cleaning.flag(c, False)) == [
        True, True, True, False, False, False, False, False, True, False]
    assert _values(spark, [ABSENT], lambda c: cleaning.flag(c, True)) == [True]


def test_item_keys(spark):
    raws = ['"A1"', '""', "null", "false", "0", ABSENT, "12", '" "', "true"]
    assert _values(spark, raws, json.item_key_text) == ["A1", None, None, None, None, None, "12", " ", "true"]
    assert _values(spark, raws, json.keyless_reason) == [
        None, "empty", "null", "empty", "empty", "absent", None, None, None]


CONDITIONS = [
    ("g7", "7.0"), ("g8_5", "8.5"), ("g10", "10.0"), ("g10b", None), ("g10p", None), ("perfect", None),
    ("auth", None), ("gA", None), ("g8.5", "8.5"), ("8_5", "8.5"), ("8.5", "8.5"), ("G8", "8.0"),
    ("8", "8.0"), ("8_", "8.0"), ("g8_05", "8.5"), ("8_05", "8.1"), ("g-1.5", "-1.5"), ("g", None),
    ("g8_5_1", None), ("1.2.3", None), ("raw", None), ("", None), ("  G9_5 ", "9.5"), ("100", None),
]


def test_condition_grades(spark):
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(CONDITIONS)], "i int, c string")
    got = [r["g"] for r in df.select("i", cleaning.condition_grade(F.col("c")).alias("g")).orderBy("i").collect()]
    assert got == [None if v is None else Decimal(v) for _, v in CONDITIONS]
    assert _values(spark, ["9"], lambda c: cleaning.condition_grade(json.as_text(c))) == [None]


GRADE_KEYS = [
    ("g7", "PSA", "numeric", "7.0"), ("g8_5", "PSA", "numeric", "8.5"), ("g10", "PSA", "gem_mint", "10.0"),
    ("g10", "BGS", "gem_mint", "9.5"), ("g10b", "BGS", "gem_mint", "9.5"), ("g10p", "BGS", "pristine", "10.0"),
    ("perfect", "SGC", "perfect", "10.0"), ("auth", "PSA", "auth", None), ("gA", "SGC", "auth", None),
    ("g8.5", "PSA", "unknown", None), ("8_5", "PSA", "unknown", None), ("G8", "PSA", "unknown", None),
    ("g8_05", "PSA", "numeric", "8.1"), ("g-1.5", "PSA", "unknown", None), ("half", "PSA", "unknown", None),
    ("g10_0", "PSA", "numeric", "10.0"),
]


def test_grade_classes(spark):
    df = spark.createDataFrame([(i, k, c) for i, (k, c, _, _) in enumerate(GRADE_KEYS)], "i int, k string, c string")
    out = df.select("i", grades.grade_type(F.col("k")).alias("t"),
                    grades.grade_value(F.col("k"), F.col("c")).alias("v")).orderBy("i").collect()
    assert [(r["t"], r["v"]) for r in out] == [(t, None if v is None else Decimal(v)) for _, _, t, v in GRADE_KEYS]


def test_grader_names(spark):
    df = spark.createDataFrame([("Beckett",), ("cgc",), (None,), ("PSA",), ("sGc",), (" psa",)], "g string")
    got = [r[0] for r in df.select(grading_company(F.col("g"))).collect()]
    assert got == ["BGS", "CGC", "", "PSA", "SGC", " PSA"]


def test_query_keys(spark):
    raws = ["  1986 Star\tcard ", None, "a b", "a_b", "A b", " x　y\x1c", "   "]
    df = spark.createDataFrame([(i, q) for i, q in enumerate(raws)], "i int, q string")
    got = [r["k"] for r in df.select("i", query_key(F.col("q")).alias("k")).orderBy("i").collect()]
    assert got == ["1986_Star_card", "", "a_b", "a_b", "A_b", "x_y", ""]


@pytest.mark.parametrize("raw,once,twice", [
    ("a%20b", "a b", "a b"), ("a+b", "a b", "a b"), ("%2541", "%41", "A"), ("100%", "100%", "100%"),
    ("caf%C3%A9", "café", "café"),
])
def test_url_decoding(spark, raw, once, twice):
    row = spark.createDataFrame([(raw,)], "v string").select(
        form_decode(F.col("v")).alias("a"), percent_decode(form_decode(F.col("v"))).alias("b")).first()
    assert (row["a"], row["b"]) == (once, twice)


def test_percent_encoding(spark):
    row = spark.createDataFrame([("a b/c~d*e#f+é",)], "v string").select(percent_encode(F.col("v"))).first()
    assert row[0] == "a%20b/c~d%2Ae%23f%2B%C3%A9"
