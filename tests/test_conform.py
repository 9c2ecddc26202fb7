"""The sales-row projection of raw hits, on made-up odd hits."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from gradeledger import schemas
from gradeledger.operators import hits as H

# Made-up hits for the test: one tidy, one with every value odd, one nearly empty.
HITS = [
    '{"itemId": "A1", "cardId": "C7", "title": "1986 card", "condition": "g8_5",'
    ' "date": "2024-03-01T23:30:00-05:00", "price": "12.50", "listPrice": 15, "bids": 3,'
    ' "gradingCompany": "psa", "isEbayListing": true, "universalGemRateId": "U7", "hitIndex": 0, "hitScore": 1.25}',
    '{"itemId": "B2", "cardId": null, "title": null, "condition": "  G9 ", "date": "05/04/2024 10:05",'
    ' "price": "$5", "listPrice": "1e3", "bids": "3.7", "isEbayListing": "false", "scrapeSuccess": 0,'
    ' "hitIndex": 2.9, "hitScore": "x", "notes": 42}',
    '{"itemId": "C3", "cardId": ""}',
]


def test_conform_fills_defaults_and_cleans(spark):
    df = spark.createDataFrame([(i, h) for i, h in enumerate(HITS)], "i int, h string").select(
        "i", F.parse_json("h").alias("hit"), F.lit(None).cast("string").alias("item_id"),
        F.lit("1986_card").alias("query_key"), F.lit("https://x.test/s?q=1").alias("search_url"),
        F.lit("T1").alias("tier"))
    rows = {r["i"]: r for r in H.conform(df).collect()}
    loaded = [f.name for f in schemas.SALES.fields if f.name not in ("serialNumber", "created_at", "updated_at")]
    assert [c for c in H.conform(df).columns if c not in ("i", "item_id", "query_key")] == loaded

    a, b, c = rows[0], rows[1], rows[2]
    assert (a["itemId"], a["cardId"], a["title"], a["cardDescription"]) == ("A1", "C7", "1986 card", "")
    assert (a["condition_value"], a["condition_numeric"]) == ("g8_5", Decimal("8.5"))
    assert (a["date"], a["date_normal"]) == (dt.datetime(2024, 3, 1, 23, 30), dt.date(2024, 3, 1))
    assert (a["price"], a["listPrice"], a["bids"], a["hitScore"]) == (Decimal("12.50"), Decimal("15.00"), 3,
                                                                       Decimal("1.250"))
    assert (a["isEbayListing"], a["scrapeSuccess"], a["verified"]) == (True, True, True)
    assert (a["search_query"], a["search_url"], a["tier"]) == ("1986_card", "https://x.test/s?q=1", "T1")

    assert (b["cardId"], b["title"], b["notes"]) == (None, None, "42")
    assert (b["condition_value"], b["condition_numeric"]) == ("  G9 ", Decimal("9.0"))
    assert (b["date"], b["date_normal"]) == (dt.datetime(2024, 5, 4, 10, 5), None)
    assert (b["price"], b["listPrice"], b["bids"], b["hitIndex"], b["hitScore"]) == (
        None, Decimal("1000.00"), None, 2, None)
    assert (b["isEbayListing"], b["scrapeSuccess"], b["verified"]) == (True, False, False)

    assert (c["itemId"], c["title"], c["condition_value"], c["condition_numeric"]) == ("C3", "", "", None)
    assert (c["date"], c["price"], c["bids"]) == (None, None, None)
    assert (c["isEbayListing"], c["scrapeSuccess"], c["verified"]) == (False, True, False)
