"""Per-hit projections: enrichment, the verified flag, conforming to the sales
schema, key quarantine and a field profile of raw hits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeledger import schemas
from gradeledger.functions import cleaning, json


def field(name: str) -> Column:
    return json.get(F.col("hit"), f"$.{name}")


def verified(hit: Column) -> Column:
    """True when the hit carries a card id: present, not JSON null, not ''."""
    card = json.get(hit, "$.cardId")
    k = json.kind(card)
    return ~k.isin("absent", "null") & ~((k == "text") & (F.try_variant_get(card, "$", "string") == ""))


def date_normal_text(hit: Column) -> Column:
    """The date text before the first upper-case 'T' when date is a JSON string."""
    return cleaning.day_text(json.get(hit, "$.date"))


def enrich(hits: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Stamp hits with their page URL, raw query, tier and the day part of the date.

    ``hits`` needs query_idx, url and query (the landing's values).  The
    tier comes from the watchlist ('' when missing).
    """
    tiers = watchlist.select(F.col("sheet_row").alias("query_idx"), F.col("Tier").alias("_tier"))
    joined = hits.join(tiers, "query_idx", "left")
    return joined.select(
        *[c for c in hits.columns if c not in ("url", "query")],
        F.col("url").alias("search_url"),
        F.col("query").alias("search_query"),
        F.coalesce(F.col("_tier"), F.lit("")).alias("tier"),
        date_normal_text(F.col("hit")).alias("date_normal"),
    )


CONFORM_FIELDS = [*schemas.SALES_TEXT_FROM_HIT, "condition", "bids", "date", "hitIndex", "hitScore",
                  "isEbayListing", "listPrice", "price", "scrapeSuccess"]


def conform(hits: DataFrame) -> DataFrame:
    """Project raw hits onto the 36 loaded columns of the sales table.

    ``hits`` needs hit, item_id (the key text), query_key, search_url and
    tier.  Absent text gives '', JSON null stays NULL, numbers and dates
    are cleaned, flags read by truthiness (isEbayListing defaults to false,
    scrapeSuccess to true).  Other columns of ``hits`` are kept in front.
    Each hit key is read from the variant once (``json.with_fields``).
    """
    staged = json.with_fields(hits, "hit", CONFORM_FIELDS)

    def v(name: str) -> Column:
        return F.col(f"_f_{name}")

    def k(name: str) -> Column:
        return F.col(f"_f_{name}_kind")

    text = {c: json.text_or_blank(v(c), k(c)) for c in schemas.SALES_TEXT_FROM_HIT}
    text["itemId"] = F.coalesce(F.col("item_id"), text["itemId"])
    card_text = F.try_variant_get(v("cardId"), "$", "string")
    values = {
        "bids": cleaning.to_int(v("bids"), k("bids")),
        "condition_value": json.text_or_blank(v("condition"), k("condition")),
        "condition_numeric": cleaning.condition_grade(json.as_text(v("condition"), k("condition"))),
        "date": cleaning.to_timestamp(v("date"), k("date")),
        "date_normal": cleaning.to_date(cleaning.day_text(v("date"), k("date"))),
        "hitIndex": cleaning.to_int(v("hitIndex"), k("hitIndex")),
        "hitScore": cleaning.to_decimal(v("hitScore"), 10, 3, k("hitScore")),
        "isEbayListing": cleaning.flag(v("isEbayListing"), False, k("isEbayListing")),
        "listPrice": cleaning.to_decimal(v("listPrice"), 10, 2, k("listPrice")),
        "price": cleaning.to_decimal(v("price"), 10, 2, k("price")),
        "scrapeSuccess": cleaning.flag(v("scrapeSuccess"), True, k("scrapeSuccess")),
        "search_query": F.col("query_key"),
        "search_url": F.col("search_url"),
        "verified": ~k("cardId").isin("absent", "null") & ~((k("cardId") == "text") & (card_text == "")),
        "tier": F.col("tier"),
        **text,
    }
    loaded = [f for f in schemas.SALES.fields if f.name in values]
    extra = [c for c in hits.columns if c not in values and c != "hit"]
    return staged.select(*extra, *[values[f.name].cast(f.dataType).alias(f.name) for f in loaded])


def with_reject_reason(hits: DataFrame) -> DataFrame:
    """Adds ``reason``: why a hit has no usable item id ('absent', 'null', 'empty'), NULL if it has one."""
    return hits.withColumn("reason", json.keyless_reason(field("itemId")))


def key_quarantine(hits: DataFrame) -> DataFrame:
    """Hits without a usable item id, with the reason."""
    return with_reject_reason(hits).where(F.col("reason").isNotNull())


def field_profile(hits: DataFrame) -> DataFrame:
    """Per key name seen in any hit: how often it is absent, null, text, number, boolean or other.

    The counts of a field add up to the number of hits.  Computed as one
    explode of (key, kind) pairs and one aggregate; absent = hits - present,
    with the hit count as a scalar subquery.
    """
    total = hits.select(F.count("*")).scalar()
    fields = F.try_variant_get(F.col("hit"), "$", "map<string,variant>")
    pairs = hits.select(F.explode(fields).alias("key", "value")).select(
        F.col("key").alias("field"), json.kind(F.col("value")).alias("kind")
    )
    counts = pairs.groupBy("field").agg(
        F.count_if(F.col("kind") == "null").alias("json_null"),
        F.count_if(F.col("kind") == "text").alias("text"),
        F.count_if(F.col("kind") == "number").alias("number"),
        F.count_if(F.col("kind") == "boolean").alias("boolean"),
        F.count_if(F.col("kind").isin("array", "object")).alias("other"),
        F.count("*").alias("present"),
    )
    return counts.select(
        "field",
        (total - F.col("present")).alias("absent"),
        "json_null", "text", "number", "boolean", "other",
    )
