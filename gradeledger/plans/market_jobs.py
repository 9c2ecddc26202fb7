"""Reports and repairs over the stored sales: market value, price index, card
ids and corrections that the append-only table has missed.

Each function takes ``(spark, data_dir)``; none changes a stored row.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeledger.functions import cleaning, json
from gradeledger.operators import pages as P
from gradeledger.operators.population import company_of_sale, valid_card_id
from gradeledger.session import configure
from gradeledger.sources import tables


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return tables.stored_sales(spark, data_dir)


def stored_sale_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sales whose price, bids or grade the latest landed hit states differently.

    A value that the hit lacks or that can't be read is no change.  Columns:
    itemId, new_price, new_bids, new_grade (NULL where unchanged), seen_at.
    """
    stored = _stored(spark, data_dir)
    pages = tables.search_pages(spark, data_dir)
    place = ["query_idx", "page", "fetched_at"]
    # Bodies only matter for the order of pages landed twice at one instant.
    twice = pages.where("status = 200").groupBy(*place).agg(F.count("*").alias("n")).where("n > 1")
    landings = P.usable_landings(pages).join(twice, place, "left").withColumn("tie", F.when(F.col("n") > 1, F.col("body")))
    hits = P.with_item_key(P.explode_hits(landings, [*place, "tie"])).where("key is not null")
    read = json.with_fields(hits, "hit", ["price", "bids", "condition"])
    value, kind = lambda name: F.col(f"_f_{name}"), lambda name: F.col(f"_f_{name}_kind")
    stated = read.select(
        "key", F.struct(
            cleaning.to_decimal(value("price"), 10, 2, kind("price")).alias("price"),
            cleaning.to_int(value("bids"), kind("bids")).alias("bids"),
            cleaning.condition_grade(json.as_text(value("condition"), kind("condition"))).alias("grade"),
            "fetched_at").alias("seen"),
        F.struct(-F.unix_micros("fetched_at"), -F.col("query_idx"), -F.col("page"), -F.col("pos"), "tie").alias("order"))
    latest = stated.groupBy("key").agg(F.min_by("seen", "order").alias("seen"))
    now = {"new_price": ("price", "price"), "new_bids": ("bids", "bids"), "new_grade": ("grade", "condition_numeric")}
    changes = stored.join(latest, F.lower("itemId") == F.col("key")).select("itemId", *[
        F.when(~F.col(f"seen.{new}").eqNullSafe(F.col(old)), F.col(f"seen.{new}")).alias(name)
        for name, (new, old) in now.items()], F.col("seen.fetched_at").alias("seen_at"))
    return changes.where(F.coalesce(*[F.col(name).cast("string") for name in now]).isNotNull())


def card_id_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card ids for stored sales without one, from other sales with the same ``cardId``.

    ``candidates`` counts the ids these have (ignoring case); only a single one
    is taken over, in its first spelling.
    """
    stored, has_id = _stored(spark, data_dir), F.coalesce(valid_card_id(F.col("universalGemRateId")), F.lit(False))
    spellings = stored.where(has_id & (F.col("cardId") != "")).groupBy(
        "cardId", F.lower("universalGemRateId").alias("id")).agg(F.min("universalGemRateId").alias("spelling"))
    known = spellings.groupBy("cardId").agg(F.count("*").alias("n"), F.min("spelling").alias("spelling")).withColumnRenamed(
        "cardId", "card")
    # Sales without a card can't match; a text of their own each keeps them out of one partition.
    card = F.when(F.col("cardId") != "", F.col("cardId")).otherwise(F.concat(F.lit("\0"), "itemId"))
    return stored.where(~has_id).select("itemId", card.alias("wanted")).join(known, F.col("wanted") == F.col("card"), "left").select(
        "itemId", F.coalesce("n", F.lit(0)).cast("bigint").alias("candidates"), F.when(F.col("n") == 1, F.col("spelling")).alias("gemrate_id"))


def card_market_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """All graded copies of each card at the latest sale price of the same grader and grade."""
    place = ["gemrate_id", "company", "grade"]
    sales = _stored(spark, data_dir).select(
        F.lower("universalGemRateId").alias("gemrate_id"), company_of_sale(F.col("gradingCompany")).alias("company"),
        F.col("condition_numeric").alias("grade"), "price", "date", "serialNumber")
    latest = sales.where("gemrate_id <> '' and company <> '' and date is not null and price is not null").groupBy(*place).agg(
        F.max_by("price", F.struct("date", "serialNumber")).alias("price"))
    copies = tables.population(spark, data_dir).groupBy(
        F.lower("gemrate_id").alias("gemrate_id"), F.col("grading_company").alias("company"),
        F.col("grade_value").alias("grade")).agg(F.sum("grade_count").alias("copies"))
    valued = copies.join(latest, place, "left")
    return valued.groupBy("gemrate_id").agg(
        F.sum("copies").alias("copies"),
        F.coalesce(F.sum(F.when(F.col("price").isNotNull(), F.col("copies"))), F.lit(0)).cast("bigint").alias("valued_copies"),
        F.sum(F.col("copies").cast("decimal(18,0)") * F.col("price")).cast("decimal(28,2)").alias("market_value"))


def _month_effects(months: list, links: list) -> dict:
    """Least-squares effect of each month linked to the first, which has 0.

    ``links`` holds (month, other month, weight, 0) off the diagonal and
    (month, month, weight, right-hand side) on it.
    """
    place = {month: k for k, month in enumerate(months)}
    matrix, right = np.zeros((len(months), len(months))), np.zeros(len(months))
    for a, b, weight, side in links:
        matrix[place[a], place[b]] += weight
        right[place[a]] += side
    reached, new = np.zeros(len(months), bool), np.arange(len(months)) == 0
    while new.any():
        reached |= new
        new = (matrix[reached] != 0).any(axis=0) & ~reached
    free = np.flatnonzero(reached)[1:]
    effects = np.append(0.0, np.linalg.solve(matrix[np.ix_(free, free)], right[free]))
    return {months[k]: float(e) for k, e in zip(np.flatnonzero(reached), effects)}


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price index (first month 100) that shifts in what sells don't move.

    Log prices are explained by one effect per item (card, grader and grade) and
    one per month.  Item effects are eliminated within Spark; what is left is
    one equation per calendar month, solved on the driver.  A month that no
    chain of items links to the first has no index.
    """
    used = _stored(spark, data_dir).where(
        valid_card_id(F.col("universalGemRateId")) & F.col("condition_numeric").isNotNull()
        & F.col("date_normal").isNotNull() & (F.col("price") > 0))
    item = F.struct("universalGemRateId", F.coalesce(company_of_sale(F.col("gradingCompany")), F.lit("")), "condition_numeric")
    cells = used.groupBy(item.alias("item"), F.trunc("date_normal", "month").alias("month")).agg(
        F.count("*").alias("n"), F.sum(F.log(F.col("price").cast("double"))).alias("total"))
    # One array per item, with one entry per month in which it sold.
    items = cells.groupBy("item").agg(F.collect_list(F.struct("month", "n", "total")).alias("cells"), F.sum("n").alias("all_n"),
                                      F.sum("total").alias("all_total")).where(F.size("cells") > 1)
    one = items.select("*", F.explode("cells").alias("a"))
    diagonal = one.select(F.col("a.month").alias("a"), F.col("a.month").alias("b"),
                          (F.col("a.n") - F.col("a.n") * F.col("a.n") / F.col("all_n")).alias("weight"),
                          (F.col("a.total") - F.col("a.n") * F.col("all_total") / F.col("all_n")).alias("side"))
    others = one.select("a", "all_n", F.explode("cells").alias("b")).where("a.month <> b.month").select(
        F.col("a.month").alias("a"), F.col("b.month").alias("b"),
        (-F.col("a.n") * F.col("b.n") / F.col("all_n")).alias("weight"), F.lit(0.0).alias("side"))
    links = diagonal.unionByName(others).groupBy("a", "b").agg(F.sum("weight"), F.sum("side")).collect()
    sales = cells.groupBy("month").agg(F.sum("n").alias("sales"))
    months = sorted(row["month"] for row in sales.select("month").collect())
    effects = _month_effects(months, links) if months else {}
    index = spark.createDataFrame(list(effects.items()), "month date, effect double")
    return sales.join(index, "month", "left").select("month", "sales", (100 * F.exp("effect")).alias("index"))
