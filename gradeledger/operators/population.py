"""Grade-population documents: parsing, flattening and de-duplication.

A document holds a card and a list of grader entries, each with a map from
grade key to count.  Flattening gives one row per (document, entry, grade
key) with a positive integer count.  The grades map is parsed with
``from_json`` so that keys keep document order: when two keys of one grader
map to the same (grade type, grade value), the first one wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeledger.functions import cleaning, grades, json
from gradeledger.functions.text import grading_company, strip_ws
from gradeledger.operators.pages import usable_condition

ENTRY_FIELDS = [
    "grader", "name", "card_number", "year", "set_name", "parallel", "category",
    "card_gem_rate", "card_gems", "card_total_grades", "last_population_change",
]

# Elements stay text at first: one that is no object must not cost the others.
DOC_SCHEMA = "gemrate_id variant, description variant, population_data array<string>"
ENTRY_SCHEMA = ", ".join(f"{f} variant" for f in ENTRY_FIELDS) + ", grades map<string, variant>"

_INTEGRAL = r"^(BIGINT|INT|SMALLINT|TINYINT)$"


def valid_card_id(c: Column) -> Column:
    """A usable card id: not NULL, not '' and not the text 'null' in any case."""
    return c.isNotNull() & (c != "") & (F.lower(c) != "null")


def usable_docs(docs: DataFrame) -> DataFrame:
    """Population landings with status 200 and a JSON-object body (repeats included)."""
    parsed = docs.where(F.col("status") == 200).withColumn("_v", json.parse(F.col("body")))
    return parsed.where(usable_condition(F.col("status"), F.col("_v"))).drop("_v")


def earliest_docs(docs: DataFrame) -> DataFrame:
    """Per requested gemrate_id, its earliest usable landing (ties: smaller body).

    Columns: requested_id, search_query, fetched_at, body.
    """
    first = usable_docs(docs).groupBy("gemrate_id").agg(
        F.min(F.struct("fetched_at", "body", "search_query")).alias("w"))
    return first.select(
        F.col("gemrate_id").alias("requested_id"),
        F.col("w.search_query").alias("search_query"),
        F.col("w.fetched_at").alias("fetched_at"),
        F.col("w.body").alias("body"),
    )


def parse_doc(body: Column) -> Column:
    return F.from_json(body, DOC_SCHEMA)


def entries(docs: DataFrame, keep: list[str]) -> DataFrame:
    """One row per population_data element: ``e`` (0-based) and ``entry``.

    Adds ``payload_id`` (the payload's gemrate_id: absent '', JSON null
    NULL), ``description`` and ``grading_company``.
    """
    # Only where some text begins with a brace must an object be told from a text that looks like one.
    elements = F.try_variant_get(json.parse(F.col("body")), "$.population_data", "array<variant>")
    texts = F.when(F.col("body").rlike(r'"\s*\{'), F.transform(elements, lambda x: ~json.is_object(x)))
    parsed = docs.select(*keep, parse_doc(F.col("body")).alias("doc"), texts.alias("_texts"))
    exploded = parsed.select(
        *keep,
        json.text_or_blank(F.col("doc.gemrate_id")).alias("payload_id"),
        json.text_or_blank(F.col("doc.description")).alias("description"),
        "_texts", F.posexplode(F.col("doc.population_data")).alias("e", "_text"),
    ).where(F.col("_text").startswith("{") & ~F.coalesce(F.get("_texts", F.col("e")), F.lit(False)))
    exploded = exploded.withColumn("entry", F.from_json("_text", ENTRY_SCHEMA)).drop("_text", "_texts")
    raw_grader = json.as_text(F.col("entry.grader"))
    return exploded.withColumn("raw_grader", raw_grader) \
        .withColumn("grading_company", grading_company(raw_grader))


def integer_count(v: Column, dtype: str = "int") -> Column:
    """A grade count that is a JSON integer (NULL otherwise or out of range)."""
    return F.when(F.schema_of_variant(v).rlike(_INTEGRAL), F.try_variant_get(v, "$", dtype))


def grade_rows(entry_rows: DataFrame, keep: list[str]) -> DataFrame:
    """One row per grades entry with an integer count > 0, in document order (``i``).

    Adds grade_key, grade_count, grade_type and grade_value.
    """
    exploded = entry_rows.select(*keep, F.posexplode(F.col("entry.grades")).alias("i", "grade_key", "_count"))
    counted = exploded.withColumn("grade_count", integer_count(F.col("_count"))).drop("_count")
    positive = counted.where(F.col("grade_count") > 0)
    return positive.withColumn("grade_type", grades.grade_type(F.col("grade_key"))) \
        .withColumn("grade_value", grades.grade_value(F.col("grade_key"), F.col("grading_company")))


def card_attributes() -> list[Column]:
    """Card attributes copied down from a grader entry to its grade rows."""
    e = "entry"

    def text(name: str) -> Column:
        return json.text_or_blank(F.col(f"{e}.{name}"))

    def absent_zero(name: str, value: Column) -> Column:
        return F.when(F.col(f"{e}.{name}").isNull(), F.lit(0)).otherwise(value)

    change = json.as_text(F.col(f"{e}.last_population_change"))
    return [
        F.col("description").alias("card_description"),
        text("name").alias("card_name"),
        text("card_number").alias("card_number"),
        text("year").alias("card_year"),
        text("set_name").alias("set_name"),
        text("parallel").alias("parallel"),
        text("category").alias("category"),
        absent_zero("card_gem_rate", cleaning.to_decimal(F.col(f"{e}.card_gem_rate"), 10, 6))
        .cast("decimal(10,6)").alias("card_gem_rate"),
        absent_zero("card_gems", cleaning.to_int(F.col(f"{e}.card_gems"))).cast("int").alias("card_gems"),
        absent_zero("card_total_grades", cleaning.to_int(F.col(f"{e}.card_total_grades")))
        .cast("int").alias("card_total_grades"),
        F.when(change.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(change, "yyyy-MM-dd"))
        .alias("last_population_change"),
    ]


def flatten(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Flatten documents into grade rows with the card attributes copied down.

    ``docs`` needs ``body``; ``keep`` columns are carried.  Columns: keep,
    e, i, grade_key, grade_count, gemrate_id (payload), grading_company,
    grade_type, grade_value and the card attributes.
    """
    rows = entries(docs, keep)
    with_attrs = rows.select("*", *card_attributes())
    carried = [*keep, "e", "payload_id", "grading_company", "card_description", "card_name", "card_number",
               "card_year", "set_name", "parallel", "category", "card_gem_rate", "card_gems",
               "card_total_grades", "last_population_change"]
    graded = grade_rows(with_attrs.select(*carried, "entry"), carried)
    return graded.withColumnRenamed("payload_id", "gemrate_id")


def grade_key_columns() -> list[Column]:
    """The population table's unique key: card id ignoring case, company, type, value."""
    return [F.lower(F.col("gemrate_id")).alias("_card"), F.col("grading_company"),
            F.col("grade_type"), F.col("grade_value")]


def keep_first_grades(rows: DataFrame, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split grade rows into kept rows and repeats of an earlier row's key.

    Rows with a NULL grade value never repeat.  The winner per key is a
    ``min`` aggregate over ``order``; repeats are joined back to it.
    Returns (kept, repeats); repeats carry ``winner_key``.
    """
    keyed = rows.where(F.col("grade_value").isNotNull()).select("*", *grade_key_columns()[:1])
    key = ["_card", "grading_company", "grade_type", "grade_value"]
    winners = keyed.groupBy(*[F.col(c).alias(f"_of_{c}") for c in key]).agg(F.min(F.struct(*order, "grade_key")).alias("_w"))
    # Null-safe: a payload without a card id is a key of its own.
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in key]
    marked = keyed.join(winners, same).drop(*[f"_of_{c}" for c in key])
    is_winner = F.struct(*[F.col(c) for c in order]).eqNullSafe(F.struct(*[F.col(f"_w.{c}").alias(c) for c in order]))
    kept = marked.where(is_winner).drop("_w", "_card")
    repeats = marked.where(~is_winner).withColumn("winner_key", F.col("_w.grade_key")).drop("_w", "_card")
    unkeyed = rows.where(F.col("grade_value").isNull())
    return kept.unionByName(unkeyed), repeats


def targets(stored: DataFrame) -> DataFrame:
    """Distinct (card id, query) pairs of the sales table with a usable card id."""
    return stored.where(valid_card_id(F.col("universalGemRateId"))).select(
        F.col("universalGemRateId").alias("gemrate_id"), "search_query").distinct()


def target_ids(stored: DataFrame) -> DataFrame:
    """Each usable card id once, with its smallest query and its number of pairs."""
    return targets(stored).groupBy("gemrate_id").agg(
        F.min("search_query").alias("search_query"), F.count("*").alias("pairs"))


def company_of_sale(grading: Column) -> Column:
    """Company code of a sale's grader text: psa, beckett/bgs, sgc or upper-cased."""
    c = F.lower(strip_ws(grading))
    return (
        F.when(c == "psa", F.lit("PSA"))
        .when(c.isin("beckett", "bgs"), F.lit("BGS"))
        .when(c == "sgc", F.lit("SGC"))
        .otherwise(F.upper(strip_ws(grading)))
    )
