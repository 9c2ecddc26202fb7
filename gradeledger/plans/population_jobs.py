"""Population jobs: refresh, resume and rebuild the grade-population table,
plus checks and reports over landed population documents.

Each function takes ``(spark, data_dir)`` where ``data_dir`` holds
``stored_sales``, ``population_docs`` and ``population`` as Parquet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeledger import schemas
from gradeledger.functions import json
from gradeledger.operators import population as PO
from gradeledger.session import configure, run_folder
from gradeledger.sources import tables
from gradeledger.sources.sales_table import ParquetTable, write_parquet

REFRESH_RUN_TIME = dt.datetime(2025, 1, 3, tzinfo=dt.timezone.utc)
ORDER = ["requested_id", "e", "i"]
OUTPUT = ["gemrate_id", "grading_company", "grade_type", "grade_value", "grade_count", "search_query"]


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return tables.population_docs(spark, data_dir)


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return tables.stored_sales(spark, data_dir)


def target_documents(stored: DataFrame, docs: DataFrame) -> DataFrame:
    """Each target card id with its smallest query and its earliest usable document.

    The document is the earliest usable landing whose requested id equals
    the target; targets without one keep a NULL body.
    """
    ids = PO.target_ids(stored)
    earliest = PO.earliest_docs(docs).select("requested_id", "body")
    return ids.join(earliest, ids.gemrate_id == earliest.requested_id, "left").select(
        F.col("gemrate_id").alias("requested_id"), "search_query", "pairs", "body")


def refreshed_rows(stored: DataFrame, docs: DataFrame, skip_ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Flattened, de-duplicated grade rows for the targets, and the targets used."""
    targets = target_documents(stored, docs)
    if skip_ids is not None:
        targets = targets.join(skip_ids, F.lower(targets.requested_id) == skip_ids.fold, "left_anti")
    rows = PO.flatten(targets.where(F.col("body").isNotNull()), ["requested_id", "search_query"])
    return rows, targets


def to_population_table(rows: DataFrame, run_time: dt.datetime, first_id, stage_path: str | None = None) -> DataFrame:
    """Shape grade rows as the 20-column population table with ids from ``first_id``."""
    from gradeledger.operators.sequence import with_row_index

    indexed = with_row_index(rows, [F.col(c) for c in ORDER], "_n", stage_path=stage_path)
    ts = F.lit(run_time).cast("timestamp")
    shaped = indexed.withColumn("id", first_id + F.col("_n")) \
        .withColumn("date_fetched", ts.cast("date")).withColumn("created_at", ts)
    return shaped.select(*[F.col(f.name).cast(f.dataType) for f in schemas.POPULATION.fields])


def population_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the population table from the card ids in the sales table.

    Overwrites the table in a run folder, writes a run summary beside it
    and returns the kept rows.
    """
    stored, docs = _stored(spark, data_dir), _docs(spark, data_dir)
    run_dir = run_folder(spark, "population-refresh")
    rows, targets = refreshed_rows(stored, docs)
    kept, _ = PO.keep_first_grades(rows, ORDER)
    kept = write_parquet(kept, f"{run_dir}/kept", "overwrite")
    table = ParquetTable(spark, f"{run_dir}/population", schemas.POPULATION)
    table.overwrite(to_population_table(kept, REFRESH_RUN_TIME, F.lit(1), f"{run_dir}/ranked"))
    summary(stored, docs).write.mode("overwrite").parquet(f"{run_dir}/summary")
    return kept.select(*OUTPUT)


def add_missing_cards(spark: SparkSession, stored: DataFrame, docs: DataFrame, table_path: str, run_dir: str,
                      run_time: dt.datetime) -> DataFrame:
    """Append the grade rows of cards without rows to the population table at ``table_path``.

    Rows whose key is already in the table, or repeats an earlier new row, are
    dropped.  New rows go to the run folder, as a part of the table.  Returns them.
    """
    existing = spark.read.schema(schemas.POPULATION).parquet(table_path)
    done = existing.select(F.lower("gemrate_id").alias("fold")).distinct()
    rows, _ = refreshed_rows(stored, docs, skip_ids=done)
    kept, _ = PO.keep_first_grades(rows, ORDER)
    old_keys = existing.where(F.col("grade_value").isNotNull()).select(
        F.lower("gemrate_id").alias("_card"), "grading_company", "grade_type", "grade_value").distinct()
    fresh = kept.withColumn("_card", F.lower("gemrate_id")).join(
        old_keys, ["_card", "grading_company", "grade_type", "grade_value"], "left_anti").drop("_card")
    fresh = write_parquet(fresh, f"{run_dir}/added", "overwrite")
    table = ParquetTable(spark, f"{run_dir}/population", schemas.POPULATION, base_paths=(table_path,))
    next_id = existing.agg(F.coalesce(F.max("id"), F.lit(0)) + 1).scalar()
    table.append(to_population_table(fresh, run_time, next_id, f"{run_dir}/ranked"))
    return fresh


def population_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a refresh: only cards without rows in the existing table, appended to it. Returns the rows added."""
    fresh = add_missing_cards(spark, _stored(spark, data_dir), _docs(spark, data_dir), tables.table_path(data_dir, "population"),
                              run_folder(spark, "population-resume"), REFRESH_RUN_TIME)
    return fresh.select(*OUTPUT)


def population_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and rebuild the population table from every landed document.

    Documents are taken per requested id in ascending order; repeats of the
    four-column key are counted as duplicates and not inserted.
    """
    docs = _docs(spark, data_dir)
    earliest = PO.earliest_docs(docs)
    rows = PO.flatten(earliest, ["requested_id", "search_query"])
    kept, repeats = PO.keep_first_grades(rows, ORDER)
    run_dir = run_folder(spark, "population-replace")
    kept = write_parquet(kept, f"{run_dir}/kept", "overwrite")
    ParquetTable(spark, f"{run_dir}/population", schemas.POPULATION).overwrite(
        to_population_table(kept, REFRESH_RUN_TIME, F.lit(1), f"{run_dir}/ranked"))
    counts = kept.agg(F.count("*").alias("inserted")).select(
        "inserted", repeats.select(F.count("*")).scalar().alias("duplicates"))
    counts.write.mode("overwrite").parquet(f"{run_dir}/counts")
    return kept.select(*OUTPUT[:-1])


def summary(stored: DataFrame, docs: DataFrame) -> DataFrame:
    """Targets found, skipped, processed, successful and failed for a refresh."""
    targets = target_documents(stored, docs)
    graded = PO.flatten(targets.where(F.col("body").isNotNull()), ["requested_id"]) \
        .select("requested_id").distinct().withColumn("ok", F.lit(True))
    per_id = targets.join(graded, "requested_id", "left")
    return per_id.agg(
        F.coalesce(F.sum("pairs"), F.lit(0)).cast("bigint").alias("found"),
        F.coalesce(F.sum(F.col("pairs") - 1), F.lit(0)).cast("bigint").alias("skipped"),
        F.count("*").alias("processed"),
        F.count_if(F.col("ok")).alias("successful"),
        F.count_if(F.col("ok").isNull()).alias("failed"),
    )


def population_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of a refresh: targets found, skipped, processed, successful, failed."""
    return summary(_stored(spark, data_dir), _docs(spark, data_dir))


def population_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed document flattened into one row per grader and positive grade count."""
    earliest = PO.earliest_docs(_docs(spark, data_dir))
    rows = PO.flatten(earliest, ["requested_id"])
    return rows.select(
        "requested_id", "e", "grade_key", "grade_count", "gemrate_id", "grading_company",
        "card_description", "card_name", "card_number", "card_year", "set_name", "parallel",
        "category", "card_gem_rate", "card_gems", "card_total_grades", "last_population_change")


def grade_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade entries lost to key collisions during flattening, with the entry that won."""
    earliest = PO.earliest_docs(_docs(spark, data_dir))
    rows = PO.flatten(earliest, ["requested_id"])
    _, repeats = PO.keep_first_grades(rows, ORDER)
    return repeats.select("requested_id", "grading_company", "grade_key", "grade_count", "winner_key")


def grade_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (company, grade key) seen in any landed document, with its grade type and value."""
    docs = PO.usable_docs(_docs(spark, data_dir))
    rows = PO.entries(docs, [])
    keys = rows.select("grading_company", F.explode(F.map_keys("entry.grades")).alias("grade_key")).distinct()
    from gradeledger.functions import grades
    return keys.select(
        "grading_company", "grade_key",
        grades.grade_type(F.col("grade_key")).alias("grade_type"),
        grades.grade_value(F.col("grade_key"), F.col("grading_company")).alias("grade_value"))


def grader_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw grader name with its company code."""
    rows = PO.entries(PO.usable_docs(_docs(spark, data_dir)), [])
    return rows.select("raw_grader", "grading_company").distinct()


def population_id_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose payload card id is missing or differs from the requested id."""
    earliest = PO.earliest_docs(_docs(spark, data_dir))
    payload = json.as_text(F.variant_get(F.parse_json("body"), "$.gemrate_id", "variant"))
    checked = earliest.select("requested_id", payload.alias("payload_id"))
    return checked.where(F.col("payload_id").isNull() | (F.col("payload_id") != F.col("requested_id"))).select(
        "requested_id", "payload_id",
        F.coalesce(F.lower("payload_id") == F.lower("requested_id"), F.lit(False)).alias("case_only"))


def population_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grader entry: do its positive integer grade counts add up to its stated total?"""
    earliest = PO.earliest_docs(_docs(spark, data_dir))
    rows = PO.entries(earliest, ["requested_id"])
    counts = F.transform(F.map_values("entry.grades"), lambda v: PO.integer_count(v, "bigint"))
    counted = F.aggregate(F.filter(counts, lambda c: c > 0), F.lit(0).cast("bigint"),
                          lambda acc, c: acc + c.cast("bigint"))
    total = F.col("entry.card_total_grades")
    from gradeledger.functions import cleaning
    reported = F.when(total.isNull(), F.lit(0).cast("bigint")).otherwise(
        cleaning.to_int(total, dtype="bigint"))
    out = rows.select("requested_id", F.col("e").cast("int").alias("e"), "grading_company",
                      F.coalesce(counted, F.lit(0).cast("bigint")).alias("counted"), reported.alias("reported"))
    return out.withColumn("matches", F.col("counted") == F.col("reported"))


def population_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous population table against a fresh flattening: grades added, removed, changed."""
    earliest = PO.earliest_docs(_docs(spark, data_dir))
    key = ["gemrate_id", "grading_company", "grade_type", "grade_value"]
    new = PO.flatten(earliest, []).withColumn("gemrate_id", F.lower("gemrate_id")) \
        .groupBy(*key).agg(F.sum("grade_count").alias("new_count"))
    old = tables.population(spark, data_dir).withColumn("gemrate_id", F.lower("gemrate_id")) \
        .groupBy(*key).agg(F.sum("grade_count").alias("old_count"))
    both_ids = new.select(F.col("gemrate_id").alias("_id")).distinct().join(
        old.select(F.col("gemrate_id").alias("_id")).distinct(), "_id")
    o = old.join(both_ids, old.gemrate_id == both_ids._id, "left_semi").select(
        *[F.col(c).alias(f"o_{c}") for c in key], "old_count")
    n = new.join(both_ids, new.gemrate_id == both_ids._id, "left_semi").select(
        *[F.col(c).alias(f"n_{c}") for c in key], "new_count")
    cond = [F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")) for c in key]
    joined = o.join(n, cond, "full")
    change = (
        F.when(F.col("old_count").isNull(), F.lit("added"))
        .when(F.col("new_count").isNull(), F.lit("removed"))
        .when(F.col("old_count") != F.col("new_count"), F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return joined.select(
        *[F.coalesce(F.col(f"o_{c}"), F.col(f"n_{c}")).alias(c) for c in key],
        F.col("old_count").cast("bigint").alias("old_count"),
        F.col("new_count").cast("bigint").alias("new_count"),
        change.alias("change"))


def population_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (card id, query) pairs a refresh must cover, ordered by id then query."""
    return PO.targets(_stored(spark, data_dir)).orderBy("gemrate_id", "search_query")


def population_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card ids of the sales table that have no rows in the population table yet."""
    stored = _stored(spark, data_dir)
    ids = stored.where(PO.valid_card_id(F.col("universalGemRateId"))).select(
        F.col("universalGemRateId").alias("gemrate_id")).distinct()
    done = tables.population(spark, data_dir).select(F.lower("gemrate_id").alias("fold"))
    return ids.join(done, F.lower(ids.gemrate_id) == done.fold, "left_anti")


def sales_with_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored sale with how many copies of its card exist at its grade with its grader."""
    stored = _stored(spark, data_dir)
    pop = tables.population(spark, data_dir).groupBy(
        F.lower("gemrate_id").alias("_card"), F.col("grading_company").alias("_company"),
        F.col("grade_value").alias("_grade")).agg(F.sum("grade_count").alias("population_at_grade"))
    company = PO.company_of_sale(F.col("gradingCompany"))
    sales = stored.select(
        "itemId", F.lower("universalGemRateId").alias("_card"),
        F.when(company != "", company).alias("_company"), F.col("condition_numeric").alias("_grade"))
    usable = F.col("_card").isNotNull() & (F.col("_card") != "")
    joined = sales.join(pop, ["_card", "_company", "_grade"], "left")
    return joined.select("itemId", F.when(usable, F.col("population_at_grade")).cast("bigint")
                         .alias("population_at_grade"))
