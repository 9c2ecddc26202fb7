"""Backfill and daily update: load unseen sales of stale watched queries.

Both jobs run in two phases.

1. **Stage.**  Judge the count gate and the known keys against the sales
   table as it is at the first start, classify every candidate hit and
   write the staged appends, per-query outcomes and quarantined hits to the
   run folder.  Staging cuts lineage: the appends are never recomputed
   after the table has changed (recomputed, every row would look known).
2. **Commit.**  Append staged rows batch by batch of watchlist rows,
   recording each committed batch.  A restart with the same run folder
   reuses the staging and skips committed batches; appends are anti-joined
   against the table, so a batch replayed after a crash adds nothing.

The backfill takes every unseen hit of the kept pages; the daily update only
the head of each query, before its first hit that is already stored.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeledger import PAGE_SIZE, schemas
from gradeledger.functions import json
from gradeledger.operators import hits as H
from gradeledger.operators import incremental as I
from gradeledger.operators import pages as P
from gradeledger.operators.sequence import with_row_index
from gradeledger.sources.sales_table import SalesTable, path_exists, write_parquet

BATCH_SIZE = 50  # watchlist rows per commit batch and per summary batch
ORDER = ["query_idx", "seq"]
STAGED_MARKER = "_STAGED"


@dataclass(frozen=True)
class IngestRun:
    """Folders of one ingest run."""

    run_dir: str

    def part(self, name: str) -> str:
        return os.path.join(self.run_dir, name)

    @property
    def gate(self) -> str:
        return self.part("gate")

    @property
    def candidates(self) -> str:
        return self.part("candidates")

    @property
    def appends(self) -> str:
        return self.part("appends")

    @property
    def outcomes(self) -> str:
        return self.part("query_outcomes")

    @property
    def quarantine(self) -> str:
        return self.part("quarantine")

    @property
    def commits(self) -> str:
        return self.part("commits")

    @property
    def summary(self) -> str:
        return self.part("summary")


def batch_of(query_idx, batch_size: int = BATCH_SIZE):
    return F.floor(query_idx / F.lit(batch_size)).cast("bigint")


def audit_columns(rows: DataFrame, max_serial, run_time: dt.datetime, order: list[str],
                  stage_path: str | None = None) -> DataFrame:
    """Give rows increasing surrogate keys above ``max_serial`` in ``order`` and load times.

    ``max_serial`` is a column (typically a scalar subquery over the table).
    """
    indexed = with_row_index(rows, [F.col(c) for c in order], "_rank", stage_path=stage_path)
    ts = F.lit(run_time).cast("timestamp")
    return indexed.withColumn("serialNumber", max_serial + F.col("_rank") + 1) \
        .withColumn("created_at", ts).withColumn("updated_at", ts).drop("_rank")


def count_gate(watchlist: DataFrame, pages: DataFrame, stored: DataFrame, page_size: int = PAGE_SIZE,
               force: bool = False, ignore_accents: bool = False) -> DataFrame:
    """The count gate over keyed queries, judged from their first pages alone.

    ``force`` treats every query with a page 0 as stale: the count gate
    compares counts only, so overlapping searches or equal counts can hide
    unseen sales.  ``ignore_accents`` lets stored keys match whatever their
    accents.
    """
    gate = I.gate(watchlist, P.first_totals(pages), stored, ignore_accents)
    return gate.withColumn("stale", F.lit(True)) if force else gate


def candidate_hits(watchlist: DataFrame, pages: DataFrame, stored: DataFrame, daily: bool, folder: str,
                   page_size: int = PAGE_SIZE, force: bool = False, ignore_accents: bool = False,
                   bodies: bool = False) -> tuple[DataFrame, DataFrame]:
    """The gate over keyed queries and the candidate hits of the stale ones.

    Candidates are the hits on kept pages of stale queries; for the daily
    update only those before the query's first hit with a stored key.  The gate
    is judged first, so that only stale queries' bodies are read and shuffled;
    gate and page index are written to ``folder`` once and read from there.
    Candidates have the item id of their hit; with ``bodies`` the page index
    keeps the parsed pages, from which :func:`pages.with_hits` gets whole hits.
    """
    gate = write_parquet(count_gate(watchlist, pages, stored, page_size, force, ignore_accents), os.path.join(folder, "gate"), "overwrite")
    stale = gate.where("stale").select("query_idx", "query_key", "tier")
    index = write_parquet(P.page_index(P.of_queries(pages, stale), page_size, bodies=bodies, items=True), os.path.join(folder, "page_index"), "overwrite")
    cand = I.scanned_hits(index, stale, page_size)
    if daily:
        cand = I.take_until_known(cand, stored)
    return gate, cand


def per_query_outcomes(gate: DataFrame, cand: DataFrame, winners: DataFrame) -> DataFrame:
    """fetched, inserted, duplicates and errors for every stale query (0 when it had no hits)."""
    counts = I.outcome_counts(cand, winners, ["query_idx"])
    per_query = gate.where("stale").select("query_idx", "query_key", "tier").join(counts, "query_idx", "left")
    return per_query.fillna(0, ["fetched", "inserted", "duplicates", "errors"])


def stage(spark: SparkSession, watchlist: DataFrame, pages: DataFrame, sales: SalesTable,
          run: IngestRun, run_time: dt.datetime, daily: bool = False,
          page_size: int = PAGE_SIZE, force: bool = False, ignore_accents: bool = False) -> IngestRun:
    """Classify and stage one run; a no-op when the run folder is already staged."""
    if path_exists(spark, run.part(STAGED_MARKER)):
        return run
    stored = sales.read()
    gate, cand = candidate_hits(watchlist, pages, stored, daily, run.run_dir, page_size, force, ignore_accents, bodies=True)
    cand = write_parquet(cand, run.candidates, "overwrite")

    # Whole hits are taken out of the pages only for what is appended or rejected, after item ids alone have decided.
    winners = I.appended(cand, stored, ORDER).drop("copies")
    hits = P.with_hits(winners.unionByName(cand.where("key is null")), spark.read.parquet(run.part("page_index")))
    keyless = F.col("key").isNull()
    hits = hits.withColumns({"reason": F.when(keyless, json.keyless_reason(H.field("itemId"))), "rejected": F.when(keyless, F.to_json("hit"))})
    # Staged before numbering: the range partitioner samples its input, and
    # sampling a staged table is cheaper than recomputing the winners.
    picked = write_parquet(H.conform(hits.withColumnRenamed("url", "search_url")), run.part("picked"), "overwrite")
    rows = picked.where("key is not null").drop("reason", "rejected")
    rows = audit_columns(rows, sales.max_serial().scalar(), run_time, ORDER, stage_path=run.part("ranked"))
    staged_cols = [f.name for f in schemas.SALES.fields] + ["query_idx", "page", "pos", "seq"]
    appends = write_parquet(rows.select(*staged_cols), run.appends, "overwrite")

    write_parquet(per_query_outcomes(gate, cand, appends), run.outcomes, "overwrite")

    rejects = picked.where("key is null").select("query_idx", "page", "pos", "seq", "reason", F.col("rejected").alias("hit"))
    write_parquet(rejects, run.quarantine, "overwrite")
    spark.createDataFrame([(run_time,)], "run_time timestamp").write.mode("overwrite").parquet(run.part(STAGED_MARKER))
    return run


def committed_batches(spark: SparkSession, run: IngestRun) -> DataFrame:
    if not path_exists(spark, run.commits):
        return spark.createDataFrame([], "batch bigint")
    return spark.read.parquet(run.commits).select("batch").distinct()


def commit(spark: SparkSession, sales: SalesTable, run: IngestRun,
           stop_before: int | None = None, batch_size: int = BATCH_SIZE) -> None:
    """Append the staged rows of every uncommitted batch, then record the batches.

    ``stop_before`` commits only queries with ``query_idx`` below it (the
    run stops there, as after a crash).  Replays are harmless: rows whose
    key is already in the table are not appended again.
    """
    staged = spark.read.parquet(run.appends).withColumn("batch", batch_of(F.col("query_idx"), batch_size))
    done = committed_batches(spark, run)
    todo = staged.join(done, "batch", "left_anti")
    if stop_before is not None:
        todo = todo.where(F.col("query_idx") < stop_before)
    outcomes = spark.read.parquet(run.outcomes).withColumn("batch", batch_of(F.col("query_idx"), batch_size))
    batches = outcomes.select("batch").distinct().join(done, "batch", "left_anti")
    if stop_before is not None:
        batches = batches.where(F.col("batch") * batch_size + batch_size <= stop_before)
    rows = todo.withColumn("key", F.lower("itemId")).join(sales.keys(), "key", "left_anti")
    sales.append(rows)
    batches.write.mode("append").parquet(run.commits)


def summarize(watchlist: DataFrame, gate: DataFrame, outcomes: DataFrame, batch_size: int = BATCH_SIZE,
              stage_path: str | None = None) -> DataFrame:
    """Roll per-query outcomes up to batches of watchlist rows and the whole run.

    Every watchlist row counts, in sheet_row order; its batch is
    ``floor(position / batch_size)`` with a 0-based position.  A row is
    skipped (empty key), failed (no usable page 0), up_to_date (gate
    closed), updated (inserted rows) or no_new.  One row per batch plus a
    total row (batch NULL); only the total row has a status: 'updated',
    'all up to date' (no row stale) or 'completed'.  A ``rollup`` computes
    both levels in one aggregate.
    """
    keys = P.watch_keys(watchlist).select("query_idx", "query_key")
    positioned = with_row_index(keys, [F.col("query_idx")], "_position", stage_path=stage_path)
    outcomes = outcomes.select("query_idx", "fetched", "inserted", "duplicates", "errors")
    q = (positioned.join(gate.select("query_idx", "stale"), "query_idx", "left")
         .join(outcomes, "query_idx", "left")
         .fillna(0, ["fetched", "inserted", "duplicates", "errors"]))
    status = (
        F.when(F.col("query_key") == "", "skipped")
        .when(F.col("stale").isNull(), "failed")
        .when(~F.col("stale"), "up_to_date")
        .when(F.col("inserted") > 0, "updated")
        .otherwise("no_new")
    )
    q = q.withColumn("q_status", status).withColumn("batch", F.floor(F.col("_position") / batch_size).cast("bigint"))
    rolled = q.rollup("batch").agg(
        F.grouping("batch").alias("is_run"),
        F.count("*").alias("queries"),
        F.count_if(F.col("q_status") == "failed").alias("failed"),
        F.count_if(F.col("q_status") == "up_to_date").alias("up_to_date"),
        F.count_if(F.col("q_status") == "updated").alias("updated"),
        F.count_if(F.col("q_status").isin("updated", "no_new")).alias("stale"),
        F.sum("fetched").alias("fetched"),
        F.sum("inserted").alias("inserted"),
        F.sum("duplicates").alias("duplicates"),
        F.sum("errors").alias("errors"),
    )
    final = (
        F.when(F.col("inserted") > 0, "updated")
        .when(F.col("stale") == 0, "all up to date")
        .otherwise("completed")
    )
    return rolled.select(
        F.when(F.col("is_run") == 0, F.col("batch")).alias("batch"),
        "queries", "failed", "up_to_date", "updated",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["fetched", "inserted", "duplicates", "errors"]],
        F.when(F.col("is_run") == 1, final).alias("status"),
    )


def run_summary(spark: SparkSession, watchlist: DataFrame, run: IngestRun, batch_size: int = BATCH_SIZE) -> DataFrame:
    """The batch and run summary of a staged run."""
    return summarize(watchlist, spark.read.parquet(run.gate), spark.read.parquet(run.outcomes), batch_size,
                     stage_path=run.part("positions"))


def ingest(spark: SparkSession, watchlist: DataFrame, pages: DataFrame, sales: SalesTable,
           run_dir: str, run_time: dt.datetime, daily: bool = False,
           page_size: int = PAGE_SIZE, stop_before: int | None = None, force: bool = False,
           ignore_accents: bool = False) -> IngestRun:
    """Stage, commit and summarise one backfill (``daily=False``) or daily update.

    ``force`` skips the count gate (see :func:`count_gate`), which lets a
    backfill repair queries left incomplete by failed pages.  With
    ``ignore_accents`` the gate counts stored rows whatever their key's accents.
    """
    run = stage(spark, watchlist, pages, sales, IngestRun(run_dir), run_time, daily, page_size, force,
                ignore_accents)
    commit(spark, sales, run, stop_before)
    run_summary(spark, watchlist, run).write.mode("overwrite").parquet(run.summary)
    return run


def appended_rows(spark: SparkSession, run: IngestRun) -> DataFrame:
    """Rows appended by a run, with their page position."""
    return spark.read.parquet(run.appends)
