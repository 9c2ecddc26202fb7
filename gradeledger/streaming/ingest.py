"""Checkpointed Structured Streaming ingest of landed search pages.

Landed responses arrive as files in a landing folder.  Each micro-batch
unnests the usable landings into hits, keeps the first hit per sale key in
arrival order ``(fetched_at, query_idx, page, pos)``, drops keys already in
the sales table and appends the rest.  The only state is the sales table's
key set, so no watermark is needed (a watermark would let old repeats in).

Exactly-once appends: per micro-batch the batch's hits are staged once
(they feed both the winners and the per-tier counts), the winners are written to an
``appends/epoch=N`` log (reused when a replayed batch finds it complete),
then appended to the sales table after an anti-join against its keys, then
the epoch is marked committed.  A batch replayed after a crash at any point
appends nothing twice.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gradeledger import schemas
from gradeledger.operators import hits as H
from gradeledger.operators import incremental as I
from gradeledger.operators import pages as P
from gradeledger.plans.ingest import audit_columns
from gradeledger.sources.sales_table import SalesTable, path_exists, write_parquet

ARRIVAL = ["fetched_at", "query_idx", "page", "pos"]


def _complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, os.path.join(path, "_SUCCESS"))


class IngestBatch:
    """The ``foreachBatch`` function of the ingest stream."""

    def __init__(self, sales: SalesTable, run_dir: str, queries: DataFrame, run_time: dt.datetime):
        self.sales = sales
        self.run_dir = run_dir
        self.queries = queries
        self.run_time = run_time

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        marker = os.path.join(self.run_dir, "committed", f"epoch={epoch_id}")
        if path_exists(spark, marker):
            return
        log = os.path.join(self.run_dir, "appends", f"epoch={epoch_id}")
        hits_path = os.path.join(self.run_dir, "hits", f"epoch={epoch_id}")
        counts_path = os.path.join(self.run_dir, "tier_counts", f"epoch={epoch_id}")
        if not _complete(spark, log):
            stored = self.sales.read()
            landings = P.usable_landings(batch)
            hits = P.with_item_key(P.explode_hits(landings, ["fetched_at", "query_idx", "page", "url"]))
            hits = hits.join(self.queries, "query_idx", "left").fillna("", ["query_key", "tier"])
            hits.select("query_idx", "tier", "key", *[c for c in hits.columns if c not in ("query_idx", "tier", "key")]) \
                .write.mode("overwrite").parquet(hits_path)
            hits = spark.read.parquet(hits_path)
            winners = I.appended(hits, stored, ARRIVAL)
            # Staged before numbering, whose sampling would conform them once more.
            rows = write_parquet(H.conform(winners.withColumnRenamed("url", "search_url")),
                                 os.path.join(self.run_dir, "winners", f"epoch={epoch_id}"), "overwrite")
            max_serial = stored.agg(F.coalesce(F.max("serialNumber"), F.lit(0))).scalar()
            ranked = os.path.join(self.run_dir, "ranked", f"epoch={epoch_id}")
            rows = audit_columns(rows, max_serial, self.run_time, ARRIVAL, stage_path=ranked)
            rows.write.mode("overwrite").parquet(log)
        staged = spark.read.parquet(log)
        if not _complete(spark, counts_path):
            # On its own, since a run may have ended between the two writes.
            counts = I.outcome_counts(spark.read.parquet(hits_path), staged.select("query_idx", "tier"), ["tier"])
            counts.write.mode("overwrite").parquet(counts_path)
        fresh = staged.withColumn("key", F.lower("itemId")).join(self.sales.keys(), "key", "left_anti")
        self.sales.append(fresh)
        spark.createDataFrame([(epoch_id,)], "epoch long").write.mode("overwrite").parquet(marker)


def start_ingest(spark: SparkSession, landing: str, sales: SalesTable, run_dir: str,
                 queries: DataFrame, run_time: dt.datetime, glob: str | None = None,
                 max_files_per_trigger: int | None = None, recursive: bool = False) -> StreamingQuery:
    """Start the ingest stream over ``landing`` and run it until the landed files are consumed.

    ``queries`` maps query_idx to query_key and tier.  The checkpoint lives
    in ``run_dir/checkpoint``; restarting with the same ``run_dir`` resumes.
    """
    reader = spark.readStream.schema(schemas.SEARCH_PAGES)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    stream = reader.parquet(landing)
    writer = (
        stream.writeStream.foreachBatch(IngestBatch(sales, run_dir, queries, run_time))
        .option("checkpointLocation", os.path.join(run_dir, "checkpoint"))
        .trigger(availableNow=True)
    )
    query = writer.start()
    query.awaitTermination()
    return query


def appended(spark: SparkSession, run_dir: str) -> DataFrame:
    """Every row the stream appended, with its page position and landing time."""
    path = os.path.join(run_dir, "appends")
    if not path_exists(spark, path):
        return spark.createDataFrame([], "itemId string, query_idx bigint, page int, pos int, fetched_at timestamp")
    return spark.read.parquet(path).select("itemId", "query_idx", "page", "pos", "fetched_at")


def tier_counts(spark: SparkSession, run_dir: str) -> DataFrame:
    """Per tier, the stream's appended, duplicate and keyless (``errors``) hits so far."""
    path = os.path.join(run_dir, "tier_counts")
    if not path_exists(spark, path):
        return spark.createDataFrame([], "tier string, appended bigint, duplicates bigint, errors bigint")
    return spark.read.parquet(path).groupBy("tier").agg(
        F.sum("inserted").alias("appended"), F.sum("duplicates").alias("duplicates"),
        F.sum("errors").alias("errors"))
