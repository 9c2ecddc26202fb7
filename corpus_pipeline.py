"""A text corpus from raw documents to training tokens, in stages.

Each stage takes all documents that the one before kept.  ``run`` writes what a
stage returns to the run folder and reads it again, so that a lost executor
costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeledger.llm import byte_bpe, decontaminate, near_duplicates, quality, sanitise
from gradeledger.llm.queries import tokenizer_file
from gradeledger.operators.sequence import with_row_index
from gradeledger.session import run_folder
from gradeledger.sources.tables import table_path


#: Each row's own number while rows are dropped: ids may be missing or repeated.
ROW = "_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """Adds ``ROW``, in the order of ids; rows without an id come last."""
    return with_row_index(docs, [F.col("doc_id").asc_nulls_last(), F.col("text")], ROW)


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents whose ``ROW`` is not in the one column of ``rows``, without that number."""
    left_out = rows.toDF("_left_out").distinct()
    return docs.join(left_out, docs[ROW] == left_out["_left_out"], "left_anti").drop(ROW)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the labels table, scores below one half."""
    trees = quality.fit(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return docs.where(quality.score(trees, F.col("text")) >= 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    docs = _numbered(docs)
    return _without(docs, near_duplicates.near_duplicates(docs, ROW).where("not kept").select("doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark table."""
    docs = _numbered(docs)
    return _without(docs, decontaminate.contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")), ROW).select("doc_id"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put placeholders for personal data and remove terms that give it away."""
    return sanitise.sanitised(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return byte_bpe.encode(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    folder, docs = run_folder(spark, "corpus"), spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
