"""Load the watchlist of saved searches as an ordered table.

The sheet can be a headed CSV export or Parquet.  Requested columns are
kept in the requested order and unknown ones skipped; CSV headers left
blank are named ``Column_<n>`` (1-based position); blank cells become ''.
A distributed read has no row order, so the order comes from a column
(``sheet_row``) when the sheet has one, else from the queries themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_sheet(spark: SparkSession, path: str, fmt: str = "parquet", columns: list[str] | None = None) -> DataFrame:
    """Read the sheet, keeping ``columns`` (in that order) that exist; blanks become ''."""
    if fmt == "csv":
        raw = spark.read.option("header", "true").option("multiLine", "true").csv(path)
        names = [c if c and c != f"_c{i}" else f"Column_{i + 1}" for i, c in enumerate(raw.columns)]
        raw = raw.toDF(*names)
    elif fmt == "parquet":
        from gradeledger.schemas import WATCHLIST

        raw = spark.read.schema(WATCHLIST).parquet(path)
    else:
        raw = spark.read.format(fmt).load(path)
    keep = [c for c in (columns or raw.columns) if c in raw.columns]
    extra = ["sheet_row"] if "sheet_row" in raw.columns and "sheet_row" not in keep else []
    text = {f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"}
    return raw.select(*extra, *[F.coalesce(F.col(c), F.lit("")).alias(c) if c in text else F.col(c) for c in keep])


def load_watchlist(spark: SparkSession, path: str, fmt: str = "parquet",
                   query_column: str = "Queries", tier_column: str = "Tier") -> DataFrame:
    """The watchlist as (query_idx, query, tier).

    ``query_idx`` is the sheet's ``sheet_row`` when present, else the
    position in (query, tier) order, numbered with a distributed sort.
    """
    sheet = read_sheet(spark, path, fmt, [query_column, tier_column])
    for c in (query_column, tier_column):
        if c not in sheet.columns:
            sheet = sheet.withColumn(c, F.lit(""))
    if "sheet_row" in sheet.columns:
        idx = F.col("sheet_row").cast("bigint")
        return sheet.select(idx.alias("query_idx"), F.col(query_column).alias("query"), F.col(tier_column).alias("tier"))
    from gradeledger.operators.sequence import with_row_index

    ordered = sheet.select(F.col(query_column).alias("query"), F.col(tier_column).alias("tier"))
    numbered = with_row_index(ordered, [F.col("query"), F.col("tier")], "query_idx")
    return numbered.select("query_idx", "query", "tier")


def watchlist_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data folder's watchlist as an ordered (query_idx, query, tier) table."""
    from gradeledger.sources.tables import table_path

    return load_watchlist(spark, table_path(data_dir, "watchlist"))
