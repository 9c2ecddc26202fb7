"""Headed text snapshots of a table (CSV with a header row).

The snapshot must read back to identical rows, so the writer uses a
lossless convention: NULL is written as ``\\N``, a literal backslash in text is
doubled and line ends become ``\\n`` and ``\\r``, quotes are escaped by doubling,
white space is never trimmed, and timestamps keep microseconds.  Every record
is one line, so that a large file is read by several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradeledger.sources.sales_table import empty, path_exists

NULL_TOKEN = "\\N"

#: What text is written as; the backslash comes first.
_ESCAPES = (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r"))

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def _encode(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            for plain, escaped in _ESCAPES:
                c = F.replace(c, F.lit(plain), F.lit(escaped))
            c = F.coalesce(c, F.lit(NULL_TOKEN))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _with_line_ends(text: Column) -> Column:
    for plain, escaped in _ESCAPES[1:]:
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def _decode(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            # Doubled backslashes are set aside first, so that they can't begin the escape of a line end.
            parts = F.transform(F.split(c, r"\\\\", -1), _with_line_ends)
            c = F.when(c.contains("\\"), F.array_join(parts, "\\")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def export_snapshot(df: DataFrame, path: str) -> bool:
    """Write ``df`` as a headed snapshot folder, replacing an existing one.

    An empty input writes nothing (and leaves any earlier snapshot alone).
    Returns whether a snapshot was written.
    """
    if df.isEmpty():
        return False
    _encode(df).write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return True


#: Settings that let JSON lines keep every value: nulls written out, times to the microsecond.
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    **{k: v for k, v in _CSV_OPTIONS.items() if k.endswith("Format")},
}


def export_files(df: DataFrame, path: str, format: str) -> bool:
    """Write ``df`` as Parquet or JSON lines, which split on reading; like :func:`export_snapshot` otherwise."""
    if df.isEmpty():
        return False
    df.write.mode("overwrite").options(**(_JSON_OPTIONS if format == "json" else {})).format(format).save(path)
    return True


def load_files(spark: SparkSession, path: str, schema: T.StructType, format: str) -> DataFrame:
    """Read what :func:`export_files` wrote; a path that does not exist gives an empty table."""
    if not path_exists(spark, path):
        return empty(spark, schema)
    options = {**_JSON_OPTIONS, "mode": "FAILFAST"} if format == "json" else {}
    return spark.read.schema(schema).options(**options).format(format).load(path)


def load_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a snapshot written by :func:`export_snapshot` with ``schema``.

    A path that does not exist gives an empty table with the schema; any
    other read failure is raised.
    """
    if not path_exists(spark, path):
        return empty(spark, schema)
    return _decode(spark.read.schema(schema).options(**_CSV_OPTIONS).option("mode", "FAILFAST").csv(path))
