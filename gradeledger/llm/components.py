"""Connected components of a graph by alternating large-star and small-star steps.

Each step hangs the neighbours of a node on the smallest node around it.  The
smallest neighbour is an aggregate joined back to the edges, so that a node
with very many neighbours is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeledger.session import run_folder


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them; all edges go from large to small."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return least.select("u", F.col("m").alias("v")).unionByName(moved).distinct()


def _is_done(edges: DataFrame) -> bool:
    """Whether each node hangs on one root, and no root hangs on another node."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("root")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("root")))
    counts = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("root").alias("root"))
    return counts.where("up > 1 or up = 1 and root = 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest node that each node of ``edges`` (two long columns) can reach.

    A component's smallest node has no row of its own.  Edges with a null end
    and from a node to itself are ignored.  Every round is written to the run
    folder, so a lost executor costs no earlier round.
    """
    spark, folder = edges.sparkSession, run_folder(edges.sparkSession, "components")
    start = edges.toDF("u", "v").where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    edges, step = start.distinct(), 0
    while True:
        edges.write.parquet(f"{folder}/{step}")
        edges = spark.read.schema("u bigint, v bigint").parquet(f"{folder}/{step}")
        if _is_done(edges):
            return edges.toDF("node", "component")
        edges, step = _small_star(_large_star(edges)), step + 1
