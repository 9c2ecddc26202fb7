"""Start a job from the command line.

``python -m gradeledger update KIND DATA TABLE`` adds new sales to a lasting table;
``python -m gradeledger JOB DATA`` runs any other job by name.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gradeledger.plans import (
    acquisition,
    landing_jobs,
    lasting,
    market_jobs,
    population_jobs,
    rounds,
    sales_jobs,
    store_jobs,
    stream_jobs,
)
from gradeledger.session import configure
from gradeledger.sources import fetch, tables, watchlist
from gradeledger.sources.sales_table import path_exists

MODULES = (sales_jobs, landing_jobs, population_jobs, store_jobs, market_jobs, stream_jobs, rounds, acquisition, lasting, watchlist)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the library by name: the functions that take a session and a data folder."""
    found = {}
    for module in MODULES:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_") and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]:
                found[name] = function
    return {name: f for name, f in found.items() if all(
        p.default is not p.empty for p in list(inspect.signature(f).parameters.values())[2:])}


def _arguments(arguments: list[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="python -m gradeledger", description="Run a job over a folder of landed and stored tables.")
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    update = commands.add_parser("update", help="add new sales to a lasting sales table")
    update.add_argument("kind", choices=lasting.KINDS)
    update.add_argument("data", help="folder with watchlist and search_pages, and stored_sales if there are any")
    update.add_argument("table", help="folder of the lasting table; made by the first run")
    update.add_argument("--header", action="append", default=[], metavar="NAME:VALUE", help="sent with each request of a nightly run")
    update.add_argument("--interval", type=float, default=1.0, help="seconds between two requests of the whole run")
    for name, function in sorted(jobs().items()):
        job = commands.add_parser(name, help=(inspect.getdoc(function) or "").split("\n")[0].replace("%", "%%"))
        job.add_argument("data", help="folder with the tables")
        job.add_argument("--output", help="new folder for the result as Parquet; without it the first rows are shown")
    return parser.parse_args(arguments)


def _update(spark: SparkSession, chosen: argparse.Namespace) -> None:
    stored = tables.table_path(chosen.data, "stored_sales")
    table = lasting.LastingTable(spark, chosen.table, stored if path_exists(spark, stored) else None)
    if chosen.kind == "nightly_run":
        headers = dict(header.split(":", 1) for header in chosen.header)
        source = {"fetch": lambda requests: fetch.fetch(requests, fetch.http_transport(headers), min_interval=chosen.interval)}
    else:
        source = {"pages": tables.search_pages(spark, chosen.data)}
    table.run(chosen.kind, tables.watchlist(spark, chosen.data), **source)
    table.log.read().orderBy("run_time").drop("folder").show(1000, truncate=False)


def main(arguments: list[str] | None = None) -> None:
    chosen = _arguments(arguments)
    spark = configure(SparkSession.builder.appName(f"gradeledger {chosen.job}").getOrCreate())
    if chosen.job == "update":
        _update(spark, chosen)
    elif chosen.output:
        jobs()[chosen.job](spark, chosen.data).write.parquet(chosen.output)
    else:
        jobs()[chosen.job](spark, chosen.data).show(truncate=False)


if __name__ == "__main__":
    main()
