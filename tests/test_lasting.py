"""Runs that follow each other on one sales table, also from the command line."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import scale_dir
from gradeledger import __main__ as command
from gradeledger.plans import lasting, sales_jobs
from gradeledger.session import configure
from gradeledger.sources import tables


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_each_run_builds_on_those_before(spark, scale):
    folder = scale_dir(scale)
    got = lasting.lasting_sales_table(spark, folder).collect()
    keys, stored = [r.itemId.lower() for r in got], tables.stored_sales(spark, folder)
    assert len(keys) == len(set(keys)) > 0
    assert not set(keys) & {r[0] for r in stored.select(F.lower("itemId")).collect()}
    daily = {r.itemId for r in sales_jobs.daily_update(spark, folder).collect()}
    assert {r.itemId for r in got if r.run == 1} == daily
    top, serials = stored.agg(F.max("serialNumber")).first()[0] or 0, {}
    for r in got:
        serials.setdefault(r.run, []).append(r.serialNumber)
    for run in sorted(serials):
        assert min(serials[run]) > top and len(set(serials[run])) == len(serials[run])
        top = max(serials[run])


def test_a_second_command_on_the_same_table_appends_nothing(spark, tmp_path, capsys):
    folder, table = scale_dir("sf0.001"), str(tmp_path / "table")
    for _ in range(2):
        command.main(["update", "backfill", folder, table])
    log = lasting.LastingTable(spark, table).log.read().orderBy("run_time").collect()
    sales = lasting.LastingTable(spark, table).sales.read()
    assert [r.kind for r in log] == ["backfill"] * 2 and log[0].inserted == sales.count() > 0 == log[1].inserted
    assert "inserted" in capsys.readouterr().out


def test_any_job_runs_by_name(spark, tmp_path):
    assert {"backfill", "page_cutoff", "population_refresh", "watchlist_load", "nightly_run"} <= set(command.jobs())
    command.main(["query_keys", scale_dir("sf0.001"), "--output", str(tmp_path / "keys")])
    assert spark.read.parquet(str(tmp_path / "keys")).columns == ["query_idx", "query_key"]
    with pytest.raises(SystemExit):
        command.main(["no_such_job", "x"])


def test_unknown_kind_of_run(spark, tmp_path):
    with pytest.raises(ValueError, match="weekly"):
        lasting.LastingTable(configure(spark), str(tmp_path)).run("weekly", None)
