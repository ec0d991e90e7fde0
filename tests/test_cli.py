"""Tests for CLI commands, invoked as a scheduler would run them."""

import datetime as dt
import gzip

import pytest

from commitlake import cli
from commitlake.analytics.sql import BUS_FACTOR
from commitlake.gold.publishing import HEALTH
from commitlake.silver.loading import open_silver
from commitlake.sources.tables import FolderTable
from tests.comparing import assert_tables_equal, run_sql


@pytest.fixture
def call(spark):
    def run_command(command_line: str) -> int:
        args = cli.parse_args(command_line.split())
        return args.action(spark, args) or 0

    return run_command


@pytest.fixture
def source(awkward_data):
    listing_path = f"{awkward_data}/source_hours.parquet"
    lines_path = f"{awkward_data}/dump_lines.parquet"
    return f"--listing {listing_path} --lines {lines_path}"


@pytest.fixture
def runs(awkward_data):
    return f"--runs {awkward_data}/ingest_runs.parquet"


def test_builds_bronze_silver_and_gold_layers(
    spark, call, source, runs, tmp_path, capsys
):
    bronze, silver, gold = (
        f"--{name} {tmp_path}/{name}" for name in ("bronze", "silver", "gold")
    )
    assert call(f"ingest {source} {bronze}") == 1
    assert call(f"ingest {source} {bronze} {runs}") == 0
    call(f"backfill {source} {bronze}")

    table = open_silver(spark, f"{tmp_path}/silver")
    call(f"silver {bronze} {silver} --day 2025-01-31")
    single_day_count = table.read().count()
    call(f"silver {bronze} {silver} --only-missing")
    full_count = table.read().count()
    call(f"silver {bronze} {silver}")
    assert 0 < single_day_count < full_count == table.read().count() / 2
    file_count_before = len(table.read().inputFiles())
    call(f"compact {silver}")
    assert len(table.read().inputFiles()) < file_count_before
    assert call(f"validate {silver}") == 1
    call(f"repair {silver}")
    assert table.read().count() == full_count

    health = HEALTH.open(spark, f"{tmp_path}/gold")
    call(f"gold {silver} {gold} --only repo_health --top-n 1")
    assert health.read().count() == 2
    assert call(f"reconcile {silver} {gold} --only repo_health --top-n 1") == 0
    call(f"refresh {silver} {gold} --first 2025-02-01 --last 2025-02-01 --top-n 3")
    assert health.read().count() == 4
    capsys.readouterr()
    call(f"show branch_activity {gold}")
    assert "activity_flag" in capsys.readouterr().out


def test_streaming_from_silver_matches_batch_gold_table(
    spark, call, source, runs, awkward_data, tmp_path
):
    call(f"cycle {source} --lake {tmp_path} {runs} --retry-pause 0")
    stream_args = f"--input {tmp_path}/silver --table {tmp_path}/live --state {tmp_path}/live-state"
    call(f"stream repo-health {stream_args}")
    events_path = f"{awkward_data}/bronze_events.parquet"
    call(f"load --events {events_path} --lake {tmp_path} --load-id one --retry-pause 0")
    call(f"stream repo-health {stream_args}")
    sink_table = FolderTable(spark, f"{tmp_path}/live", HEALTH.layout)
    assert_tables_equal(
        sink_table.read(), HEALTH.open(spark, f"{tmp_path}/gold").read()
    )


def test_query_writes_result_to_output_path(spark, call, awkward_data, tmp_path):
    call(f"query bus_factor --data {awkward_data} --output {tmp_path}/result")
    assert_tables_equal(
        spark.read.parquet(f"{tmp_path}/result"), run_sql(BUS_FACTOR, awkward_data)
    )


def test_ingest_downloads_latest_dump_from_url(call, tmp_path):
    hour = dt.datetime.now(dt.UTC) - dt.timedelta(hours=5)
    (tmp_path / f"{hour:%d-%H}.gz").write_bytes(gzip.compress(b"{}\n"))
    url = tmp_path.as_uri() + "/{hour:%d-%H}.gz"
    assert call(f"ingest --url {url} --look-back 7 --bronze {tmp_path}/bronze") == 0
    assert list(tmp_path.glob(f"bronze/{hour:%Y/%m/%d/%H}/*.gz"))


@pytest.mark.parametrize(
    ("command", "shown"), [("query", "bus_factor"), ("cycle", "%Y-%m")]
)
def test_help_explains_the_arguments(capsys, command, shown):
    with pytest.raises(SystemExit):
        cli.parse_args([command, "--help"])
    assert shown in capsys.readouterr().out
