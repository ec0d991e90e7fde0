"""End-to-end pipeline tests: input checks, retries and recovery from failures."""

import datetime as dt
import uuid
from dataclasses import replace
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from commitlake.gold import publishing
from commitlake.gold.reconciliation import reconcile
from commitlake.plans import stages
from commitlake.plans import lake as runs
from commitlake.schemas import EVENT_SCHEMA, LISTING_SCHEMA, RUN_SCHEMA
from commitlake.silver.loading import open_silver
from commitlake.silver.repair import repair
from commitlake.sources.dumps import BronzeStore
from commitlake.sources.ledger import Ledger
from commitlake.sources.publishers import TableSource
from commitlake.sources.tables import FolderTable
from tests.building import at, commit, dump_lines, make_df, make_payload_commit, push
from tests.comparing import read_data_files, collect_sorted_rows
from tests.stopping import Stop, inject_failure

NO_RETRY = stages.RetryPolicy(retries=0)
HOURS = ("2025-01-31 09:00", "2025-02-01 09:00")
EXPECTED_TOTALS_AFTER_BOTH_DUMPS = {
    "repo_health": [5, 10],
    "branch_activity": [5, 10],
    "contributor_consistency": [5, 5],
}


def make_team_push(event_id: str, created_at: str) -> dict:
    commits = [make_payload_commit(f"c{n}", f"p{n}") for n in range(5)]
    return push(id=event_id, created_at=created_at, commits=commits)


@pytest.fixture
def lake(tmp_path):
    return runs.Lake.under(str(tmp_path))


@pytest.fixture
def cycle(spark):
    """Return a function that runs the cycle for dump 0 or 1. Dump 1 has a late and a changed event."""
    first_dump = [make_team_push("1", "2025-01-31T09:10:00Z")]
    second_dump = [
        make_team_push(event_id, "2025-02-01T09:10:00Z") for event_id in "12"
    ]
    second_dump.append(make_team_push("3", "2025-01-31T08:00:00Z"))
    source = TableSource(
        make_df(spark, [(at(hour), at(hour)) for hour in HOURS], LISTING_SCHEMA),
        dump_lines(spark, dict(zip(HOURS, (first_dump, second_dump)))),
    )

    def run(
        dump_index: int, lake: runs.Lake, retry: stages.RetryPolicy = NO_RETRY
    ) -> None:
        runs_df = make_df(
            spark,
            [(dump_index, at(HOURS[dump_index]) + dt.timedelta(hours=2))],
            RUN_SCHEMA,
        )
        runs.run_cycle(runs_df, source, lake, retry=retry)

    return run


def read_published_totals(spark, lake) -> dict[str, list[int]]:
    """Return the sorted per-partition totals for each gold table."""
    summary_df = publishing.summarize_gold_tables(spark, lake.gold)
    return dict(
        summary_df.groupBy("gold_table")
        .agg(F.sort_array(F.collect_list("total")))
        .collect()
    )


def test_stages_raise_when_input_is_missing(spark, lake):
    Path(lake.bronze, "2025/01/31/09").mkdir(parents=True)
    with pytest.raises(stages.InputNotReadyError, match="bronze"):
        stages.run_silver(spark, lake.bronze, lake.silver)
    with pytest.raises(stages.InputNotReadyError, match="silver"):
        stages.run_gold(spark, lake.silver, lake.gold)


def test_stage_retries_once_then_raises():
    attempts = []

    def always_fail():
        attempts.append(1)
        raise Stop

    with pytest.raises(Stop):
        stages.RETRY_ONCE.run("test", always_fail)
    assert len(attempts) == 2


def test_gold_does_not_start_after_a_failed_append(spark, lake):
    events_df = make_df(spark, [push()], EVENT_SCHEMA)
    with inject_failure(FolderTable, "append"), pytest.raises(Stop):
        runs.append_and_publish(events_df, lake, "load-1")
    assert not Path(lake.gold).exists()


def test_partial_gold_publish_recovers_without_appending_again(spark, lake):
    events_df = make_df(
        spark, [make_team_push("1", "2025-01-31T09:10:00Z")], EVENT_SCHEMA
    )
    with inject_failure(FolderTable, "replace_partitions", call=2), pytest.raises(Stop):
        runs.append_and_publish(events_df, lake, "load-1", NO_RETRY)
    assert len(list(Path(lake.gold).iterdir())) == 2
    with inject_failure(stages, "publish"):
        runs.append_and_publish(events_df, lake, "load-1")
    assert read_published_totals(spark, lake) == dict.fromkeys(
        EXPECTED_TOTALS_AFTER_BOTH_DUMPS, [5]
    )


def test_rerunning_cycle_leaves_data_files_unchanged(spark, lake, cycle):
    cycle(0, lake)
    with inject_failure(runs, "insert_missing", after=True):
        cycle(1, lake, stages.RETRY_ONCE)
    files_before = read_data_files(Path(lake.gold).parent)
    cycle(1, lake)
    assert read_data_files(Path(lake.gold).parent) == files_before
    assert read_published_totals(spark, lake) == EXPECTED_TOTALS_AFTER_BOTH_DUMPS


@pytest.mark.parametrize(
    ("owner", "step"), [(runs, "refresh_from_activity"), (Ledger, "record")]
)
def test_any_later_cycle_completes_interrupted_cycle(spark, lake, cycle, owner, step):
    cycle(0, lake)
    with inject_failure(owner, step), pytest.raises(Stop):
        cycle(1, lake)
    cycle(0, lake)
    assert read_published_totals(spark, lake) == EXPECTED_TOTALS_AFTER_BOTH_DUMPS


def test_load_is_idempotent_when_interrupted_during_or_after_append(
    spark, lake, monkeypatch
):
    events_df = make_df(
        spark, [make_team_push("1", "2025-01-31T09:10:00Z")], EVENT_SCHEMA
    )
    silver = open_silver(spark, lake.silver)
    original_append = FolderTable.append
    silver.append(
        make_df(spark, [commit(event_id=1, commit_sha=sha) for sha in ("c0", "c4")])
    )
    monkeypatch.setattr(runs, "run_gold", lambda *args: None)

    def fail_mid_append(table, df):
        if table.location != lake.silver:
            return original_append(table, df)
        original_append(table, df.filter("commit_sha < 'c2'"))
        raise Stop

    with mock.patch.object(FolderTable, "append", fail_mid_append), pytest.raises(Stop):
        runs.append_and_publish(events_df, lake, "load-1")
    with inject_failure(Ledger, "record"), pytest.raises(Stop):
        runs.append_and_publish(events_df, lake, "load-1")
    runs.append_and_publish(events_df, lake, "load-1")
    assert [
        sha[1] for (sha,) in collect_sorted_rows(silver.read(), "commit_sha")
    ] == list("0012344")


def test_gold_includes_mispartitioned_and_externally_written_rows(spark, lake, cycle):
    silver = open_silver(spark, lake.silver)
    mispartitioned_rows = [
        commit("2025-02-01", year=2020),
        commit("2025-02-01", month=None, day=None),
    ]
    silver.append(make_df(spark, mispartitioned_rows))
    cycle(0, lake)
    repair(silver, in_place=True)
    silver.append(
        make_df(spark, [*mispartitioned_rows, *[commit("2024-06-01", day=20)] * 5])
    )
    cycle(1, lake)
    assert read_published_totals(spark, lake)["branch_activity"] == [5, 9, 10]
    assert set(collect_sorted_rows(reconcile(silver.read(), lake.gold), "status")) == {
        ("current",)
    }


def test_reingested_hour_is_loaded_without_scanning_unrelated_files(spark, lake, cycle):
    silver = open_silver(spark, lake.silver)
    existing_rows = [
        commit("2020-01-01", event_id=event_id, commit_sha="a1")
        for event_id in (None, 10**9)
    ]
    unrelated_rows = [
        commit("2025-01-31", event_id=n, day=30) for n in (None, 10**6, 10**12)
    ]
    silver.append(make_df(spark, existing_rows + unrelated_rows))
    cycle(0, lake)
    for path in Path(lake.silver).glob("*/*/day=30/*.parquet"):
        # Deliberately corrupt the file so that any attempt to read it fails.
        path.write_bytes(bytes(path.stat().st_size))

    reingested_events = [
        make_team_push("1", "2025-01-31T09:10:00Z"),
        *(push(id=n) for n in ("2", "x", f"{10**9}")),
    ]
    BronzeStore(spark, lake.bronze).land(
        dump_lines(spark, {HOURS[0]: reingested_events})
    )
    cycle(0, lake)
    assert collect_sorted_rows(silver.read().filter("day = 31"), "event_id") == [
        (1,)
    ] * 5 + [(2,)]
    assert read_published_totals(spark, lake)["repo_health"] == [9]


def test_silver_and_gold_support_catalog_tables(spark, lake, cycle):
    namespace = f"lake_{uuid.uuid4().hex}"
    spark.sql(f"CREATE NAMESPACE {namespace}")
    lake = replace(lake, silver=f"table:{namespace}.silver", gold=f"table:{namespace}")
    cycle(0, lake)
    cycle(1, lake)
    assert read_published_totals(spark, lake) == EXPECTED_TOTALS_AFTER_BOTH_DUMPS
    assert spark.table(f"{namespace}.silver").count() == 15
