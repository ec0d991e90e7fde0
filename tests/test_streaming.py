"""Streaming jobs produce the same table regardless of arrival order or point of failure."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from commitlake.gold.activity import filter_human_activity
from commitlake.gold.health import repo_health
from commitlake.schemas import DELIVERED_EVENT_SCHEMA, SILVER_COMMIT_SCHEMA
from commitlake.silver.compaction import compact
from commitlake.silver.loading import open_silver
from commitlake.silver.repair import repair
from commitlake.sources import changelog, datasets
from commitlake.sources.dumps import BronzeStore
from commitlake.streaming import sql
from commitlake.streaming.consistency import ContributorConsistency
from commitlake.streaming.daily import (
    BranchCounts,
    EventVolume,
    RepoHealth,
    TrendingRepos,
)
from commitlake.streaming.feeds import replay_as_stream
from commitlake.streaming.first_push import BranchFirstPush
from commitlake.streaming.sessions import PushSessions
from commitlake.streaming.silence import RepoSilence
from commitlake.streaming.silver_load import SilverLoad
from tests.building import at, commit, dump_lines, make_df, push
from tests.comparing import (
    assert_tables_equal,
    read_data_files,
    sort_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.stopping import inject_failure


@pytest.fixture
def new_job(spark, tmp_path):
    return lambda job_class: job_class(
        spark, str(tmp_path / "table"), str(tmp_path / "state")
    )


def submit_batch(job, batch_id: int, *rows: dict) -> None:
    """Run the job on one micro-batch of events or silver rows."""
    schema = DELIVERED_EVENT_SCHEMA if "payload" in rows[0] else SILVER_COMMIT_SCHEMA
    job.apply(job.select(make_df(job.spark, rows, schema)), batch_id)


@pytest.mark.parametrize(
    ("kind", "load", "statement"),
    [
        pytest.param(job_class, dataset, reference_sql, id=job_class.__name__)
        for job_class, dataset, reference_sql in (
            (RepoHealth, datasets.commits, sql.REPO_HEALTH_STREAM),
            (
                ContributorConsistency,
                datasets.commits,
                sql.CONTRIBUTOR_CONSISTENCY_STREAM,
            ),
            (RepoSilence, datasets.commits, sql.REPO_SILENCE_STREAM),
            (BranchCounts, datasets.events, sql.BRANCH_COUNTS_STREAM),
            (EventVolume, datasets.events, sql.EVENT_VOLUME_STREAM),
            (TrendingRepos, datasets.events, sql.TRENDING_REPOS_STREAM),
            (PushSessions, datasets.events, sql.PUSH_SESSIONS_STREAM),
            (BranchFirstPush, datasets.events, sql.BRANCH_FIRST_PUSH_STREAM),
        )
    ],
)
def test_stream_matches_sql_with_out_of_order_rows_and_empty_or_retried_batches(
    spark, awkward_data, tmp_path, monkeypatch, new_job, kind, load, statement
):
    monkeypatch.setattr(changelog, "MAX_WRITES", 3)
    source_df = load(spark, awkward_data)
    feed_path = str(tmp_path / "feed")
    for bucket in (-1, 0, 1, 2):
        in_bucket = (
            F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(3)) == bucket
        )
        source_df.filter(in_bucket).coalesce(1).write.mode("append").parquet(feed_path)
    stream = (
        spark.readStream.schema(source_df.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(feed_path)
    )
    with inject_failure(kind, "apply", call=3, after=True):
        with pytest.raises(StreamingQueryException, match="Stop"):
            new_job(kind).catch_up(stream)
    assert_tables_equal(
        new_job(kind).catch_up(stream), run_sql(statement, awkward_data)
    )


@pytest.mark.parametrize("files", [1, 7])
def test_replay_delivers_all_rows_across_multiple_batches(
    spark, awkward_data, tmp_path, files
):
    commits_df = datasets.commits(spark, awkward_data)
    batches = []
    commits_df.repartition(files).write.parquet(datasets.commits.path(str(tmp_path)))
    writer = replay_as_stream(
        spark, datasets.commits, str(tmp_path)
    ).writeStream.trigger(availableNow=True)
    writer = writer.foreachBatch(
        lambda batch_df, _: batches.append(collect_sorted_rows(batch_df))
    )
    writer.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()
    assert len(batches) == 3
    assert sort_rows(row for batch in batches for row in batch) == collect_sorted_rows(
        commits_df
    )


def test_silver_load_keeps_record_from_earliest_dump_and_reads_each_file_once(
    spark, tmp_path, new_job
):
    store = BronzeStore(spark, str(tmp_path / "bronze"))
    original = push(id="1", repo_name="z/first")
    duplicate = push(id="1", repo_name="a/later")
    # The truncated JSON line is synthetic test data.
    dumps = {"2025-01-31 09:00": [original, '{"id":'], "2025-01-31 10:00": [duplicate]}
    store.land(dump_lines(spark, dumps))
    with inject_failure(SilverLoad, "apply", after=True), pytest.raises(
        StreamingQueryException
    ):
        new_job(SilverLoad).catch_up(store.stream())
    new_job(SilverLoad).catch_up(store.stream())

    for processed_file in Path(store.root).rglob("*.gz"):
        processed_file.write_bytes(b"no longer gzip")
    late_event = push(id="2", repo_name="b/late", created_at="2020-01-01T00:00:00Z")
    store.land(dump_lines(spark, {"2025-06-01 00:00": [duplicate, late_event]}))
    for new_file in Path(store.root).glob("2025/06/**/*.gz"):
        os.utime(new_file, (1, 1))
    silver_df = new_job(SilverLoad).catch_up(store.stream())
    assert collect_sorted_rows(silver_df, "event_id", "repo_name") == [
        (1, "z/first"),
        (2, "b/late"),
    ]


def test_repo_health_rewrites_only_date_partitions_in_batch(new_job, tmp_path):
    job = new_job(RepoHealth)
    first_day_partition = tmp_path / "table/year=2025/month=1/day=1"
    submit_batch(
        job,
        0,
        *(commit(f"2025-01-0{day}", author_name=name) for day in "12" for name in "ab"),
    )
    files_before = read_data_files(first_day_partition)
    submit_batch(job, 1, *(commit("2025-01-02", repo_name="solo/x") for _ in range(4)))
    assert collect_sorted_rows(job.result(), "day", "max_commits") == [(1, 2), (2, 4)]
    assert files_before and read_data_files(first_day_partition) == files_before


def test_repo_health_matches_silver_after_compaction_and_repair(
    spark, new_job, tmp_path
):
    silver = open_silver(spark, str(tmp_path / "silver"))
    commit_a, commit_b = (commit("2025-01-01", author_name=name) for name in "ab")
    duplicates = [
        row | {"created_at": at("2025-01-02"), "day": 2} for row in (commit_a, commit_b)
    ]

    def catch_up_and_get_commit_counts() -> list[int]:
        health_df = new_job(RepoHealth).catch_up(
            RepoHealth.feed(spark, silver.location)
        )
        assert_tables_equal(
            health_df, repo_health(filter_human_activity(silver.read()))
        )
        return [
            count for _, count in collect_sorted_rows(health_df, "day", "commit_count")
        ]

    silver.append(make_df(spark, [commit_a, commit_b]))
    silver.append(make_df(spark, [commit_a, *duplicates]))
    assert catch_up_and_get_commit_counts() == [3, 2]
    assert compact(silver) and catch_up_and_get_commit_counts() == [3, 2]
    repair(silver)
    with inject_failure(RepoHealth, "_replace"), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        catch_up_and_get_commit_counts()
    assert catch_up_and_get_commit_counts() == [2]


def test_reingested_hour_replaces_previous_deliveries(spark, new_job, tmp_path):
    store = BronzeStore(spark, str(tmp_path / "bronze"))
    events = [push(), push(), push()]

    def ingest_and_get_volume(lines: list[dict]) -> list[tuple]:
        store.land(dump_lines(spark, {"2025-01-31 09:00": lines}))
        volume_df = new_job(EventVolume).catch_up(EventVolume.feed(spark, store.root))
        return collect_sorted_rows(volume_df, "deliveries", "events")

    assert (
        ingest_and_get_volume(events[:2])
        == ingest_and_get_volume(events[:2])
        == [(2, 2)]
    )
    assert ingest_and_get_volume([events[2]] * 3) == [(3, 1)]


@pytest.mark.parametrize(
    "kind",
    [RepoHealth, ContributorConsistency, RepoSilence]
    + [BranchCounts, EventVolume, TrendingRepos, BranchFirstPush],
)
def test_single_row_batch_does_not_rewrite_other_keys(new_job, tmp_path, kind):
    def make_row(key: str, author: str = "Ann") -> dict:
        if kind.feed is RepoHealth.feed:
            return commit(f"2025-01-1{len(author)}", repo_name=key, author_name=author)
        event_types = {EventVolume: key, BranchFirstPush: "CreateEvent"}
        return push(f"refs/heads/{key}", key, type=event_types.get(kind, "PushEvent"))

    job = new_job(kind)
    submit_batch(job, 0, *(make_row(f"key{i}") for i in range(300)))
    files_before = read_data_files(tmp_path)
    submit_batch(job, 1, make_row("key7", "Bo"))
    files_after = read_data_files(tmp_path)
    assert files_before.items() < files_after.items()
    assert (
        sum(
            pq.read_metadata(tmp_path / name).num_rows
            for name in files_after.keys() - files_before
        )
        <= 7
    )


def test_late_push_merges_two_sessions_across_midnight(new_job):
    job = new_job(PushSessions)
    submit_batch(
        job,
        0,
        push(created_at="2025-01-31T23:40:00Z"),
        push(created_at="2025-02-01T00:40:00Z"),
    )
    assert job.result().count() == 2
    submit_batch(job, 1, push(created_at="2025-02-01T00:10:00Z", repo_name="b/b"))
    assert collect_sorted_rows(job.result()) == [
        (1, at("2025-01-31 23:40"), at("2025-02-01 00:40"), 3, 2)
    ]


def test_next_day_push_matches_branch_creation_from_earlier_batch(new_job):
    job = new_job(BranchFirstPush)
    submit_batch(
        job, 0, push("main", type="CreateEvent", created_at="2025-01-31T23:30:00Z")
    )
    assert collect_sorted_rows(job.result(), "push_count", "first_push_at") == [
        (0, None)
    ]
    submit_batch(
        job,
        1,
        push(created_at="2025-02-01T00:30:00Z"),
        push(created_at="2025-02-01T00:30:01Z"),
    )
    assert collect_sorted_rows(job.result(), "push_count", "first_push_at") == [
        (1, at("2025-02-01 00:30"))
    ]


def test_inactivity_alert_is_opened_closed_shortened_and_retracted(new_job):
    job = new_job(RepoSilence)

    def submit_and_get_alerts(batch_id, created_at, repo="acme/app"):
        submit_batch(job, batch_id, commit(created_at, repo_name=repo))
        return [
            row[1:] for row in collect_sorted_rows(job.result()) if row[0] == "acme/app"
        ]

    assert submit_and_get_alerts(0, "2025-01-01") == []
    assert submit_and_get_alerts(1, "2025-01-08", "other/x") == []
    assert submit_and_get_alerts(2, "2025-01-08 00:00:01", "other/x") == [
        (at("2025-01-01"), None)
    ]
    assert submit_and_get_alerts(3, "2025-01-14") == [
        (at("2025-01-01"), at("2025-01-14"))
    ]
    assert submit_and_get_alerts(4, "2025-01-10") == [
        (at("2025-01-01"), at("2025-01-10"))
    ]
    assert submit_and_get_alerts(5, "2025-01-05") == []
