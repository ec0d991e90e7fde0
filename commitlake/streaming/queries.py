"""Queries that run each streaming job over stored data and write to a new scratch table."""

import math
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from commitlake.bronze.queries import create_empty_bronze_store
from commitlake.schemas import STRING, record
from commitlake.sources import datasets
from commitlake.sources.dumps import distinct_hours
from commitlake.sources.scratch import new_scratch_path
from commitlake.streaming.consistency import ContributorConsistency
from commitlake.streaming.daily import (
    BranchCounts,
    EventVolume,
    RepoHealth,
    TrendingRepos,
)
from commitlake.streaming.feeds import DEFAULT_NUM_BATCHES, replay_as_stream
from commitlake.streaming.first_push import BranchFirstPush
from commitlake.streaming.job import StreamJob
from commitlake.streaming.sessions import PushSessions
from commitlake.streaming.silence import RepoSilence
from commitlake.streaming.silver_load import SilverLoad

_COMMIT_AUTHORS = datasets.commits.only(
    "created_at", "repo_name", "author_name", "author_email"
)
_EVENTS_WITHOUT_COMMITS = datasets.events.only(
    "id", "type", "actor", "repo", "created_at", "dump_hour", payload=record(ref=STRING)
)


def silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver table, restarting the stream after each batch of hourly dumps is ingested."""
    lines_df = datasets.lines(spark, data_dir)
    bronze_store = create_empty_bronze_store(spark)
    job = _create_job(spark, SilverLoad)
    hours = sorted(distinct_hours(lines_df))
    for batch_hours in batched(
        hours, max(1, math.ceil(len(hours) / DEFAULT_NUM_BATCHES))
    ):
        bronze_store.land(lines_df, batch_hours)
        job.start(bronze_store.stream()).awaitTermination()
    return job.result()


def repo_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily repository health table incrementally from a stream of silver rows."""
    return _run_backfill(spark, data_dir, RepoHealth, _COMMIT_AUTHORS)


def contributor_consistency_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly active days and consistency level per contributor for all repositories."""
    return _run_backfill(spark, data_dir, ContributorConsistency, _COMMIT_AUTHORS)


def repo_silence_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inactivity alerts for repositories with no human commit for more than seven days."""
    return _run_backfill(spark, data_dir, RepoSilence, _COMMIT_AUTHORS)


def branch_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily commits per branch from raw events, deduplicating redeliveries."""
    return _run_backfill(spark, data_dir, BranchCounts, datasets.events)


def event_volume_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, redeliveries and late arrivals per hour and event type."""
    return _run_backfill(spark, data_dir, EventVolume, _EVENTS_WITHOUT_COMMITS)


def trending_repos_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten repositories by distinct accounts in each six-hour sliding window."""
    return _run_backfill(spark, data_dir, TrendingRepos, _EVENTS_WITHOUT_COMMITS)


def push_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize push events by account."""
    return _run_backfill(spark, data_dir, PushSessions, _EVENTS_WITHOUT_COMMITS)


def branch_first_push_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch creation with its first-hour push count and first push time, if any."""
    return _run_backfill(spark, data_dir, BranchFirstPush, _EVENTS_WITHOUT_COMMITS)


def _create_job(spark: SparkSession, job_cls: type[StreamJob]) -> StreamJob:
    root = new_scratch_path(spark, "stream")
    return job_cls(spark, f"{root}/table", f"{root}/state")


def _run_backfill(
    spark: SparkSession,
    data_dir: str,
    job_cls: type[StreamJob],
    table: datasets.InputTable,
) -> DataFrame:
    return _create_job(spark, job_cls).catch_up(
        replay_as_stream(spark, table, data_dir)
    )
