"""Predefined queries on branch, commit and repository name history."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from commitlake.history import commits, lifecycle, pushes
from commitlake.sources import datasets

STALE_BEFORE = dt.datetime(2025, 1, 25, tzinfo=dt.UTC)


def push_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pushes that do not continue from their branch's previous head."""
    return pushes.find_chain_breaks(
        pushes.build_push_sequence(datasets.commits(spark, data_dir))
    )


def push_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each push's parent, root and depth on its branch."""
    return pushes.compute_push_ancestry(
        pushes.build_push_sequence(datasets.commits(spark, data_dir))
    )


def merge_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute side-branch commit counts and lead times to the main branch per repository."""
    return commits.compute_merge_lead_time(datasets.commits(spark, data_dir))


def release_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each main-branch commit to the next tag pushed to its repository."""
    return commits.release_lead_time(datasets.commits(spark, data_dir))


def commit_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how commits propagate from their origin repository to forks and mirrors."""
    return commits.compute_commit_propagation(datasets.commits(spark, data_dir))


def branch_lifecycle(
    spark: SparkSession, data_dir: str, stale_before: dt.datetime = STALE_BEFORE
) -> DataFrame:
    """Summarize each branch's creation, pushes and deletion, and whether it is stale."""
    return lifecycle.compute_branch_lifecycle(
        datasets.events(spark, data_dir), stale_before
    )


def repo_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity intervals of each repository's names across renames and transfers."""
    return lifecycle.build_repo_name_history(datasets.events(spark, data_dir))
