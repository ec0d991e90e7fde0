"""Commit metrics: merge lead time, release lead time and propagation across repositories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.functions.events import (
    TAG_PREFIX,
    extract_after_prefix,
    on_branch,
    is_on_trunk,
)
from commitlake.functions.time import seconds_between
from commitlake.operators.filters import filter_not_null
from commitlake.operators.quantiles import exact_percentile
from commitlake.operators.sequence import Ordering, as_of_join
from commitlake.sources.scratch import materialize


def compute_merge_lead_time(commits: DataFrame) -> DataFrame:
    """Compute side-branch commit counts, merged counts and merge lead times per repository.

    Commits that appeared on the trunk first are excluded. Lead time runs from a commit's first push
    to a side branch to its first push to the trunk. The median is exact and uses the lower of the
    two middle values for an even count.
    """

    def first_seen_at(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("created_at")))

    lead_times = materialize(
        filter_not_null(commits, "repo_name", "created_at")
        .filter(on_branch())
        .groupBy("repo_name", "commit_sha")
        .agg(
            first_seen_at(~is_on_trunk()).alias("side"),
            first_seen_at(is_on_trunk()).alias("trunk"),
        )
        .filter(F.col("side") == F.least("side", "trunk"))
        .select("repo_name", seconds_between("side", "trunk").alias("lead")),
        "leads",
    )
    totals = lead_times.groupBy("repo_name").agg(
        F.count("*").alias("side_commits"),
        F.count("lead").alias("merged_commits"),
        F.max("lead").alias("max_lead_seconds"),
    )
    medians = exact_percentile(lead_times, ["repo_name"], "lead", 50)
    return totals.join(medians, "repo_name", "left").select(
        "repo_name",
        "side_commits",
        "merged_commits",
        F.col("lead").alias("median_lead_seconds"),
        "max_lead_seconds",
    )


def release_lead_time(commits: DataFrame) -> DataFrame:
    """Match each trunk commit to the first tag pushed to its repository at or after it landed.

    Ties between tags pushed at the same time are broken by the minimum tag name. Unreleased commits
    have null release columns.
    """
    valid_commits = filter_not_null(commits, "repo_name", "created_at")
    tag = extract_after_prefix("ref", TAG_PREFIX).alias("tag")
    first_pushes = materialize(
        valid_commits.filter(is_on_trunk() | F.col("ref").startswith(TAG_PREFIX))
        .groupBy(
            "repo_name",
            tag,
            F.when(is_on_trunk(), F.col("commit_sha")).alias("commit_sha"),
        )
        .agg(F.min("created_at").alias("at")),
        "arrivals",
    )
    trunk_commits = filter_not_null(first_pushes, "commit_sha").drop("tag")
    releases = (
        filter_not_null(first_pushes, "tag")
        .groupBy("repo_name", "at")
        .agg(F.min(F.struct("tag", "at")).alias("release"))
    )
    latest_first = Ordering(["repo_name"], [-F.unix_micros("at")])
    return as_of_join(
        trunk_commits, releases, latest_first, "release", inclusive=True
    ).select(
        "repo_name",
        "commit_sha",
        F.col("at").alias("landed_at"),
        "release.tag",
        F.col("release.at").alias("released_at"),
        seconds_between("at", "release.at").alias("lead_seconds"),
    )


def compute_commit_propagation(commits: DataFrame) -> DataFrame:
    """Compute shared commit counts and propagation lag per (origin, copy) repository pair.

    A commit's origin is the repository where it first appeared. Lag is the time between its first
    push to the origin and its first push to the copy: short for mirrors, long for forks that are
    rarely updated.
    """
    first_pushes = materialize(
        filter_not_null(commits, "created_at")
        .filter(F.col("repo_name") != "")
        .groupBy("commit_sha", "repo_name")
        .agg(F.min("created_at").alias("at")),
        "arrivals",
    )
    origins = materialize(
        first_pushes.groupBy("commit_sha")
        .agg(
            F.min(F.struct("at", "repo_name")).alias("origin"),
            F.count("*").alias("holders"),
        )
        .filter(F.col("holders") > 1),
        "origins",
    )
    origin_repo = F.col("origin.repo_name")
    copy_repo = F.col("repo_name")
    lag = seconds_between("origin.at", "at")
    return (
        first_pushes.join(origins, "commit_sha")
        .filter(origin_repo != copy_repo)
        .groupBy(origin_repo.alias("origin_repo"), copy_repo.alias("copy_repo"))
        .agg(
            F.count("*").alias("shared_commits"),
            F.min(lag).alias("min_lag_seconds"),
            F.avg(lag).alias("mean_lag_seconds"),
        )
    )
