"""Predefined reports on the silver commit history."""

from pyspark.sql import DataFrame, SparkSession

from commitlake.analytics import (
    automation,
    contributors,
    estimates,
    rankings,
    repositories,
)
from commitlake.gold.activity import filter_human_activity, materialize_human_activity
from commitlake.gold.branches import branch_activity
from commitlake.gold.consistency import contributor_consistency
from commitlake.gold.health import repo_health
from commitlake.sources import datasets
from commitlake.sources.scratch import new_scratch_path
from commitlake.sources.tables import FolderTable


def repo_health_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-day repository health, which is less noisy than the daily score."""
    return rankings.compute_rolling_health(_activity(spark, data_dir))


def health_rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report day-over-day entries, exits and rank changes in the repository health ranking."""
    return rankings.compute_rank_changes(repo_health(_activity(spark, data_dir)))


def repo_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the three gold tables into one row per repository and month."""
    activity = materialize_human_activity(datasets.commits(spark, data_dir))
    return rankings.build_scorecard(
        repo_health(activity),
        branch_activity(activity),
        contributor_consistency(activity),
    )


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly human activity per repository, per owner and overall."""
    return repositories.compute_monthly_rollup(_activity(spark, data_dir))


def activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a repository's commit count spikes above its trailing average."""
    return repositories.detect_spikes(_activity(spark, data_dir))


def bus_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fewest contributors who account for most of each repository's commits."""
    return repositories.bus_factor(_activity(spark, data_dir))


def branch_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of each repository's monthly commits across branches."""
    return repositories.compute_branch_spread(_activity(spark, data_dir))


def consistency_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month contributor transitions between consistency levels."""
    return contributors.count_consistency_transitions(_activity(spark, data_dir))


def contributor_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contributor's streaks of consecutive active days and longest gap."""
    return contributors.compute_contributor_streaks(_activity(spark, data_dir))


def contributor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for weekly cohorts of new contributors."""
    return contributors.retention(_activity(spark, data_dir))


def contributor_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and churned contributors per repository and week."""
    return contributors.turnover(_activity(spark, data_dir))


def automation_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repository's monthly share of automated activity, which gold tables exclude."""
    return automation.automation_share(datasets.commits(spark, data_dir))


def bot_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List authors that the bot filter likely misclassifies."""
    return automation.audit_bot_filter(datasets.commits(spark, data_dir))


def commit_message_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily message length statistics for human and automated commits."""
    return automation.compute_message_length_stats(datasets.commits(spark, data_dir))


def repo_health_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily health ranking with approximate contributor counts."""
    return estimates.estimate_repo_health(_activity(spark, data_dir))


def active_contributors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 1-, 7- and 28-day active contributors from stored daily sketches."""
    sketch_table = FolderTable(
        spark, new_scratch_path(spark, "sketches"), estimates.DAILY_SKETCHES
    )
    sketch_table.replace_partitions(
        estimates.build_daily_sketches(_activity(spark, data_dir))
    )
    return estimates.estimate_active_contributors(sketch_table.read())


def branch_thresholds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily commit thresholds between inactive, moderate and active branches."""
    return estimates.estimate_branch_thresholds(_activity(spark, data_dir))


def heavy_repos_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each week's heavy-hitter repositories by approximate commit count."""
    return estimates.find_heavy_hitter_repos(datasets.commits(spark, data_dir))


def _activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_human_activity(datasets.commits(spark, data_dir))
