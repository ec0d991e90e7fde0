"""Predefined gold queries. Queries that write tables use a new scratch location."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from commitlake.gold import (
    branches,
    consistency,
    export,
    health,
    publishing,
    reconciliation,
)
from commitlake.gold.activity import filter_human_activity, repo_days
from commitlake.gold.publishing import BRANCHES, CONSISTENCY, HEALTH, GoldTable, Touched
from commitlake.schemas import DAY_PARTITION_COLUMNS, MONTH_PARTITION_COLUMNS
from commitlake.silver.cleaning import clean_events
from commitlake.silver.loading import insert_missing, find_missing_rows
from commitlake.silver.queries import create_silver_with_history
from commitlake.sources import datasets
from commitlake.sources.scratch import new_scratch_path

BACKFILL_FROM = dt.date(2024, 11, 10)
BACKFILL_TO = dt.date(2024, 11, 30)


def human_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver rows that feed the gold tables, with their UTC date."""
    activity = filter_human_activity(datasets.commits(spark, data_dir))
    return activity.select(
        "event_id",
        "commit_sha",
        "repo_name",
        "ref",
        "author_name",
        "author_email",
        "date",
    )


def repo_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count human commits and contributors per repository and day, before ranking or cutoffs."""
    return repo_days(filter_human_activity(datasets.commits(spark, data_dir)))


def branch_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count human commits per branch and day, before ranking, weighting or cutoffs."""
    return branches.count_daily_branch_commits(
        filter_human_activity(datasets.commits(spark, data_dir))
    )


def repo_health(
    spark: SparkSession, data_dir: str, top_n: int = health.TOP_REPOS
) -> DataFrame:
    """Publish health scores and flags for each day's top multi-contributor repositories."""
    return _publish_and_read(spark, data_dir, HEALTH, top_n=top_n)


def branch_activity(
    spark: SparkSession, data_dir: str, top_n: int = branches.TOP_BRANCHES
) -> DataFrame:
    """Publish weighted daily commit counts per branch for the top repositories."""
    return _publish_and_read(spark, data_dir, BRANCHES, top_n=top_n)


def contributor_consistency(
    spark: SparkSession,
    data_dir: str,
    top_n: int = consistency.TOP_REPOS,
    min_active_days: int = 1,
) -> DataFrame:
    """Publish monthly active days per contributor for the top repositories."""
    return _publish_and_read(
        spark, data_dir, CONSISTENCY, top_n=top_n, min_active_days=min_active_days
    )


def branch_activity_true_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unweighted branch activity, counting each commit once."""
    activity = filter_human_activity(datasets.commits(spark, data_dir))
    return branches.branch_activity(activity, weighted=False).drop(
        *DAY_PARTITION_COLUMNS
    )


def contributor_consistency_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contributor consistency with the top repositories ranked per (year, month)."""
    return consistency.compute_consistency_by_year(
        filter_human_activity(datasets.commits(spark, data_dir))
    )


def repo_health_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the health table after a load, recomputing only the days with new rows."""
    gold_root = _publish_history(spark, data_dir, HEALTH)
    commits, affected = _load_pending_events(spark, data_dir)
    publishing.refresh(commits, gold_root, affected, [HEALTH])
    stored_df = HEALTH.open(spark, gold_root).read()
    return stored_df.withColumn("refreshed", affected.activity_rows(HEALTH))


def consistency_month_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consistency table after a load, overwriting only the months with new rows."""
    gold_root = _publish_history(spark, data_dir, CONSISTENCY)
    commits, affected = _load_pending_events(spark, data_dir)
    replaced_partitions = publishing.refresh_affected_months(
        commits, gold_root, affected
    )
    stored_df = CONSISTENCY.open(spark, gold_root).read()
    return stored_df.withColumn(
        "refreshed",
        publishing.is_in_partitions(MONTH_PARTITION_COLUMNS, replaced_partitions),
    )


def branch_activity_backfill(
    spark: SparkSession,
    data_dir: str,
    start_date: dt.date = BACKFILL_FROM,
    end_date: dt.date = BACKFILL_TO,
) -> DataFrame:
    """Return the branch table after backfilling a date range inflated by duplicate loads."""
    gold_root = _publish_history(spark, data_dir, BRANCHES)
    commits = datasets.commits(spark, data_dir)
    replaced_partitions = publishing.backfill_deduplicated(
        commits, gold_root, BRANCHES, start_date, end_date
    )
    stored_df = BRANCHES.open(spark, gold_root).read()
    return stored_df.withColumn(
        "replaced",
        publishing.is_in_partitions(DAY_PARTITION_COLUMNS, replaced_partitions),
    )


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which published gold partitions are out of date once pending events are in silver."""
    history = datasets.commits(spark, data_dir)
    gold_root = new_scratch_path(spark, "gold")
    publishing.publish(history, gold_root)
    batch = clean_events(datasets.events(spark, data_dir))
    return reconciliation.reconcile(
        history.union(find_missing_rows(batch, history)), gold_root
    )


def gold_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the gold tables as sorted JSON Lines and read them back with line numbers."""
    gold_root = new_scratch_path(spark, "gold")
    export_dir = new_scratch_path(spark, "export")
    publishing.publish(datasets.commits(spark, data_dir), gold_root)
    export.export_gold(spark, gold_root, export_dir)
    return export.read_exported_lines(spark, export_dir)


def _publish_and_read(
    spark: SparkSession, data_dir: str, table: GoldTable, **options: int
) -> DataFrame:
    gold_root = _publish_history(spark, data_dir, table.with_options(**options))
    return table.in_reading_order(table.open(spark, gold_root).read())


def _publish_history(spark: SparkSession, data_dir: str, table: GoldTable) -> str:
    gold_root = new_scratch_path(spark, "gold")
    publishing.publish(datasets.commits(spark, data_dir), gold_root, [table])
    return gold_root


def _load_pending_events(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Touched]:
    silver = create_silver_with_history(spark, data_dir)
    inserted_df = insert_missing(silver, clean_events(datasets.events(spark, data_dir)))
    return silver.read(), Touched.by(inserted_df)
