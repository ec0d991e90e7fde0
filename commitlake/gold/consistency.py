"""Contributor consistency: monthly active days per contributor in the top repositories."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.operators.filters import filter_not_null
from commitlake.operators.ranking import MAX_WINDOW_GROUP_LIMIT, top_n_per_group
from commitlake.schemas import MONTH_PARTITION_COLUMNS, INT, LONG, STRING, record
from commitlake.sources.scratch import materialize
from commitlake.sources.tables import TableLayout

TOP_REPOS = 20

# Minimum active days per month for each consistency level.
HIGH_CONSISTENCY_MIN_DAYS = 15
MODERATE_CONSISTENCY_MIN_DAYS = 7

CONTRIBUTOR_CONSISTENCY = TableLayout(
    record(
        repo_name=STRING,
        contributor=STRING,
        contributor_email=STRING,
        year=INT,
        month=INT,
        active_days=LONG,
        consistency_level=STRING,
    ),
    MONTH_PARTITION_COLUMNS,
)

AUTHOR_TO_CONTRIBUTOR_COLUMNS = {
    "author_name": "contributor",
    "author_email": "contributor_email",
}


def consistency_level(active_days: Column) -> Column:
    """Classify a monthly active day count as `high`, `moderate` or `low`."""
    return (
        F.when(active_days >= HIGH_CONSISTENCY_MIN_DAYS, "high")
        .when(active_days >= MODERATE_CONSISTENCY_MIN_DAYS, "moderate")
        .otherwise("low")
    )


def contributor_consistency(
    activity: DataFrame, top_n: int = TOP_REPOS, min_active_days: int = 1
) -> DataFrame:
    """Build the contributor consistency table.

    Top repositories are ranked per month number, aggregated across all years.
    Use `compute_consistency_by_year` to rank each year separately.
    """
    df = _compute_top_repo_consistency(activity, ["month"], top_n, min_active_days)
    return df.select(*CONTRIBUTOR_CONSISTENCY.schema.names)


def compute_consistency_by_year(
    activity: DataFrame, top_n: int = TOP_REPOS, min_active_days: int = 1
) -> DataFrame:
    """Compute consistency for the top repositories per (year, month), with rank and commit count."""
    df = _compute_top_repo_consistency(
        filter_not_null(activity, "repo_name"),
        MONTH_PARTITION_COLUMNS,
        top_n,
        min_active_days,
    )
    return df.select(
        *CONTRIBUTOR_CONSISTENCY.schema.names, "repo_rank", "repo_commit_count"
    )


def _compute_top_repo_consistency(
    activity: DataFrame, period_columns: Sequence[str], top_n: int, min_active_days: int
) -> DataFrame:
    """Compute consistency, selecting the top repositories first to shuffle only their contributors."""
    repo_totals = (
        filter_not_null(activity, *period_columns)
        .groupBy(*period_columns, "repo_name")
        .agg(F.sum("commits").alias("repo_commit_count"))
    )
    order_by = [F.desc("repo_commit_count"), "repo_name"]
    top_repos = top_n_per_group(
        repo_totals, period_columns, order_by, top_n, "repo_rank"
    )
    # At most `top_n` rows per month: broadcast if small, else materialize so Spark knows the size.
    top_repos = (
        F.broadcast(top_repos)
        if top_n <= MAX_WINDOW_GROUP_LIMIT
        else materialize(top_repos, "top-repos")
    )
    return (
        activity.join(top_repos, [*period_columns, "repo_name"])
        .groupBy(
            *MONTH_PARTITION_COLUMNS,
            "repo_name",
            "repo_rank",
            "repo_commit_count",
            *AUTHOR_TO_CONTRIBUTOR_COLUMNS
        )
        .agg(F.count_distinct("date").alias("active_days"))
        .filter(F.col("active_days") >= min_active_days)
        .withColumn("consistency_level", consistency_level(F.col("active_days")))
        .withColumnsRenamed(AUTHOR_TO_CONTRIBUTOR_COLUMNS)
    )
