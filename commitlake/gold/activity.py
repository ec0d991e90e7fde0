"""Human commit activity, the shared input of the gold tables and most reports.

An activity DataFrame has some or all of the silver columns, plus the UTC `date` and `commits`,
the number of silver rows that each row represents. Summing `commits` therefore gives the same
result on row-level and pre-aggregated data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.functions.authors import is_human
from commitlake.functions.time import utc_date
from commitlake.operators.filters import filter_not_null
from commitlake.sources.scratch import materialize

GOLD_GRAIN = (
    "date",
    "year",
    "month",
    "repo_name",
    "ref",
    "author_name",
    "author_email",
)


def filter_human_activity(
    commits: DataFrame, *required: str, human_filter: Column | None = None
) -> DataFrame:
    """Return the human-authored silver rows that are non-null in every `required` column.

    `human_filter` overrides the default predicate, `is_human()`.
    """
    human_commits = filter_not_null(commits, *required).filter(
        is_human() if human_filter is None else human_filter
    )
    return human_commits.withColumns({"date": utc_date(), "commits": F.lit(1)})


def aggregate_activity(activity: DataFrame, *group_cols: str) -> DataFrame:
    """Sum `commits`, grouped by the given columns."""
    return activity.groupBy(*group_cols).agg(F.sum("commits").alias("commits"))


def materialize_human_activity(commits: DataFrame) -> DataFrame:
    """Materialize the human activity columns that gold needs, so silver is scanned only once.

    Rows are not aggregated here, as each table pre-aggregates by a narrower key before its shuffle.
    """
    return materialize(
        filter_human_activity(commits).select(*GOLD_GRAIN, "commits"), "activity"
    )


def repo_days(activity: DataFrame) -> DataFrame:
    """Count commits and distinct author names per repository and date."""
    return (
        filter_not_null(activity, "date")
        .groupBy("date", "repo_name")
        .agg(
            F.sum("commits").alias("commit_count"),
            F.count_distinct("author_name").alias("contributor_count"),
        )
    )
