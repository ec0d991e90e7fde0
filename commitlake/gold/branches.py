"""Branch activity: daily commits per branch for the repositories with the most active branches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.functions.time import date_parts
from commitlake.operators.filters import filter_not_null
from commitlake.operators.ranking import top_n_per_group
from commitlake.operators.sequence import Ordering, with_tile
from commitlake.schemas import DAY_PARTITION_COLUMNS, DATE, INT, LONG, STRING, record
from commitlake.sources.tables import TableLayout

TOP_BRANCHES = 100
MIN_COMMITS = 5

# Inclusive percentile bounds for flagging a branch as moderate.
MODERATE_FROM = 25
MODERATE_TO = 75

BRANCH_ACTIVITY = TableLayout(
    record(
        repo_name=STRING,
        branch=STRING,
        date=DATE,
        commit_count=LONG,
        percentile=INT,
        activity_flag=STRING,
        year=INT,
        month=INT,
        day=INT,
    ),
    DAY_PARTITION_COLUMNS,
)


def count_daily_branch_commits(activity: DataFrame) -> DataFrame:
    """Count commits per repository, branch and date."""
    return (
        filter_not_null(activity, "date")
        .groupBy("date", "repo_name", F.col("ref").alias("branch"))
        .agg(F.sum("commits").alias("commit_count"))
    )


def branch_activity(
    activity: DataFrame,
    top_n: int = TOP_BRANCHES,
    min_commits: int = MIN_COMMITS,
    weighted: bool = True,
) -> DataFrame:
    """Build the branch activity table for repositories with a branch in the daily top `top_n`.

    If `weighted`, as in the published table, each branch's commit count is multiplied by the number
    of branches its repository has in the top N. Otherwise, each commit counts once.
    """
    counts = _filter_top_repo_branches(count_daily_branch_commits(activity), top_n)
    if weighted:
        counts = counts.withColumn(
            "commit_count", F.col("commit_count") * F.col("places")
        )
    eligible_branches = counts.drop("places").filter(
        F.col("commit_count") >= min_commits
    )

    commit_count_order = Ordering(["date"], ["commit_count", "repo_name", "branch"])
    percentile = F.col("percentile")
    activity_flag = (
        F.when(percentile < MODERATE_FROM, "inactive")
        .when(percentile <= MODERATE_TO, "moderate")
        .otherwise("active")
    )
    return (
        with_tile(eligible_branches, commit_count_order, 100, "percentile")
        .withColumns({"activity_flag": activity_flag, **date_parts()})
        .select(*BRANCH_ACTIVITY.schema.names)
    )


def _filter_top_repo_branches(counts: DataFrame, top_n: int) -> DataFrame:
    """Keep all branches of non-null repos in the daily top N; `places` counts their top-N entries."""
    order = [F.desc("commit_count"), "repo_name", "branch"]
    top_repos = (
        filter_not_null(top_n_per_group(counts, ["date"], order, top_n), "repo_name")
        .groupBy(F.col("date").alias("top_date"), F.col("repo_name").alias("top_repo"))
        .agg(F.count("*").alias("places"))
    )
    # A plain `==` would add a not-null filter to one of the two uses of `counts`, preventing
    # shuffle reuse and making Spark scan silver twice.
    join_condition = [
        F.col("date") == F.col("top_date"),
        F.col("repo_name").eqNullSafe(F.col("top_repo")),
    ]
    return counts.join(top_repos, join_condition).drop("top_date", "top_repo")
