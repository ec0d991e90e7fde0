"""Reports on repository activity and its distribution across contributors, branches and days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitlake.functions.events import on_branch
from commitlake.functions.time import day_bit, month_start
from commitlake.gold.activity import repo_days, aggregate_activity
from commitlake.operators.filters import filter_not_null
from commitlake.sources.scratch import materialize


def compute_monthly_rollup(activity: DataFrame) -> DataFrame:
    """Roll up monthly activity per repository, per owner and overall, with exact distinct counts.

    Commit counts are additive across levels. Push, contributor and day counts are not, so they are
    recomputed at each level. The input is first reduced to distinct pushes and authors per
    repository and month, and only those rows are rolled up.
    """
    month, owner, repo = group_cols = "month_start", "repo_owner", "repo_name"
    valid_activity = filter_not_null(activity, "date", owner, repo).withColumn(
        month, month_start()
    )
    distinct_cols = "event_id", "author_name"
    preaggregated = valid_activity.groupingSets(
        [[*group_cols, col] for col in distinct_cols], *group_cols, *distinct_cols
    ).agg(
        # Each commit is in both grouping sets. Count only author rows to avoid double counting.
        (F.sum("commits") * F.grouping("event_id")).alias("commits"),
        F.bit_or(day_bit()).alias("days"),
    )
    grouping_sets = [[*group_cols[:depth], *distinct_cols] for depth in (3, 2, 1)]
    deduplicated = preaggregated.groupingSets(
        grouping_sets, *group_cols, *distinct_cols
    ).agg(F.sum("commits").alias("commits"), F.bit_or("days").alias("days"))
    rollup = deduplicated.groupBy(*group_cols).agg(
        F.sum("commits").alias("commit_count"),
        F.count("event_id").alias("push_count"),
        F.count("author_name").alias("contributor_count"),
        F.bit_count(F.bit_or("days")).cast("long").alias("active_days"),
    )
    level = (
        F.when(F.isnull(owner), "all").when(F.isnull(repo), "owner").otherwise("repo")
    )
    return rollup.select(level.alias("level"), "*")


def detect_spikes(
    activity: DataFrame,
    min_commits: int = 10,
    min_lift: int = 5,
    lookback_days: int = 14,
) -> DataFrame:
    """Find days when a repository's commit count is at least `min_lift` times its trailing mean.

    Days without commits count as zero. `lift` is the ratio of the day's commits to that mean, or
    null if the lookback window has no commits.
    """
    repo_window = Window.partitionBy("repo_name").orderBy(F.unix_date("date"))
    trailing_sum = F.sum("commit_count").over(
        repo_window.rangeBetween(-lookback_days, -1)
    )
    commits = F.col("commit_count")
    prior_commits = F.col("prior_commits")
    return (
        repo_days(filter_not_null(activity, "repo_name"))
        .withColumn("prior_commits", F.zeroifnull(trailing_sum))
        .filter(
            (commits >= min_commits)
            & (commits * lookback_days >= prior_commits * min_lift)
        )
        .withColumn("lift", F.try_divide(commits * lookback_days, prior_commits))
        .select(
            "repo_name",
            "date",
            "commit_count",
            "prior_commits",
            "lift",
            "contributor_count",
        )
    )


def bus_factor(activity: DataFrame) -> DataFrame:
    """Count the fewest contributors who together authored over half of each repository's commits.

    Contributors with the same commit count are grouped into a tier. A repository with n commits
    has fewer than sqrt(2n) tiers, so window partitions stay small regardless of contributor count.
    """
    tiers = (
        aggregate_activity(
            filter_not_null(activity, "repo_name"), "repo_name", "author_name"
        )
        .groupBy("repo_name", "commits")
        .agg(F.count("*").alias("people"), F.min("author_name").alias("first_name"))
        .withColumn("tier_commits", F.col("commits") * F.col("people"))
    )
    repo_window = Window.partitionBy("repo_name")
    higher_tier_commits = F.sum("tier_commits").over(
        repo_window.orderBy(F.desc("commits"))
    ) - F.col("tier_commits")
    majority = F.shiftright(F.sum("tier_commits").over(repo_window), 1) + 1
    required_contributors = F.ceil(
        F.greatest(majority - higher_tier_commits, F.lit(0)) / F.col("commits")
    )
    return (
        tiers.withColumn("needed", F.least(required_contributors, "people"))
        .groupBy("repo_name")
        .agg(
            F.sum("tier_commits").alias("commit_count"),
            F.sum("people").alias("contributor_count"),
            F.sum("needed").alias("bus_factor"),
            F.max_by("first_name", "commits").alias("top_contributor"),
            (F.max("commits") / F.sum("tier_commits")).alias("top_share"),
        )
    )


def compute_branch_spread(activity: DataFrame) -> DataFrame:
    """Summarize the distribution of each repository's monthly commits across branches.

    `effective_branches` is the inverse Herfindahl-Hirschman index: the number of equally active
    branches that would give the same concentration.
    """
    group_cols = ["repo_name", "month_start"]
    branch_rows = filter_not_null(activity, "repo_name", "date").filter(on_branch())
    monthly_activity = aggregate_activity(
        branch_rows.withColumn("month_start", month_start()),
        *group_cols,
        "ref",
        "author_name"
    )
    monthly_activity = materialize(monthly_activity, "branch-work")

    commits = F.col("commits")
    total = F.sum("commits")
    branch_stats = (
        aggregate_activity(monthly_activity, *group_cols, "ref")
        .groupBy(*group_cols)
        .agg(
            total.alias("commit_count"),
            F.count("*").alias("branch_count"),
            F.min(F.struct(-commits, "ref"))["ref"].alias("top_branch"),
            (F.max(commits) / total).alias("top_share"),
            (_square_as_double(total) / F.sum(_square_as_double(commits))).alias(
                "effective_branches"
            ),
        )
    )
    author_stats = (
        monthly_activity.groupBy(*group_cols, "author_name")
        .agg(F.count("*").alias("branches"))
        .groupBy(*group_cols)
        .agg(F.count_if(F.col("branches") > 1).alias("multi_branch_contributors"))
    )
    return branch_stats.join(author_stats, group_cols)


def _square_as_double(count: Column) -> Column:
    """Square a count as a double to avoid 64-bit integer overflow on large repositories."""
    return count.cast("double") * count
