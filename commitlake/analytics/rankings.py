"""Reports derived from the gold rankings."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitlake.gold.activity import aggregate_activity
from commitlake.gold.health import TOP_REPOS, rank_health
from commitlake.operators.filters import filter_not_null
from commitlake.schemas import MONTH_PARTITION_COLUMNS
from commitlake.sources.scratch import materialize


def compute_rolling_health(
    activity: DataFrame, window_days: int = 7, top_n: int = TOP_REPOS
) -> DataFrame:
    """Rank repository health over the `window_days` calendar days ending on each active date.

    An author's daily row adds to the contributor count only in windows that end before their next
    active day. Each author is therefore counted once per window, which turns the distinct count
    into a sum that supports partial aggregation.
    """
    valid_activity = filter_not_null(activity, "repo_name", "date")
    daily = aggregate_activity(valid_activity, "repo_name", "author_name", "date")
    next_date = F.lead("date").over(
        Window.partitionBy("repo_name", "author_name").orderBy("date")
    )
    offset = F.col("offset")
    rolling_counts = materialize(
        daily.withColumn(
            "stands_for", F.coalesce(F.datediff(next_date, "date"), F.lit(window_days))
        )
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))))
        .groupBy(F.date_add("date", offset).alias("date"), "repo_name")
        .agg(
            F.sum("commits").alias("commit_count"),
            F.count_if(offset < F.col("stands_for")).alias("contributor_count"),
            F.bool_or(offset == 0).alias("is_active"),
        ),
        "windows",
    )
    active_dates = rolling_counts.filter("is_active").select("date").distinct()
    ranked = rank_health(rolling_counts, top_n).join(active_dates, "date")
    count_cols = ("commit_count", "contributor_count")
    return ranked.select(
        "date", "rank", "repo_name", *count_cols, "health_score", "health_flag"
    )


def compute_rank_changes(health: DataFrame) -> DataFrame:
    """Compute the day-over-day change in each repository's health rank.

    A date is reported only if both it and the previous day are in the health table.
    """

    def get_value(column: str, days_ago: int) -> Column:
        return F.max(F.when(F.col("days_ago") == days_ago, F.col(column)))

    rank_pairs = (
        filter_not_null(health, "repo_name")
        .withColumn("days_ago", F.explode(F.lit([0, 1])))
        .groupBy(F.date_add("date", "days_ago").alias("date"), "repo_name")
        .agg(
            get_value("rank", 0).alias("rank"),
            get_value("rank", 1).alias("previous_rank"),
            get_value("health_flag", 0).alias("health_flag"),
            get_value("health_flag", 1).alias("previous_flag"),
        )
    )
    rank = F.col("rank")
    previous_rank = F.col("previous_rank")
    window = Window.partitionBy("date")
    has_both_days = (F.count(rank).over(window) > 0) & (
        F.count(previous_rank).over(window) > 0
    )
    movement = (
        F.when(previous_rank.isNull(), "entered")
        .when(rank.isNull(), "left")
        .when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .otherwise("same")
    )
    return filter_not_null(
        rank_pairs.withColumn("movement", F.when(has_both_days, movement)), "movement"
    )


def build_scorecard(
    health: DataFrame, branches: DataFrame, consistency: DataFrame
) -> DataFrame:
    """Combine the three gold tables into one row per repository and month.

    The tables are unioned rather than joined to avoid join fan-out.
    """
    group_cols = ["repo_name", *MONTH_PARTITION_COLUMNS]
    gold_tables = (
        health.select(*group_cols, "rank", "health_score", "health_flag"),
        branches.select(*group_cols, "branch", "activity_flag"),
        consistency.select(*group_cols, "consistency_level"),
    )
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), gold_tables
    )
    return (
        filter_not_null(unioned, "repo_name", "year")
        .groupBy(*group_cols)
        .agg(
            F.count("rank").alias("ranked_days"),
            F.min("rank").alias("best_rank"),
            F.avg("health_score").alias("mean_health_score"),
            F.count_if(F.col("health_flag") == "risky").alias("risky_days"),
            F.count_distinct("branch").alias("branches"),
            F.count_if(F.col("activity_flag") == "active").alias("active_branch_days"),
            F.count("consistency_level").alias("contributors"),
            F.count_if(F.col("consistency_level") == "high").alias("high_contributors"),
        )
    )
