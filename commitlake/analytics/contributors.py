"""Contributor consistency, streak, retention and turnover reports.

Rows are first aggregated to one per contributor and day, week or month, so window partition size
is bounded by the date range rather than by a contributor's commit count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitlake.functions.authors import has_known_email
from commitlake.functions.time import day_bit, month_start, week_start
from commitlake.gold.consistency import AUTHOR_TO_CONTRIBUTOR_COLUMNS, consistency_level
from commitlake.operators.filters import filter_not_null
from commitlake.sources.scratch import materialize

ABSENT = "absent"


def count_consistency_transitions(activity: DataFrame) -> DataFrame:
    """Count month-over-month consistency level transitions of repository-contributor pairs.

    A month is reported only if both it and the previous month have activity.
    """

    def get_level(months_ago: int) -> Column:
        days = F.bit_count(
            F.bit_or(F.when(F.col("months_ago") == months_ago, F.col("day_bit")))
        )
        return F.when(days.isNull(), ABSENT).otherwise(consistency_level(days))

    def has_activity(level_col: str) -> Column:
        return F.bool_or(F.col(level_col) != ABSENT).over(
            Window.partitionBy("month_start")
        )

    month = F.add_months("own_month", "months_ago").alias("month_start")
    transitions = (
        filter_not_null(activity, "repo_name", "date")
        .withColumns({"own_month": month_start(), "day_bit": day_bit()})
        .withColumn("months_ago", F.explode(F.lit([0, 1])))
        .groupBy("repo_name", *AUTHOR_TO_CONTRIBUTOR_COLUMNS, month)
        .agg(get_level(1).alias("from_level"), get_level(0).alias("to_level"))
        .groupBy("month_start", "from_level", "to_level")
        .agg(F.count("*").alias("contributors"))
    )
    flagged = transitions.withColumn(
        "reported", has_activity("from_level") & has_activity("to_level")
    )
    return flagged.filter("reported").drop("reported")


def compute_contributor_streaks(activity: DataFrame) -> DataFrame:
    """Compute each contributor's streaks of consecutive active days and longest gap between them.

    Contributors are identified by name and email across all repositories. `streak_start` is the
    first day of the longest streak, with ties broken by earliest start date.
    """
    author_cols = list(AUTHOR_TO_CONTRIBUTOR_COLUMNS)
    author_window = Window.partitionBy(*author_cols).orderBy("date")
    streak_exprs = {
        "streak": F.unix_date("date") - F.row_number().over(author_window),
        "pause": F.datediff("date", F.lag("date").over(author_window)) - 1,
    }
    return (
        filter_not_null(activity, "date")
        .select(*author_cols, "date")
        .distinct()
        .withColumns(streak_exprs)
        .groupBy(*author_cols, "streak")
        .agg(
            F.min("date").alias("start"),
            F.count("*").alias("days"),
            F.max("pause").alias("pause"),
        )
        .groupBy(*author_cols)
        .agg(
            F.sum("days").alias("active_days"),
            F.count("*").alias("streak_count"),
            F.max("days").alias("longest_streak"),
            F.min(F.struct(-F.col("days"), "start"))["start"].alias("streak_start"),
            F.zeroifnull(F.max("pause")).cast("long").alias("longest_pause"),
        )
        .withColumnsRenamed(AUTHOR_TO_CONTRIBUTOR_COLUMNS)
    )


def retention(activity: DataFrame) -> DataFrame:
    """Compute weekly cohort retention, identifying contributors by email.

    A contributor's cohort is the week of their first commit. Each cohort has a row for every week
    through the last week in the data, including weeks with no active members.
    """
    first_week = F.min("week").over(Window.partitionBy("author_email"))
    active_counts = materialize(
        filter_not_null(activity, "date")
        .filter(has_known_email())
        .select("author_email", week_start().alias("week"))
        .distinct()
        .withColumn("cohort_week", first_week)
        .groupBy("cohort_week", "week")
        .agg(F.count("*").alias("active")),
        "cohorts",
    )
    last_week = active_counts.select(F.max("week")).scalar()
    weeks = F.sequence("cohort_week", "last_week", F.expr("INTERVAL 7 DAYS"))
    week_spine = (
        active_counts.filter(F.col("week") == F.col("cohort_week"))
        .select(
            "cohort_week",
            F.col("active").alias("cohort_size"),
            last_week.alias("last_week"),
        )
        .withColumn("week", F.explode(weeks))
    )
    return week_spine.join(active_counts, ["cohort_week", "week"], "left").select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        "cohort_size",
        F.zeroifnull("active").alias("active"),
        (F.zeroifnull("active") / F.col("cohort_size")).alias("retention"),
    )


def turnover(activity: DataFrame) -> DataFrame:
    """Count new, retained, returning and churned contributors per repository and week.

    Contributors are identified by author name. Active contributors count as `joined` if new to the
    repository, `retained` if also active the previous week, and `returned` otherwise. Those active
    the previous week but not the current one count as `lost`.
    """
    author_window = Window.partitionBy("repo_name", "author_name").orderBy("week")
    gap_days = F.col("days_away")
    is_current_week = F.col("weeks_ago") == 0
    retained_count = F.count_if(is_current_week & (gap_days == 7))
    weekly_counts = materialize(
        filter_not_null(activity, "repo_name", "date")
        .select("repo_name", "author_name", week_start().alias("week"))
        .distinct()
        .withColumn("days_away", F.datediff("week", F.lag("week").over(author_window)))
        .withColumn("weeks_ago", F.explode(F.lit([0, 1])))
        .groupBy(
            "repo_name", F.date_add("week", F.col("weeks_ago") * 7).alias("week_start")
        )
        .agg(
            F.count_if(is_current_week & gap_days.isNull()).alias("joined"),
            retained_count.alias("retained"),
            F.count_if(is_current_week & (gap_days > 7)).alias("returned"),
            (F.count_if(~is_current_week) - retained_count).alias("lost"),
        ),
        "turnover",
    )
    # Each active week also emits a row for the next, so drop the last week: it is out of range.
    return weekly_counts.filter(
        F.col("week_start") < weekly_counts.select(F.max("week_start")).scalar()
    )
