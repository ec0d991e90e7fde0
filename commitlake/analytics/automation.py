"""Reports on automated activity excluded from the gold tables and on bot filter accuracy."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitlake.functions.authors import is_human, is_pushed_by_app
from commitlake.functions.time import day_bit, month_start, utc_date
from commitlake.operators.filters import filter_not_null
from commitlake.operators.quantiles import percentile_position
from commitlake.silver.cleaning import FILL_DEFAULTS


def automation_share(commits: DataFrame) -> DataFrame:
    """Summarize automated commits, authors and automation-only days per repository and month."""
    labeled_commits = filter_not_null(commits, "repo_name", "created_at").withColumns(
        {"date": utc_date(), "is_human": is_human()}
    )
    is_automated = ~F.col("is_human")

    def count_days(condition: Column) -> Column:
        return F.bit_count(F.bit_or(F.when(condition, day_bit()).otherwise(0))).cast(
            "long"
        )

    return labeled_commits.groupBy("repo_name", month_start().alias("month_start")).agg(
        F.count("*").alias("commit_count"),
        F.count_if(is_automated).alias("automated_count"),
        (F.count_if(is_automated) / F.count("*")).alias("automated_share"),
        F.count_distinct(F.when(is_automated, F.col("author_name"))).alias(
            "automated_authors"
        ),
        (count_days(F.lit(True)) - count_days(~is_automated)).alias(
            "automated_only_days"
        ),
    )


def audit_bot_filter(commits: DataFrame) -> DataFrame:
    """Return the bot filter's likely false positives and false negatives.

    These are authors dropped despite having no app-pushed commits, or kept although apps pushed
    most of their commits. The filter only checks names and emails, so the pushing account is an
    independent signal. Review these authors when tuning the bot detection patterns.
    """
    author_stats = commits.groupBy("author_name", "author_email").agg(
        F.count("*").alias("commit_count"),
        F.count_if(is_pushed_by_app()).alias("app_commits"),
        F.count_distinct("repo_name").alias("repo_count"),
    )
    app_commits = F.col("app_commits")
    verdict = F.when(~is_human() & (app_commits == 0), "dropped_without_app").when(
        is_human() & (app_commits * 2 > F.col("commit_count")), "kept_despite_app"
    )
    return filter_not_null(
        author_stats.withColumn("verdict", verdict), "verdict"
    ).select(
        "author_name",
        "author_email",
        "verdict",
        "commit_count",
        "app_commits",
        "repo_count",
    )


def compute_message_length_stats(commits: DataFrame) -> DataFrame:
    """Compute daily message length statistics for human and automated commits.

    Percentiles are exact, computed from a histogram with one row per distinct length.
    """
    group_cols = ["date", "is_human"]
    has_message = ~F.col("commit_message").isin(FILL_DEFAULTS["commit_message"], "")
    histogram = (
        filter_not_null(commits, "created_at")
        .groupBy(
            utc_date().alias("date"),
            is_human().alias("is_human"),
            F.when(has_message, F.col("commit_message_length")).alias("length"),
        )
        .count()
    )
    length = F.col("length")
    window = Window.partitionBy(*group_cols)
    message_count = F.sum(F.when(length.isNotNull(), F.col("count")))
    cumulative_histogram = histogram.withColumns(
        {
            "up_to": message_count.over(window.orderBy("length")),
            "measured": message_count.over(window),
        }
    )

    def compute_percentile(percent: int) -> Column:
        position = percentile_position(F.col("measured"), percent)
        return F.min(F.when(F.col("up_to") >= position, length))

    return cumulative_histogram.groupBy(*group_cols).agg(
        F.sum("count").alias("commit_count"),
        (F.sum("count") - F.zeroifnull(message_count)).alias("missing_count"),
        (F.sum(length * F.col("count")) / message_count).alias("mean_length"),
        compute_percentile(50).alias("median_length"),
        compute_percentile(95).alias("p95_length"),
        F.max(length).alias("max_length"),
    )
