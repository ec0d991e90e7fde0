"""Approximate reports built on mergeable sketches, whose size is bounded regardless of input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.functions.authors import has_known_email
from commitlake.functions.time import utc_date, week_start
from commitlake.gold.branches import count_daily_branch_commits
from commitlake.gold.health import (
    COMMIT_WEIGHT,
    CONTRIBUTOR_WEIGHT,
    TOP_REPOS,
    get_top_repos_per_date,
)
from commitlake.operators.filters import filter_not_null
from commitlake.schemas import BINARY, DATE, LONG, record
from commitlake.sources.scratch import materialize
from commitlake.sources.tables import TableLayout

# A theta sketch retains the 2**14 smallest hashes (at most 128 KB). It is exact up to that
# cardinality and has a 0.8% standard error above it. Duplicates and row order do not affect it.
HLL_LG_CONFIG_K = 14

# The relative rank error of `percentile_approx` is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

DAILY_SKETCHES = TableLayout(
    record(commit_count=LONG, contributors=BINARY, date=DATE),
    ("date",),
    small_partitions=True,
)


def estimate_repo_health(activity: DataFrame, top_n: int = TOP_REPOS) -> DataFrame:
    """Rank repository health with approximate contributor counts to avoid shuffling author names.

    Eligibility for the ranking is still exact: a repository has multiple contributors if its min
    and max author names differ.
    """
    daily_counts = materialize(
        filter_not_null(activity, "date")
        .groupBy("date", "repo_name")
        .agg(
            F.sum("commits").alias("commit_count"),
            F.theta_sketch_estimate(_build_hll_sketch("author_name")).alias(
                "contributor_estimate"
            ),
            (F.min("author_name") != F.max("author_name")).alias("is_shared"),
        ),
        "estimates",
    )
    daily_max = daily_counts.groupBy("date").agg(
        F.max("commit_count").alias("max_commits"),
        F.max("contributor_estimate").alias("max_contributor_estimate"),
    )
    metric_cols = (
        "commit_count",
        "max_commits",
        "contributor_estimate",
        "max_contributor_estimate",
    )
    commits, max_commits, contributors, max_contributors = map(F.col, metric_cols)
    score = (
        100 * COMMIT_WEIGHT * commits / max_commits
        + 100 * CONTRIBUTOR_WEIGHT * contributors / max_contributors
    )
    ranked = get_top_repos_per_date(daily_counts.filter("is_shared"), top_n).join(
        daily_max, "date"
    )
    return ranked.select(
        "date", "rank", "repo_name", *metric_cols, score.alias("health_score")
    )


def build_daily_sketches(activity: DataFrame) -> DataFrame:
    """Return one row per date with the commit count and a theta sketch of author emails."""
    return (
        filter_not_null(activity, "date")
        .filter(has_known_email())
        .groupBy("date")
        .agg(
            F.sum("commits").alias("commit_count"),
            _build_hll_sketch("author_email").alias("contributors"),
        )
    )


def estimate_active_contributors(
    sketches: DataFrame, window_sizes: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct contributors over trailing N-day windows by merging daily sketches."""
    offset = F.col("offset")

    def estimate_active(days: int) -> Column:
        merged = F.theta_union_agg(
            F.when(offset < days, F.col("contributors")), HLL_LG_CONFIG_K
        )
        return F.theta_sketch_estimate(merged).alias(f"active_{days}d")

    daily_commits = F.max(F.when(offset == 0, F.col("commit_count"))).alias(
        "commit_count"
    )
    rolling_counts = (
        sketches.withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.lit(max(window_sizes) - 1)))
        )
        .groupBy(F.date_add("date", offset).alias("date"))
        .agg(daily_commits, *map(estimate_active, window_sizes))
    )
    return filter_not_null(rolling_counts, "commit_count")


def estimate_branch_thresholds(
    activity: DataFrame, percentiles: Sequence[int] = (25, 75, 99)
) -> DataFrame:
    """Estimate daily percentiles of commits per branch across all repositories."""
    fractions = [percent / 100 for percent in percentiles]
    quantiles = F.percentile_approx("commit_count", fractions, QUANTILE_ACCURACY)
    return (
        count_daily_branch_commits(filter_not_null(activity, "repo_name"))
        .groupBy("date")
        .agg(
            F.count("*").alias("branch_count"),
            *(
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(percentiles)
            ),
            F.max("commit_count").alias("max_commits"),
        )
    )


def find_heavy_hitter_repos(commits: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all repositories with at least `min_share` of a week's commits.

    False positives are possible, but never below `min_share` / 2. A frequent-items sketch with
    20 / `min_share` counters has a worst-case error under `min_share` / 4 of the week's rows, so
    the cutoff is 0.75 * `min_share`.
    """
    top_k = F.lit(int(2 / min_share))
    max_items_tracked = F.lit(int(20 / min_share))
    frequent_repos = F.call_function(
        "approx_top_k", F.col("repo_name"), top_k, max_items_tracked
    )
    return (
        filter_not_null(commits, "repo_name", "created_at")
        .groupBy(week_start(utc_date()).alias("week_start"))
        .agg(frequent_repos.alias("frequent"), F.count("*").alias("week_commits"))
        .select(
            "week_start",
            F.inline("frequent").alias("repo_name", "commit_estimate"),
            "week_commits",
        )
        .filter(F.col("commit_estimate") >= F.col("week_commits") * min_share * 0.75)
    )


def _build_hll_sketch(column: str) -> Column:
    """Build a theta sketch of a column, hashing first because the sketch ignores empty strings."""
    return F.theta_sketch_agg(F.xxhash64(column), HLL_LG_CONFIG_K)
