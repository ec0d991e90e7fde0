"""Tests that sketch-based reports stay within their error bounds, even at sketch capacity."""

import bisect
import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from commitlake.analytics import estimates, queries
from commitlake.functions.sql import ROWS_WITH_EMAIL, DATED_REPO_ROWS
from commitlake.gold.sql import REPO_HEALTH
from tests.building import at
from tests.comparing import collect_sorted_rows, run_sql

DAY = dt.date(2025, 1, 10)


def make_activity_df(spark, num_rows: int, **overrides):
    """Build one activity row per contributor. Column overrides may reference the row's `id`."""
    contributor = F.col("id").cast("string")
    defaults = {
        "repo_name": F.lit("acme/app"),
        "author_name": contributor,
        "author_email": contributor,
        "date": F.lit(DAY),
        "commits": F.lit(1),
    }
    return spark.range(num_rows).withColumns(defaults | overrides)


def is_approx_quantile(value: int, sorted_values: list[int], quantile: float) -> bool:
    lower_rank = bisect.bisect_left(sorted_values, value) / len(sorted_values)
    upper_rank = bisect.bisect_right(sorted_values, value) / len(sorted_values)
    return (
        lower_rank < upper_rank and lower_rank - 0.005 <= quantile <= upper_rank + 0.005
    )


def test_approx_repo_health_matches_exact_ranking(spark, awkward_data):
    shared_columns = ("date", "rank", "repo_name", "commit_count", "max_commits")
    estimated = queries.repo_health_approx(spark, awkward_data)
    actual = collect_sorted_rows(
        estimated, *shared_columns, "contributor_estimate", "health_score"
    )
    health = run_sql(REPO_HEALTH, awkward_data)
    exact = collect_sorted_rows(
        health, *shared_columns, "contributor_count", "health_score"
    )
    assert actual == [(*row[:-1], pytest.approx(row[-1], abs=0.0051)) for row in exact]


def test_high_cardinality_contributor_estimate_is_accurate_and_ignores_duplicates(
    spark,
):
    activity = make_activity_df(spark, 200_000)
    baseline, duplicated = (
        estimates.estimate_repo_health(df).first()
        for df in (activity, activity.union(activity).repartition(3))
    )
    assert baseline.contributor_estimate == pytest.approx(200_000, rel=0.05)
    assert (duplicated.commit_count, duplicated.contributor_estimate) == (
        400_000,
        baseline.contributor_estimate,
    )


def test_active_contributor_counts_are_exact_below_sketch_capacity(spark, awkward_data):
    rows = collect_sorted_rows(
        run_sql(f"SELECT date, author_email FROM {ROWS_WITH_EMAIL}", awkward_data)
    )
    commits = Counter(date for date, _ in rows)

    def count_active(end_date, window_days):
        return len(
            {email for date, email in rows if 0 <= (end_date - date).days < window_days}
        )

    expected = [
        (d, commits[d], count_active(d, 1), count_active(d, 7), count_active(d, 28))
        for d in sorted(commits)
    ]
    assert (
        collect_sorted_rows(queries.active_contributors_approx(spark, awkward_data))
        == expected
    )


def test_daily_sketches_have_bounded_size_and_merge_accurately(spark):
    day_index = (F.col("id") / 100_000).cast("int")
    contributor = (F.col("id") - day_index * 50_000).cast("string")
    activity = make_activity_df(
        spark,
        300_000,
        date=F.date_add(F.lit(DAY), day_index * 4),
        author_email=contributor,
    )
    sketches = estimates.build_daily_sketches(activity)
    assert sketches.agg(F.max(F.length("contributors"))).first()[0] < 132_000
    last_row = collect_sorted_rows(estimates.estimate_active_contributors(sketches))[-1]
    assert last_row[2:] == pytest.approx((100_000, 150_000, 200_000), rel=0.05)


def test_branch_thresholds_match_daily_quantiles(spark, awkward_data):
    statement = (
        f"SELECT date, count(*) FROM {DATED_REPO_ROWS} GROUP BY date, repo_name, ref"
    )
    counts = defaultdict(list)
    for date, count in collect_sorted_rows(run_sql(statement, awkward_data)):
        counts[date].append(count)
    actual = collect_sorted_rows(queries.branch_thresholds_approx(spark, awkward_data))
    assert [(r[0], r[1], r[-1]) for r in actual] == [
        (d, len(c), c[-1]) for d, c in counts.items()
    ]
    for date, _, *thresholds, _ in actual:
        assert all(
            is_approx_quantile(v, counts[date], q)
            for v, q in zip(thresholds, (0.25, 0.75, 0.99))
        )


def test_branch_thresholds_stay_within_tolerance_at_high_cardinality(spark):
    activity = make_activity_df(
        spark, 200_000, ref=F.col("id").cast("string"), commits=F.col("id")
    )
    actual = estimates.estimate_branch_thresholds(activity).first()
    counts = list(range(200_000))
    assert all(
        is_approx_quantile(actual[f"p{p}"], counts, p / 100) for p in (25, 75, 99)
    )


def test_finds_heavy_hitters_when_repo_count_far_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    repo_name = (
        F.when(bucket < 333, "third")
        .when(bucket < 343, "one-percent")
        .when(bucket < 347, "too-light")
        .otherwise(F.col("id").cast("string"))
    )
    activity = make_activity_df(
        spark, 300_000, repo_name=repo_name, created_at=F.lit(at("2025-01-12 23:59"))
    )
    week_start = dt.date(2025, 1, 6)
    assert collect_sorted_rows(estimates.find_heavy_hitter_repos(activity)) == [
        (week_start, "one-percent", pytest.approx(3_000, abs=750), 300_000),
        (week_start, "third", pytest.approx(99_900, abs=750), 300_000),
    ]


def test_heavy_hitters_include_edge_case_repo_names(spark, awkward_data):
    statement = """
    SELECT date_trunc('week', created_at)::DATE AS week, repo_name, count(*) AS commits,
        (sum(count(*)) OVER (PARTITION BY week))::BIGINT AS total
    FROM silver_commits WHERE repo_name IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2
    """
    exact = collect_sorted_rows(run_sql(statement, awkward_data))
    actual = set(collect_sorted_rows(queries.heavy_repos_approx(spark, awkward_data)))
    assert {row for row in exact if row[2] >= 0.01 * row[3]} <= actual
    assert actual <= {row for row in exact if row[2] >= 0.005 * row[3]}
