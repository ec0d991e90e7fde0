"""Tests for the business rules and incremental refreshes of the three gold tables."""

import datetime as dt
from collections import Counter

import pytest

from commitlake.gold import publishing
from commitlake.gold.activity import filter_human_activity
from commitlake.gold.branches import branch_activity
from commitlake.gold.consistency import (
    compute_consistency_by_year,
    contributor_consistency,
)
from commitlake.gold.health import repo_health
from commitlake.gold.publishing import BRANCHES, CONSISTENCY, GOLD_TABLES, Touched
from commitlake.gold.reconciliation import reconcile
from commitlake.schemas import DATE, INT, LONG, STRING, record
from tests.building import commit, make_df
from tests.comparing import assert_tables_equal, read_data_files, collect_sorted_rows

ACTIVITY_SCHEMA = record(
    repo_name=STRING,
    commits=LONG,
    author_name=STRING,
    author_email=STRING,
    ref=STRING,
    date=DATE,
    year=INT,
    month=INT,
)


def make_activity_row(
    repo,
    commit_count=1,
    author_name="Ann",
    email="ann@mail.example",
    ref="main",
    date="2025-01-10",
):
    activity_date = dt.date.fromisoformat(date)
    return (
        repo,
        commit_count,
        author_name,
        email,
        ref,
        activity_date,
        activity_date.year,
        activity_date.month,
    )


def make_repo_activity(repo, commit_count, people):
    """Build activity rows for one repository with the given commit and contributor counts."""
    return [
        make_activity_row(repo, 1 if i else commit_count - people + 1, f"p{i}")
        for i in range(people)
    ]


def test_single_contributor_repo_sets_maximum_but_is_not_ranked(spark):
    rows = [
        make_activity_row("solo", 799),
        make_activity_row("solo", email="second@mail.example"),
        *make_repo_activity("pair", 201, 2),
    ]
    (row,) = repo_health(make_df(spark, rows, ACTIVITY_SCHEMA)).collect()
    assert row[:6] == ("pair", dt.date(2025, 1, 10), 1, 800, 201, 2)
    assert row[6:] == (25.12, 100.0, 55.07, "risky", 2025, 1, 10)


def test_health_flag_uses_full_precision_score(spark):
    counts_by_repo = {
        "top": (30_000, 8),
        "above": (22_501, 6),
        "exact": (22_500, 6),
        "five": (30_000, 5),
    }
    rows = [
        row
        for repo, counts in counts_by_repo.items()
        for row in make_repo_activity(repo, *counts)
    ]
    health_df = repo_health(make_df(spark, rows, ACTIVITY_SCHEMA))
    assert collect_sorted_rows(
        health_df, "repo_name", "health_score", "health_flag"
    ) == [
        ("above", 75.0, "healthy"),
        ("exact", 75.0, "moderate"),
        ("five", 85.0, "moderate"),
        ("top", 100.0, "healthy"),
    ]


def test_rank_ties_break_by_repo_name_nulls_first(spark):
    rows = [
        row for repo in ("b", None, "a", "B") for row in make_repo_activity(repo, 4, 2)
    ]
    ranked_df = repo_health(make_df(spark, rows, ACTIVITY_SCHEMA), top_n=3)
    assert collect_sorted_rows(ranked_df, "rank", "repo_name") == [
        (1, None),
        (2, "B"),
        (3, "a"),
    ]


def test_branch_counts_are_weighted_by_repo_occurrences_in_top_n(spark):
    rows = [
        make_activity_row("r", commit_count, ref=ref)
        for ref, commit_count in zip("mnop", (6, 4, 3, 2))
    ]
    activity_df = make_df(
        spark,
        [*rows, make_activity_row(None, 9), make_activity_row("s", 3)],
        ACTIVITY_SCHEMA,
    )
    weighted_df = branch_activity(activity_df, top_n=3)
    assert collect_sorted_rows(weighted_df, "branch", "commit_count") == [
        ("m", 12),
        ("n", 8),
        ("o", 6),
    ]
    unweighted_df = branch_activity(activity_df, top_n=3, weighted=False)
    assert collect_sorted_rows(unweighted_df, "branch", "commit_count") == [("m", 6)]


@pytest.mark.parametrize("branches", [10, 100, 250])
def test_branch_percentiles_follow_ntile_bucketing(spark, branches):
    rows = [make_activity_row("r", 5 + i // 40, ref=f"{i:03}") for i in range(branches)]
    result_df = branch_activity(make_df(spark, rows, ACTIVITY_SCHEMA), weighted=False)
    actual = collect_sorted_rows(result_df, "branch", "percentile", "activity_flag")
    base_size, remainder = divmod(branches, 100)
    bucket_sizes = Counter(
        {bucket: base_size + (bucket <= remainder) for bucket in range(1, 101)}
    )
    assert [percentile for _, percentile, _ in actual] == list(bucket_sizes.elements())
    boundary_flags = {
        1: "inactive",
        24: "inactive",
        25: "moderate",
        75: "moderate",
        76: "active",
    }
    assert all(
        boundary_flags.get(percentile, flag) == flag for _, percentile, flag in actual
    )


def test_consistency_levels_start_at_7_and_15_days(spark):
    rows = [
        make_activity_row(
            "r",
            email=f"{active_days:02}@mail.example",
            ref=ref,
            date=f"2025-01-{day + 1:02}",
        )
        for active_days in (1, 6, 7, 14, 15)
        for day in range(active_days)
        for ref in ("main", "dev")
    ]
    consistency_df = contributor_consistency(
        make_df(spark, rows, ACTIVITY_SCHEMA), min_active_days=2
    )
    assert collect_sorted_rows(consistency_df, "active_days", "consistency_level") == [
        (6, "low"),
        (7, "moderate"),
        (14, "moderate"),
        (15, "high"),
    ]


def test_consistency_pools_years_unless_computed_by_year(spark):
    rows = [
        make_activity_row("old", 9, date="2024-01-10"),
        make_activity_row("old", 1),
        make_activity_row("new", 5),
    ]
    activity_df = make_df(spark, rows, ACTIVITY_SCHEMA)
    pooled_df = contributor_consistency(activity_df, 1)
    by_year_df = compute_consistency_by_year(activity_df, 1)
    assert collect_sorted_rows(pooled_df, "year", "repo_name") == [
        (2024, "old"),
        (2025, "old"),
    ]
    assert collect_sorted_rows(by_year_df, "year", "repo_name") == [
        (2024, "old"),
        (2025, "new"),
    ]


@pytest.mark.parametrize("table", GOLD_TABLES, ids=lambda table: table.name)
def test_gold_tables_exclude_bots_and_null_timestamps(spark, table):
    rows = [commit(None, author_name=name) for name in "abcdef"]
    rows += [commit(author_name=f"{name}[bot]") for name in "abcdef"]
    result_df = table.build(filter_human_activity(make_df(spark, rows)))
    assert result_df.dtypes == make_df(spark, [], table.layout.schema).dtypes
    assert result_df.isEmpty()


def make_team_commits(
    created_at: str, repo: str = "acme/app", people: int = 6
) -> list[dict]:
    return [
        commit(created_at, repo_name=repo, author_name=f"p{i}") for i in range(people)
    ]


def read_files_outside_partition(gold_root, partition: str):
    return {
        name: content
        for name, content in read_data_files(gold_root).items()
        if partition not in name
    }


def test_refresh_matches_full_publish_and_preserves_unaffected_partitions(
    spark, tmp_path
):
    tables = [table.with_options(top_n=1) for table in GOLD_TABLES]
    existing_rows = [
        *make_team_commits("2024-01-05"),
        *make_team_commits("2024-01-05", "b/b", 5),
        *make_team_commits("2024-12-01"),
    ]
    new_rows = [
        row | {"day": 11} for row in make_team_commits("2025-01-10 23:00", "b/b")
    ]
    incremental_root = tmp_path / "refreshed"
    full_root = tmp_path / "full"
    publishing.publish(make_df(spark, existing_rows), str(incremental_root), tables)
    unaffected_files = read_files_outside_partition(
        incremental_root, "consistency/year=2024/month=1/"
    )

    commits_df = make_df(spark, existing_rows + new_rows)
    publishing.refresh(
        commits_df, str(incremental_root), Touched.by(make_df(spark, new_rows)), tables
    )
    publishing.publish(commits_df, str(full_root), tables)
    assert unaffected_files.items() < read_data_files(incremental_root).items()
    for table in tables:
        assert_tables_equal(
            *(
                table.open(spark, str(root)).read()
                for root in (incremental_root, full_root)
            )
        )


def test_month_refresh_preserves_same_month_of_other_years(spark, tmp_path):
    existing_rows = make_team_commits("2024-01-05")
    new_rows = make_team_commits("2025-01-10")
    publishing.publish(make_df(spark, existing_rows), str(tmp_path), [CONSISTENCY])
    files_before = read_data_files(tmp_path)
    touched = Touched.by(
        make_df(spark, [*new_rows, commit("2025-02-01", author_name="bot")])
    )
    overwritten_partitions = publishing.refresh_affected_months(
        make_df(spark, existing_rows + new_rows), str(tmp_path), touched
    )
    assert overwritten_partitions == {(2025, 1)}
    assert read_files_outside_partition(tmp_path, "year=2025") == files_before


def test_backfill_overwrites_only_in_range_partitions_with_output_rows(spark, tmp_path):
    rows = [
        *make_team_commits("2025-01-01"),
        *make_team_commits("2025-01-02", people=3),
        *make_team_commits("2025-01-03"),
    ]
    commits_df = make_df(spark, rows * 2)
    gold_root = str(tmp_path)
    publishing.publish(commits_df, gold_root, [BRANCHES])
    unaffected_files = read_files_outside_partition(tmp_path, "day=1/")
    date_range = (dt.date(2025, 1, 1), dt.date(2025, 1, 2))
    for _ in range(2):
        assert publishing.backfill_deduplicated(
            commits_df, gold_root, BRANCHES, *date_range
        ) == {(2025, 1, 1)}
    stored_df = BRANCHES.open(spark, gold_root).read()
    assert collect_sorted_rows(stored_df, "day", "commit_count") == [
        (1, 6),
        (2, 6),
        (3, 12),
    ]
    assert read_files_outside_partition(tmp_path, "day=1/") == unaffected_files


def test_reconcile_detects_current_stale_orphaned_and_missing_partitions(
    spark, tmp_path
):
    daily_commits = [make_team_commits(f"2025-01-0{day}") for day in (1, 2, 3, 4)]
    publishing.publish(
        make_df(spark, daily_commits[0] + daily_commits[1] + daily_commits[2]),
        str(tmp_path),
        [BRANCHES],
    )
    current_df = make_df(
        spark, daily_commits[0] + daily_commits[1] * 2 + daily_commits[3]
    )
    assert [
        row[3:]
        for row in collect_sorted_rows(reconcile(current_df, str(tmp_path), [BRANCHES]))
    ] == [
        (1, 1, 1, 1, "current"),
        (2, 1, 1, 0, "stale"),
        (3, 1, 0, 0, "orphaned"),
        (4, 0, 1, 0, "missing"),
    ]


def test_branches_are_sorted_by_date_repo_and_descending_commit_count(spark):
    rows = [
        make_activity_row("b", 9),
        make_activity_row("a", 5, ref="x"),
        make_activity_row("a", 7),
        make_activity_row("z", 6, date="2025-01-09"),
    ]
    sorted_df = BRANCHES.in_reading_order(
        branch_activity(make_df(spark, rows, ACTIVITY_SCHEMA), weighted=False)
    )
    assert [row.commit_count for row in sorted_df.collect()] == [6, 7, 5, 9]
