"""Tests for the analytics reports, using inputs small enough to verify by hand."""

import datetime as dt

import pytest

from commitlake.analytics import automation, contributors, rankings, repositories
from commitlake.gold.activity import filter_human_activity
from tests.building import commit, make_df
from tests.comparing import collect_sorted_rows


def january(day: int) -> dt.date:
    return dt.date(2025, 1, day)


def make_daily_commits(name: str, *days: int, **overrides) -> list[dict]:
    """Build one commit by the author per listed January day. Mondays are the 6th, 13th, 20th and 27th."""
    author = {"author_name": name, "author_email": f"{name}@mail.example"}
    return [commit(str(january(day)), **author, **overrides) for day in days]


@pytest.fixture
def activity(spark):
    return lambda *commit_lists: filter_human_activity(
        make_df(spark, [row for rows in commit_lists for row in rows])
    )


def test_bus_factor_requires_strict_majority_of_commits(activity):
    df = activity(
        make_daily_commits("b", 1, 1, 1),
        make_daily_commits("a", 1),
        make_daily_commits("c", 1),
        make_daily_commits("d", 1),
    )
    assert collect_sorted_rows(repositories.bus_factor(df)) == [
        ("acme/app", 6, 4, 2, "b", 0.5)
    ]


def test_spike_baseline_is_preceding_fourteen_days(activity):
    df = activity(make_daily_commits("a", *[1] * 28, *[15] * 10, *[16] * 9, *[31] * 10))
    assert collect_sorted_rows(
        repositories.detect_spikes(df), "date", "prior_commits", "lift"
    ) == [
        (january(1), 0, None),
        (january(15), 28, 5.0),
        (january(31), 0, None),
    ]


def test_branch_spread_ignores_tags_and_unknown_refs(activity):
    non_branch_commits = [
        *make_daily_commits("c", 1, ref="refs/tags/v1"),
        *make_daily_commits("c", 1, ref="unknown"),
    ]
    df = activity(
        make_daily_commits("a", 1, 2),
        make_daily_commits("b", 3),
        make_daily_commits("a", 4, ref="dev"),
        non_branch_commits,
    )
    assert collect_sorted_rows(repositories.compute_branch_spread(df))[0][2:] == (
        4,
        2,
        "main",
        0.75,
        1.6,
        1,
    )


def test_longest_streak_ties_resolve_to_earliest(activity):
    (row,) = collect_sorted_rows(
        contributors.compute_contributor_streaks(
            activity(make_daily_commits("a", 1, 3, 4, 4, 10, 11))
        )
    )
    assert row[2:] == (5, 3, 2, january(3), 5)


def test_cohort_retention_includes_inactive_weeks(activity):
    retention_df = contributors.retention(
        activity(make_daily_commits("a", 6, 20), make_daily_commits("b", 12))
    )
    assert [row[1:] for row in collect_sorted_rows(retention_df)] == [
        (0, 2, 2, 1.0),
        (1, 2, 0, 0.0),
        (2, 2, 1, 0.5),
    ]


def test_turnover_counts_new_retained_returning_and_churned_contributors(activity):
    turnover_df = contributors.turnover(
        activity(make_daily_commits("a", 6, 13), make_daily_commits("b", 6, 27))
    )
    assert [row[1:] for row in collect_sorted_rows(turnover_df)] == [
        (january(6), 2, 0, 0, 0),
        (january(13), 0, 1, 0, 1),
        (january(20), 0, 0, 0, 1),
        (january(27), 0, 0, 1, 0),
    ]


def test_rolling_health_counts_distinct_contributors_over_seven_day_window(activity):
    df = activity(
        make_daily_commits("a", 1, 7, 8),
        make_daily_commits("b", 1),
        make_daily_commits("c", 7),
    )
    assert collect_sorted_rows(
        rankings.compute_rolling_health(df), "date", "commit_count", "contributor_count"
    ) == [
        (january(1), 2, 2),
        (january(7), 4, 3),
        (january(8), 3, 2),
    ]


def test_missing_messages_are_counted_but_excluded_from_length_stats(spark):
    messages = ["No message", "", "a", "bb", "ccc", "d" * 10]
    rows = [
        commit(commit_message=message, commit_message_length=len(message))
        for message in messages
    ]
    assert collect_sorted_rows(
        automation.compute_message_length_stats(make_df(spark, rows))
    )[0][2:] == (6, 2, 4.0, 2, 10, 10)
