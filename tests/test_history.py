"""Tests for push, commit and repository name history, on inputs small enough to verify by hand."""

import pytest

from commitlake.history import commits, lifecycle, pushes
from commitlake.schemas import EVENT_SCHEMA
from tests.building import at, commit, make_df, push
from tests.comparing import collect_sorted_rows


@pytest.fixture(scope="module")
def sequence(spark):
    """Build a push sequence that advances a-b-c-d, rewinds to c, then resumes from an unseen commit."""
    transitions = enumerate(["ab", "bc", "cd", "ce", "ef", "xy"], start=1)
    rows = [
        commit(event_id=event_id, before_sha=before, head_sha=head)
        for event_id, (before, head) in transitions
    ]
    return pushes.build_push_sequence(make_df(spark, rows * 2))


def test_chain_break_is_rewind_only_for_sha_previously_seen_on_branch(sequence):
    actual = collect_sorted_rows(
        pushes.find_chain_breaks(sequence), "event_id", "previous_head", "kind"
    )
    assert actual == [(4, "d", "rewind"), (6, "f", "gap")]


def test_push_after_rewind_descends_from_rewind_target(sequence):
    actual = collect_sorted_rows(
        pushes.compute_push_ancestry(sequence).drop("repo_name", "ref")
    )
    assert actual[2:] == [(3, 2, 1, 2), (4, 2, 1, 2), (5, 4, 1, 3), (6, None, 6, 0)]


def make_commit_at_hour(sha: str, hour: int, **overrides) -> dict:
    return commit(f"2025-01-10 {hour:02}:00", commit_sha=sha, **overrides)


def test_merge_lead_time_excludes_commits_first_seen_on_trunk(spark):
    branch_commits = [
        make_commit_at_hour(sha, 2, ref="dev")
        for sha in ("fast", "slow", "open", "old")
    ]
    trunk_commits = [
        make_commit_at_hour("fast", 2),
        make_commit_at_hour("slow", 5, ref="master"),
        make_commit_at_hour("old", 1),
    ]
    result_df = commits.compute_merge_lead_time(
        make_df(spark, branch_commits + trunk_commits)
    )
    assert collect_sorted_rows(result_df) == [("acme/app", 3, 2, 0, 3 * 3600)]


def test_release_lead_time_uses_first_tag_at_or_after_commit_reaches_trunk(spark):
    tags = [
        make_commit_at_hour("x", hour, ref=f"refs/tags/{tag}")
        for tag, hour in (("b", 3), ("a", 3), ("a", 9))
    ]
    commits_df = make_df(
        spark,
        [
            *tags,
            make_commit_at_hour("1", 1),
            make_commit_at_hour("3", 3),
            make_commit_at_hour("4", 4),
        ],
    )
    actual = collect_sorted_rows(
        commits.release_lead_time(commits_df), "commit_sha", "tag", "lead_seconds"
    )
    assert actual == [("1", "a", 7200), ("3", "a", 0), ("4", None, None)]


def make_push_at_hour(hour: int, *args: str, **overrides) -> dict:
    return push(*args, created_at=f"2025-01-10T{hour:02}:00:00Z", **overrides)


def test_push_after_deletion_reopens_branch(spark):
    events = [
        make_push_at_hour(2, branch, type="DeleteEvent") for branch in ("back", "gone")
    ]
    events += [
        make_push_at_hour(hour, f"refs/heads/{branch}")
        for branch, hour in (("back", 3), ("gone", 2))
    ]
    events += [make_push_at_hour(1, "idle", type="CreateEvent")]
    result_df = lifecycle.compute_branch_lifecycle(
        make_df(spark, events, EVENT_SCHEMA), at("2025-01-10 03:00")
    )
    states = dict(collect_sorted_rows(result_df, "branch", "state"))
    assert states == {"back": "open", "gone": "deleted", "idle": "stale"}


def test_reverting_repo_name_creates_new_version(spark):
    events = [
        make_push_at_hour(hour, repo_name=name)
        for hour, name in enumerate(["a", " a", "b", "a"])
    ]
    first_seen_at, renamed_at, reverted_at = (
        at(f"2025-01-10 0{hour}:00") for hour in (0, 2, 3)
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            lifecycle.build_repo_name_history(make_df(spark, events, EVENT_SCHEMA))
        )
    ] == [
        (1, "a", first_seen_at, renamed_at),
        (2, "b", renamed_at, reverted_at),
        (3, "a", reverted_at, None),
    ]
