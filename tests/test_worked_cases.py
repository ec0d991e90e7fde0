"""Test built-in queries on small inputs with hand-computed results for ties, nulls and boundaries."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from commitlake.catalogue import discover_queries
from commitlake.sources import datasets
from tests.building import make_arrow_table, at, commit, make_payload_commit, push
from tests.comparing import collect_sorted_rows

JANUARY = dt.date(2025, 1, 1)
FEBRUARY = dt.date(2025, 2, 1)


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that runs a named query on the given events or silver rows."""

    def run_query(name: str, rows: list[dict]):
        dataset = datasets.events if "payload" in rows[0] else datasets.commits
        pq.write_table(
            make_arrow_table(rows, dataset.schema), dataset.path(str(tmp_path))
        )
        return discover_queries()[name](spark, str(tmp_path))

    return run_query


def make_team_commits(
    day: str, repo: str | None, people: int, **overrides
) -> list[dict]:
    return [
        commit(day, repo_name=repo, author_name=f"p{n}", **overrides)
        for n in range(people)
    ]


def delivered(hour: int, **overrides) -> dict:
    return push(dump_hour=at(f"2025-01-31 {hour:02}:00"), **overrides)


def test_rank_movers_count_null_repo_in_ranking_and_skip_days_after_gap(query):
    rows = [
        *make_team_commits("2025-01-01", "a", 3),
        *make_team_commits("2025-01-01", "b", 3),
        *make_team_commits("2025-01-01", "c", 2),
    ]
    rows += [
        *make_team_commits("2025-01-02", None, 4),
        *make_team_commits("2025-01-02", "b", 4),
        *make_team_commits("2025-01-02", "a", 2),
    ]
    rows += [
        *make_team_commits("2025-01-02", "d", 2),
        *make_team_commits("2025-01-04", "a", 2),
    ]
    result_df = query("health_rank_movers", rows)
    assert collect_sorted_rows(
        result_df, "repo_name", "rank", "previous_rank", "movement"
    ) == [
        ("a", 3, 1, "down"),
        ("b", 2, 2, "same"),
        ("c", None, 3, "left"),
        ("d", 4, None, "entered"),
    ]


def test_scorecard_joins_do_not_fan_out(query):
    rows = [
        *make_team_commits("2025-01-01", "a", 3),
        *make_team_commits("2025-01-01", "a", 3, ref="dev"),
    ]
    rows += [
        *make_team_commits("2025-01-02", "a", 2),
        *make_team_commits("2025-01-02", None, 4),
        commit(repo_name="solo"),
    ]
    assert collect_sorted_rows(query("repo_scorecard", rows)) == [
        ("a", 2025, 1, 2, 1, 75.0, 1, 2, 0, 3, 0),
        ("solo", 2025, 1, 0, None, None, 0, 0, 0, 1, 0),
    ]


def test_rollup_recomputes_distinct_counts_at_each_level(query):
    rows = [commit("2025-01-31 23:59:59", repo_name=repo, event_id=1) for repo in "ab"]
    rows += [
        commit(
            "2025-01-01", repo_name="", repo_owner="", event_id=None, author_name="Bo"
        )
    ] * 2
    rows += [commit(None), commit(repo_name=None)]
    assert collect_sorted_rows(query("activity_rollup", rows)) == [
        ("all", JANUARY, None, None, 4, 1, 2, 2),
        ("owner", JANUARY, "", None, 2, 0, 1, 1),
        ("owner", JANUARY, "acme", None, 2, 1, 1, 1),
        ("repo", JANUARY, "", "", 2, 0, 1, 1),
        ("repo", JANUARY, "acme", "a", 1, 1, 1, 1),
        ("repo", JANUARY, "acme", "b", 1, 1, 1, 1),
    ]


def test_transitions_require_previous_month_and_count_distinct_days(query):
    rows = [commit(f"2025-01-0{day}") for day in range(1, 8)]
    rows += [commit(f"2025-02-0{day}") for day in (1, 2, 3, 4, 5, 6, 6)]
    rows += [commit("2025-01-31 23:59:59", author_name="Bo")]
    rows += [commit("2025-02-01", author_name="Cy")]
    assert collect_sorted_rows(
        query("consistency_transitions", [*rows, commit("2025-04-01")])
    ) == [
        (FEBRUARY, "absent", "low", 1),
        (FEBRUARY, "low", "absent", 1),
        (FEBRUARY, "moderate", "low", 1),
    ]


def test_day_with_one_human_commit_is_not_automated_only(query):
    rows = [
        commit(day, author_name="Abbott")
        for day in ("2025-01-01", "2025-01-02", "2025-01-02")
    ]
    rows += [
        commit("2025-01-01 23:59:59"),
        commit("2025-02-01"),
        commit(None, author_name="bot"),
    ]
    assert [
        row[1:] for row in collect_sorted_rows(query("automation_share", rows))
    ] == [
        (JANUARY, 4, 3, 0.75, 1, 1),
        (FEBRUARY, 1, 0, 0.0, 0, 0),
    ]


def test_bot_audit_does_not_flag_author_with_exactly_half_app_commits(query):
    logins = {"Half": ["x[bot]", "x"], "Most": ["x[bot]", "x[bot]", None]}
    logins |= {"Abbott": [None, "x[BOT]"]}
    rows = [
        commit(author_name=name, actor_login=login)
        for name in logins
        for login in logins[name]
    ]
    rows += [commit(author_name="Abbott", repo_name=None)]
    rows += [
        commit(author_name="robot", actor_login=login) for login in ("x[bot]", "x", "x")
    ]
    assert collect_sorted_rows(
        query("bot_filter_audit", rows).drop("author_email")
    ) == [
        ("Abbott", "dropped_without_app", 3, 0, 1),
        ("Most", "kept_despite_app", 3, 2, 1),
    ]


def test_commit_propagation_starts_at_earliest_arrival_and_breaks_ties_by_name(query):
    arrivals = [
        ("x", "b", 0),
        ("x", "B", 0),
        ("y", "B", 0),
        ("y", "b", 7),
        ("y", "b", 9),
    ]
    arrivals += [("x", "", 0), ("z", "c", 0)]
    rows = [
        commit(f"2025-01-01 00:00:0{second}", commit_sha=sha, repo_name=repo)
        for sha, repo, second in arrivals
    ]
    rows += [commit(None, commit_sha="z", repo_name="d")]
    assert collect_sorted_rows(query("commit_propagation", rows)) == [
        ("B", "b", 2, 0, 3.5)
    ]


def test_aliases_link_transitively_by_name_and_email_excluding_placeholders(query):
    aliases = [
        ("Ann", "b@x"),
        ("ANN", "c@x"),
        ("Zed", "C@X"),
        ("Zed", "C@X"),
        ("b@x", "root"),
    ]
    aliases += [("Bo", "Root")]
    rows = [commit(author_name=name, author_email=email) for name, email in aliases]
    assert collect_sorted_rows(query("contributor_identities", rows)) == [
        ("ANN", "c@x", "Zed", "C@X", 3, 4),
        ("Ann", "b@x", "Zed", "C@X", 3, 4),
        ("Bo", "Root", "Bo", "Root", 1, 1),
        ("Zed", "C@X", "Zed", "C@X", 3, 4),
        ("b@x", "root", "b@x", "root", 1, 1),
    ]


def test_fork_families_link_transitively_by_commit_excluding_unnamed_repos(query):
    shas_by_repo = {"a": "11", "b": "12", "C": "23", "": "34", None: "34", "d": "4"}
    rows = [
        commit(None, repo_name=repo, commit_sha=sha)
        for repo in shas_by_repo
        for sha in shas_by_repo[repo]
    ]
    assert collect_sorted_rows(query("fork_families", rows)) == [
        ("C", "C", 3, 3),
        ("a", "C", 3, 3),
        ("b", "C", 3, 3),
        ("d", "d", 1, 1),
    ]


def test_freshest_hour_uses_2_to_24_hour_lookback(query):
    timestamps = {
        "edge": [
            "2025-01-29T22:59:59Z",
            "2025-01-30T03:00:00+05",
            "2025-01-29T23:00:00Z",
        ],
        "far": ["2025-01-29T00:00:00Z"],
        "none": ["2025-01-28T23:59:59Z", "2025-01-29T12:00:00+05:00"],
        None: ["2025-01-29T12:00:00Z"],
    }
    rows = [
        delivered(9, type=event_type, created_at=ts)
        for event_type in timestamps
        for ts in timestamps[event_type]
    ]
    assert collect_sorted_rows(query("freshest_hour", rows)) == [
        ("edge", at("2025-01-29 22:00"), 2, "fresh"),
        ("far", at("2025-01-29 00:00"), 1, "fresh"),
        ("none", None, 0, "no_data"),
    ]


def test_lateness_compares_earliest_dump_hour_with_earliest_event_time(query):
    rows = [
        delivered(11, id="1"),
        delivered(12, id="1", created_at="2025-01-31T08:59:59Z"),
    ]
    rows += [delivered(8, id="01"), delivered(9, id="2"), delivered(9, id="3")]
    rows += [delivered(5, id="2", created_at="soon"), delivered(9, id=None)]
    result_rows = collect_sorted_rows(query("event_lateness", rows))
    assert result_rows == [(-1, 1, 0, 0.25), (0, 2, 0, 0.75), (3, 1, 1, 1.0)]


def test_load_audit_attributes_key_to_first_dump_and_treats_unparsable_ids_as_equal(
    query,
):
    rows = [
        delivered(9, id="x"),
        delivered(9, id="1", commits=[make_payload_commit(), None]),
    ]
    rows += [delivered(9, commits=[]), delivered(9, type="WatchEvent")]
    rows += [delivered(10, id=event_id) for event_id in ("y", "1", None)] + [
        delivered(10, payload=None)
    ]
    assert [
        row[1:] for row in collect_sorted_rows(query("silver_load_audit", rows))
    ] == [
        (4, 3, 1, 3, 1, 2, 0),
        (4, 4, 1, 3, 1, 0, 2),
    ]


def test_silver_validation_counts_rule_violations_per_stored_partition(query):
    violations = [{"repo_name": name} for name in (None, "a/", "a/b/c")] + [
        {"author_email": "x"}
    ]
    violations += [{"commit_sha": sha} for sha in ("A" * 40, "a" * 40 + "\n")]
    violations += [{"created_at": ts} for ts in (None, at("2025-01-11"))]
    rows = [commit() | violation for violation in violations] + [
        commit(event_id=None)
    ] * 2
    rows += [commit(None), commit("2025-01-09 23:59:59")]
    assert collect_sorted_rows(query("silver_validation", rows)) == [
        (None, None, None, 1, 1, 0, 0, 0, 0, 0, False),
        (2025, 1, 9, 1, 0, 0, 0, 0, 0, 0, True),
        (2025, 1, 10, 10, 3, 3, 2, 1, 2, 1, False),
    ]


def test_modified_redelivery_updates_last_push_without_double_counting_commits(query):
    original = delivered(
        9,
        id="1",
        commits=[make_payload_commit("a"), make_payload_commit("b", name="bot")],
    )
    rows = [
        original,
        original,
        original | {"created_at": "2025-01-31T23:59:59Z"},
        delivered(9, id="2"),
    ]
    rows += [original | {"created_at": "2025-01-31T19:00:00-05"}, delivered(9, id="x")]
    assert [
        row[2:] for row in collect_sorted_rows(query("branch_counts_stream", rows))
    ] == [
        (dt.date(2025, 1, 31), 2, 2, at("2025-01-31 23:59:59")),
        (FEBRUARY, 1, 1, at("2025-02-01")),
    ]


def test_same_hour_delivery_is_not_late_and_event_count_excludes_null_ids(query):
    rows = [delivered(9, id="1"), delivered(9, id="1"), delivered(10, id="1")]
    rows += [
        delivered(8, id=None),
        delivered(9, type=None, id=None),
        delivered(9, created_at=""),
    ]
    assert [
        row[1:] for row in collect_sorted_rows(query("event_volume_stream", rows))
    ] == [
        ("PushEvent", 4, 1, 1),
        ("unknown", 1, 0, 0),
    ]


def test_trending_window_is_end_exclusive_and_breaks_ties_by_name(query):
    window_boundary = "2025-01-31T06:00:00Z"
    rows = [
        delivered(9, repo_name=name, created_at=window_boundary)
        for name in "kjihgfedcba "
    ]
    rows += [
        delivered(
            9, repo_name=" k ", actor={"id": 2}, created_at="2025-01-31T11:59:59Z"
        )
    ]
    result_rows = collect_sorted_rows(query("trending_repos_stream", rows))
    assert {row[0].hour for row in result_rows} == set(range(1, 12))
    top_repos = (
        "".join(row[2] * row[3] for row in result_rows if row[0].hour == hour)
        for hour in (5, 6, 7)
    )
    assert list(top_repos) == ["abcdefghij", "kkabcdefghi", "k"]


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("repo_health", ["z24", "b25", "a25"]),
        ("branch_activity", ["z24", "a25", "b25"]),
        ("contributor_consistency", ["a25"] * 5 + ["b25"] * 6 + ["z24"] * 5),
    ],
)
def test_gold_tables_have_expected_sort_order(query, name, order):
    rows = [
        *make_team_commits("2025-01-02", "b", 6),
        *make_team_commits("2024-12-09", "z", 5),
        *make_team_commits("2025-01-02", "a", 5),
    ]
    assert [
        f"{row.repo_name}{row.year % 100}" for row in query(name, rows).collect()
    ] == order
