"""Tests for the timestamp, ref, author and JSON parsing column expressions."""

import datetime as dt
import json

import pytest

from commitlake.functions import time
from commitlake.functions.authors import is_human
from commitlake.functions.events import parse_event_id, strip_branch_prefix
from commitlake.functions.json_lines import parse_object
from commitlake.schemas import EVENT_SCHEMA, LONG, STRING, TIMESTAMP, record
from tests.building import at, commit, make_df, make_payload_commit, push
from tests.comparing import collect_sorted_rows
from tests.corrupting import (
    generate_corrupted_lines,
    generate_injection_lines,
    parse_json_object,
)


def evaluate(spark, expression, values, data_type=STRING) -> dict:
    """Evaluate the expression on a `value` column and map each input to its result."""
    values = list(values)
    df = make_df(spark, enumerate(values), record(number=LONG, value=data_type))
    results = df.select("number", expression.alias("result")).toArrow().to_pylist()
    return {values[row["number"]]: row["result"] for row in results}


def test_parse_event_time_requires_whole_seconds_and_basic_utc_offset(spark):
    expected = {
        "2025-01-31T23:30:00Z": at("2025-01-31 23:30"),
        "2025-01-31T23:30:00-08": at("2025-02-01 07:30"),
        "2025-01-31T03:00:00+0530": at("2025-01-30 21:30"),
        "2024-02-29T00:00:00Z": at("2024-02-29 00:00"),
        "2025-02-29T00:00:00Z": None,
        "2025-01-31T24:00:00Z": None,
        "2025-01-31T23:30:00+05:30": None,
        "2025-01-31T23:30:00+99": None,
        "2025-01-31T23:30:00.250Z": None,
        "2025-01-31T23:30:00": None,
        "2025-01-31T23:30:00Z\n": None,
        " 2025-01-31T23:30:00Z": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, time.parse_event_time("value"), expected) == expected


def test_utc_date_and_hour_truncate_before_and_after_epoch(spark):
    timestamps = [
        at("2025-01-31 23:59:59.999999"),
        at("2025-02-01"),
        at("1969-12-31 23:59:59.5"),
    ]
    dates = evaluate(spark, time.utc_date("value"), timestamps, TIMESTAMP)
    hours = evaluate(spark, time.utc_hour("value"), timestamps, TIMESTAMP)
    assert dates == {ts: ts.date() for ts in timestamps}
    assert hours == {
        ts: ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    }


@pytest.mark.parametrize("scattered", [0, 2000])
def test_is_on_dates_matches_only_given_dates(spark, scattered):
    dates = {dt.date(2025, 1, day) for day in (2, 3, 5)}
    dates |= {
        dt.date(2000, 1, 1) + dt.timedelta(days=2 * step) for step in range(scattered)
    }
    midnights = [at(f"2025-01-0{day}") for day in range(1, 8)]
    timestamps = midnights + [ts - dt.timedelta(microseconds=1) for ts in midnights]
    actual = evaluate(spark, time.is_on_dates("value", dates), timestamps, TIMESTAMP)
    assert actual == {ts: ts.date() in dates for ts in timestamps}
    assert not any(
        evaluate(spark, time.is_on_dates("value", []), timestamps, TIMESTAMP).values()
    )


def test_parse_event_id_returns_null_for_invalid_int64(spark):
    expected = {
        "42": 42,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "1.5": None,
        "": None,
    }
    assert evaluate(spark, parse_event_id("value"), expected) == expected


def test_strip_branch_prefix_removes_only_one_leading_prefix(spark):
    expected = {
        "refs/heads/feat/x": "feat/x",
        "refs/heads/refs/heads/x": "refs/heads/x",
        "refs/heads/": "",
        "refs/tags/v1": "refs/tags/v1",
        "x/refs/heads/y": "x/refs/heads/y",
    }
    assert evaluate(spark, strip_branch_prefix("value"), expected) == expected


def test_bot_markers_match_substrings_and_are_configurable(spark):
    commits_df = make_df(
        spark,
        [
            commit(author_name="Ann"),
            commit(author_name="Abbott"),
            commit(author_name="helper[bot]"),
            commit(author_name="GitHub Actions"),
            commit(author_name="Runner", author_email="ACTION@github.com"),
            commit(author_name="Builder", author_email="1+github-actions@github.com"),
            commit(author_name=None),
        ],
    )
    assert collect_sorted_rows(commits_df.filter(is_human()), "author_name") == [
        ("Ann",)
    ]
    assert (
        commits_df.filter(is_human(name_marks=["[bot]"], email_marks=[])).count() == 5
    )


def test_type_mismatch_nulls_only_affected_field(spark):
    line = json.dumps(
        push(id=7, actor={"id": "x", "login": 5}, commits="none", Type="other")
    )
    event = evaluate(spark, parse_object("value", EVENT_SCHEMA), [line])[line]
    assert (event["id"], event["type"]) == ("7", "PushEvent")
    assert event["actor"] == {"id": None, "login": "5"}
    assert (event["payload"]["head"], event["payload"]["commits"]) == ("h1", None)
    assert event["created_at"] == "2025-01-31T09:30:00Z"


def test_parse_object_accepts_exactly_one_json_object_per_line(spark):
    valid_line = json.dumps(push(extra=[1.5, True, {"a": None}]))
    lines = {
        valid_line,
        "{}",
        "[]",
        f"[{valid_line}]",
        valid_line * 2,
        f"{valid_line},{valid_line}",
        "{'id':1}",
        "null",
    }
    lines |= (
        generate_corrupted_lines(valid_line)
        | generate_injection_lines(valid_line)
        | generate_corrupted_lines(json.dumps(push(commits=[7, {}])))
    )
    parsed = evaluate(spark, parse_object("value", EVENT_SCHEMA), sorted(lines))
    accepted = [line for line, event in parsed.items() if event is not None]
    assert accepted == [line for line in parsed if parse_json_object(line) is not None]


def test_type_mismatch_nulls_only_affected_array_element(spark):
    valid_commit = make_payload_commit(message="{")
    bad_author_commit = make_payload_commit(author=5)
    events = [
        push(commits=[valid_commit, invalid, bad_author_commit])
        for invalid in (7, "x", json.dumps(valid_commit), [valid_commit], None)
    ]
    parsed = evaluate(
        spark, parse_object("value", EVENT_SCHEMA), map(json.dumps, events)
    )
    for event in events:
        line = json.dumps(event)
        event["payload"]["commits"] = [
            valid_commit,
            None,
            bad_author_commit | {"author": None},
        ]
        assert parsed[line] == event
