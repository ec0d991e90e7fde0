"""Valid timestamps at and beyond the boundaries of years 1-9999 are processed like any others."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from commitlake.catalogue import discover_queries
from commitlake.schemas import (
    DELIVERED_EVENT_SCHEMA,
    EVENT_SCHEMA,
    LISTING_SCHEMA,
    RUN_SCHEMA,
)
from commitlake.silver.cleaning import clean_events
from commitlake.sources import datasets
from tests.building import at, dump_lines, make_df, make_payload_commit, push

# Their UTC dates are in the years 1, 0, 9999 and 10000.
EXTREME_TIMESTAMPS = (
    "0001-01-01T00:00:00Z",
    "0001-01-01T00:00:00+05",
    "9999-12-31T23:59:59Z",
    "9999-12-31T23:59:59-08",
)

# Query name -> (SQL expression to evaluate on the result, expected values).
EXPECTED = {
    "hourly_end_to_end": ("year * 10 + total", [5, 15, 99_995, 100_005] * 3),
    "repo_health_refresh": (
        "year * 100 + commit_count + int(refreshed)",
        [11, 111, 999_911, 1_000_011],
    ),
    "land_events_by_hour": ("event_count", [2] * 4),
    "repo_health_stream": ("year * 10 + commit_count", [5, 15, 99_995, 100_005]),
    "contributor_consistency_stream": ("year", [0, 1, 9999, 10_000] * 5),
    "repo_silence_stream": ("unix_seconds(silent_since)", [-62_135_596_800]),
    "branch_counts_stream": (
        "year(date) * 10 + commit_count",
        [5, 15, 99_995, 100_005],
    ),
    "event_volume_stream": ("deliveries", [1] * 8),
    "trending_repos_stream": ("account_count", [1] * 23),
    "push_sessions_stream": ("push_count", [1] * 4),
    "branch_first_push_stream": ("push_count", [1] * 4),
}


def events() -> list[dict]:
    commits = [make_payload_commit(f"c{i}", f"p{i}") for i in range(5)]
    pushes = [push(created_at=ts, commits=commits) for ts in EXTREME_TIMESTAMPS]
    return pushes + [
        push("main", type="CreateEvent", created_at=ts) for ts in EXTREME_TIMESTAMPS
    ]


@pytest.fixture(scope="module")
def figures(spark, tmp_path_factory):
    """Run the queries in a thread pool, on dumps that arrive across both hourly cycles."""
    data_dir = str(tmp_path_factory.mktemp("extreme"))
    hours = ("2025-01-31 09:00", "2025-02-01 09:00")
    dump_events = events()
    delivered_events = [event | {"dump_hour": at(hours[0])} for event in events()]
    tables = {
        datasets.commits.path: clean_events(make_df(spark, events(), EVENT_SCHEMA)),
        datasets.events.path: make_df(spark, delivered_events, DELIVERED_EVENT_SCHEMA),
        datasets.lines.path: dump_lines(
            spark, {hours[0]: dump_events[:1], hours[1]: dump_events}
        ),
        datasets.listing.path: make_df(
            spark, [(at(hour), at(hour)) for hour in hours], LISTING_SCHEMA
        ),
        datasets.runs.path: make_df(
            spark, [(1, at("2025-01-31 12:00")), (2, at("2025-02-02"))], RUN_SCHEMA
        ),
    }
    for get_path, df in tables.items():
        df.write.parquet(get_path(data_dir))

    def run_query(name: str) -> list[int]:
        result_df = discover_queries()[name](spark, data_dir)
        return sorted(
            value for (value,) in result_df.selectExpr(EXPECTED[name][0]).collect()
        )

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in EXPECTED}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_handles_extreme_timestamps(figures, name):
    assert figures[name].result() == sorted(EXPECTED[name][1])
