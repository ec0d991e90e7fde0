"""Tests for the generic operators, checked against plain Python reference results."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from commitlake.operators import components, sequence
from commitlake.operators.components import connected_components
from commitlake.operators.dedup import deduplicate_by_key
from commitlake.operators.forest import resolve_root_paths
from commitlake.operators.joins import (
    skew_aware_lookup,
    salted_join,
    null_safe_anti_join,
)
from commitlake.operators.quantiles import exact_percentile
from commitlake.operators.sequence import (
    PrecedingLast,
    Ordering,
    PrecedingSum,
    as_of_join,
    with_preceding_aggregates,
)
from commitlake.operators.spans import merge_spans, build_spans
from commitlake.schemas import LONG, TIMESTAMP, record
from commitlake.session import session_setting
from tests.building import at, make_df
from tests.comparing import assert_tables_equal, sort_rows, collect_sorted_rows


def make_long_df(spark, rows, *columns):
    return make_df(spark, rows, record(**dict.fromkeys(columns, LONG)))


@pytest.fixture(params=[8, 1000], ids=["hot-keys", "no-hot-keys"])
def by_step(request, monkeypatch) -> Ordering:
    monkeypatch.setattr(sequence, "ROWS_PER_RANGE", request.param)
    monkeypatch.setattr(sequence, "MAX_RANGES", 12)
    return Ordering(["key"], ["step"])


def test_deduplicate_keeps_smallest_row_and_treats_null_keys_as_equal(spark):
    df = make_long_df(
        spark, [(2, None, 1), (1, None, 9), (5, 7, 0), (None, 7, 3)], "x", "key", "y"
    )
    assert collect_sorted_rows(deduplicate_by_key(df, ["key"])) == [
        (None, 7, 3),
        (1, None, 9),
    ]


def test_null_safe_anti_join_matches_null_keys(spark):
    df = make_long_df(spark, [(None, 1), (None, 2), (1, 1), (0, 1)], "a", "b")
    existing_df = make_long_df(spark, [(None, 1), (1, 1), (1, 1)], "a", "b")
    assert collect_sorted_rows(null_safe_anti_join(df, existing_df, ["a", "b"])) == [
        (None, 2),
        (0, 1),
    ]


def test_preceding_aggregates_include_all_earlier_rows_per_key(spark, by_step):
    rng, expected = random.Random(1), []
    for key, size in enumerate((120, 9, 1)):
        last, total = None, 0
        for step in sorted(rng.sample(range(-100, 100), size)):
            value = rng.randrange(50) if rng.random() < 0.15 else None
            expected.append((key, step, value, last, total))
            if value is not None:
                last, total = value, total + value
    df = make_long_df(
        spark, [row[:3] for row in reversed(expected)], "key", "step", "value"
    )
    value = F.col("value")
    result_df = with_preceding_aggregates(
        df, by_step, last=PrecedingLast(value), total=PrecedingSum(value)
    )
    assert collect_sorted_rows(result_df) == expected


def test_with_tile_matches_window_ntile(spark, by_step):
    sizes = (1, 9, 10, 11, 29, 30, 137)
    df = make_long_df(
        spark, [(size, -step) for size in sizes for step in range(size)], "key", "step"
    )
    expected_df = df.withColumn("tile", F.ntile(10).over(by_step.window()))
    assert_tables_equal(sequence.with_tile(df, by_step, 10, "tile"), expected_df)


@pytest.mark.parametrize("inclusive", [True, False])
def test_as_of_join_finds_the_nearest_earlier_candidate(spark, by_step, inclusive):
    rng = random.Random(2)
    rows = [(rng.randrange(3), rng.randrange(60)) for _ in range(200)]
    candidates = [
        (key, step, step) for key in (0, 1) for step in rng.sample(range(60), 8)
    ]

    def find_nearest(key, step):
        earlier_steps = (
            s for k, s, _ in candidates if k == key and s < step + inclusive
        )
        return max(earlier_steps, default=None)

    joined_df = as_of_join(
        make_long_df(spark, rows, "key", "step"),
        make_long_df(spark, candidates, "key", "step", "found"),
        by_step,
        "found",
        inclusive,
    )
    assert collect_sorted_rows(joined_df) == sort_rows(
        (*row, find_nearest(*row)) for row in rows
    )


@pytest.mark.parametrize("percent", [1, 50, 95, 100])
def test_exact_percentile_returns_nearest_rank_value(spark, percent):
    rng = random.Random(3)
    groups = {
        size: [rng.randrange(-20, 80) for _ in range(size)] for size in (1, 2, 20, 301)
    }
    rows = [(size, value) for size in groups for value in [*groups[size], None]]
    df = make_long_df(spark, [*rows, (0, None)], "key", "value")
    assert collect_sorted_rows(
        exact_percentile(df, ["key"], "value", percent, bucket_width=8)
    ) == [
        (size, sorted(groups[size])[math.ceil(size * percent / 100) - 1])
        for size in groups
    ]


def test_spans_split_only_when_gap_exceeds_threshold(spark):
    times = ["10:00", "10:30", "10:31", "11:01:00.000001", "11:20", "15:00"]
    timestamps = [at(f"2025-01-01 {time}") for time in times]
    df = make_df(spark, [(1, ts) for ts in timestamps], record(key=LONG, at=TIMESTAMP))
    merged_df = merge_spans(build_spans(df, ["key"], "at", 1800), ["key"], 1800)
    assert collect_sorted_rows(merged_df) == [
        (1, timestamps[i], timestamps[j]) for i, j in ((0, 2), (3, 4), (5, 5))
    ]


@pytest.mark.parametrize("large_bytes", [components.LARGE_BYTES, 2000])
def test_connected_components_handles_long_chains_and_large_stars(
    spark, monkeypatch, large_bytes
):
    monkeypatch.setattr(components, "LARGE_BYTES", large_bytes)
    chain = random.Random(4).sample(range(500), 500)
    edges = [*zip(chain, chain[1:]), *((1000, leaf) for leaf in range(1001, 1300))]
    edges += [(2000, 2001), (2001, 2000), (2000, 2000), (3000, 3000)]
    nodes_by_component = defaultdict(set)
    for node, component in collect_sorted_rows(
        connected_components(make_long_df(spark, edges, "a", "b"))
    ):
        nodes_by_component[component].add(node)
    expected = [set(range(500)), set(range(1000, 1300)), {2000, 2001}]
    assert sorted(nodes_by_component.values(), key=min) == expected
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_resolve_root_paths_handles_deep_trees(spark):
    rng = random.Random(5)
    edges = []
    expected = {0: (0, 0), 1: (1, 0)}
    for node in range(2, 700):
        parent = max(node % 2, node - rng.choice((2, 2, 2, 6)))
        distance = rng.randrange(1, 4)
        edges.append((node, parent, distance))
        root, parent_root_distance = expected[parent]
        expected[node] = (root, parent_root_distance + distance)
    paths_df = resolve_root_paths(
        make_long_df(spark, edges, "node", "target", "distance")
    )
    assert collect_sorted_rows(paths_df) == [
        (node, *expected[node]) for node in range(2, 700)
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_joins_match_plain_join_and_salting_distributes_hot_keys(spark, how):
    rows = [(n % 3 and n % 700, n) for n in range(3000)] + [(None, 0)] * 150
    skewed_df = make_long_df(spark, rows, "k", "n")
    lookup_df = skewed_df.groupBy("k").count().filter("k IS NULL OR k < 600")
    expected = skewed_df.join(lookup_df, "k", how).toArrow()
    assert_tables_equal(
        skew_aware_lookup(skewed_df, lookup_df, ["k"], "count", how), expected
    )
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            salted = salted_join(skewed_df, lookup_df, ["k"], how)
            salted = salted.withColumn("task", F.spark_partition_id()).toArrow()
    assert_tables_equal(salted.drop_columns("task"), expected)
    assert (
        len(
            {task for key, task in collect_sorted_rows(salted, "k", "task") if key == 0}
        )
        > 3
    )
