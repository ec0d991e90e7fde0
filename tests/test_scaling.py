"""Tests for the physical plans and hot-key handling that keep jobs fast on large, skewed data."""

import itertools
import random
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.catalogue import discover_queries
from commitlake.gold import branches
from commitlake.gold.activity import filter_human_activity
from commitlake.gold.health import repo_health
from commitlake.graph import similarity
from commitlake.graph.network import ACCOUNT, Network
from commitlake.models import recommendations
from commitlake.operators import sequence
from commitlake.operators.ranking import top_n_per_group
from commitlake.session import session_setting
from commitlake.silver.cleaning import clean_events
from commitlake.sources import datasets, dumps
from commitlake.sources.scratch import materialize
from tests.building import EDGE_SCHEMA, at, make_df
from tests.comparing import (
    assert_tables_equal,
    collect_sorted_rows,
    run_sql,
    get_reference_sql,
)


@pytest.fixture
def plan_of(capsys):
    """Return a function that executes a DataFrame and captures its final physical plan."""

    def get_final_plan(df: DataFrame) -> str:
        df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.partition("\n+- == Initial Plan ==")[0]

    return get_final_plan


def test_cleaning_parses_once_and_deduplicates_before_single_shuffle(
    spark, sample_data, plan_of
):
    plan = plan_of(clean_events(dumps.parse_pushes(datasets.lines(spark, sample_data))))
    assert plan.count("from_json(StructField(values") == 1
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
    assert "Python" not in plan


def test_repo_health_scans_once_with_column_pruning_and_partial_top_n(
    spark, sample_data, plan_of
):
    plan = plan_of(
        repo_health(filter_human_activity(datasets.commits(spark, sample_data)))
    )
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert (
        re.sub(r"#\d+", "", scanned_columns)
        == "created_at,repo_name,author_email,author_name"
    )
    assert re.search(r"WindowGroupLimit.*Partial", plan)


def test_branch_activity_scans_silver_once(spark, sample_data, plan_of, monkeypatch):
    plans = []

    def spy_with_tile(df: DataFrame, *args):
        plans.append(plan_of(df))
        return sequence.with_tile(df, *args)

    monkeypatch.setattr(branches, "with_tile", spy_with_tile)
    branches.branch_activity(
        filter_human_activity(datasets.commits(spark, sample_data))
    )
    assert plans[0].count("FileScan") == 1


def test_large_top_n_is_limited_per_shard_first(spark, plan_of):
    df = spark.range(5000).withColumn("kind", F.col("id") % 2)
    ranked_df = top_n_per_group(df, ["kind"], [F.desc("id")], 1001)
    assert plan_of(ranked_df).count("Window [") == 2
    assert collect_sorted_rows(ranked_df) == [
        (n, n % 2, (5001 - n) // 2) for n in range(2998, 5000)
    ]


def test_cached_edges_join_without_shuffle_and_are_unpersisted_on_exit(spark, plan_of):
    edges = [
        (account, f"r{repo}") for account in range(9) for repo in range(account * 2)
    ]
    network = Network.of(make_df(spark, edges, EDGE_SCHEMA), links_per_shard=10)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        with network.pinned() as cached_network:
            cached_plan = plan_of(
                cached_network.send(network.degrees(ACCOUNT), ACCOUNT)
            )
        uncached_plan = plan_of(cached_network.send(network.degrees(ACCOUNT), ACCOUNT))
    plan_above_scan, cache_scan, _ = cached_plan.partition("InMemoryTableScan")
    assert cache_scan and "Exchange" not in plan_above_scan
    assert "InMemoryTableScan" not in uncached_plan


@pytest.fixture
def stored_rows(monkeypatch) -> dict[str, int]:
    """Record the row count of each DataFrame materialized by the related-repository search."""
    row_counts = {}

    def spy_materialize(df: DataFrame, label: str) -> DataFrame:
        materialized_df = materialize(df, label)
        row_counts[label] = materialized_df.count()
        return materialized_df

    monkeypatch.setattr(similarity, "materialize", spy_materialize)
    return row_counts


def test_accounts_linked_to_every_repo_do_not_generate_all_pairs(spark, stored_rows):
    teams = list(itertools.combinations(range(40), 2))
    edges = [(account, str(team)) for team in teams for account in (*team, 100, 101)]
    related_df = similarity.find_related_repos(
        Network.of(make_df(spark, edges, EDGE_SCHEMA)), wide_above=10
    )
    assert related_df.count() == 5 * len(teams)
    assert stored_rows["candidates"] < 20 * len(teams)


def test_many_high_degree_accounts_per_repo_do_not_generate_all_pairs(
    spark, stored_rows, monkeypatch
):
    monkeypatch.setattr(similarity, "TARGETS_PER_SHARD", 100)
    rng, max_row_counts = random.Random(1), []
    for num_repos in (300, 600):
        teams = {
            f"r{n}": set(rng.sample(range(16), rng.choice((5, 8, 8))))
            for n in range(num_repos)
        }
        for repo_index in range(0, num_repos, 5):
            teams[f"r{repo_index}"].add(100 + repo_index // 20)
        edges = [(account, repo) for repo in teams for account in teams[repo]]
        actual = collect_sorted_rows(
            similarity.find_related_repos(
                Network.of(make_df(spark, edges, EDGE_SCHEMA))
            )
        )
        max_row_counts.append(max(stored_rows.values()))
    assert max_row_counts[1] < 2.5 * max_row_counts[0] and stored_rows[
        "offers"
    ] <= 6 * len(teams)

    def find_most_similar(repo: str) -> list[str]:
        jaccard = {
            o: len(teams[repo] & teams[o]) / len(teams[repo] | teams[o]) for o in teams
        }
        return sorted(
            teams.keys() - {repo}, key=lambda other: (-jaccard[other], other)
        )[:5]

    expected = [other for repo in sorted(teams) for other in find_most_similar(repo)]
    assert [row[2] for row in actual] == expected


def test_sharding_hub_nodes_preserves_recommendations(spark, monkeypatch):
    edges = [
        (account, f"o{n % 3}/r{n}")
        for account in (1, 2, 5)
        for n in range(5, 30, account)
    ]
    edges = make_df(spark, [*edges, (9, "o0/r0"), (9, "o1/r1")], EDGE_SCHEMA)
    expected_df = recommendations.recommend(Network.of(edges))
    monkeypatch.setattr(recommendations, "PLACES_PER_CHUNK", 4)
    assert_tables_equal(
        recommendations.recommend(Network.of(edges, links_per_shard=8)), expected_df
    )


def test_large_hourly_dump_is_split_into_multiple_files(spark, tmp_path):
    store = dumps.BronzeStore(spark, str(tmp_path))
    hour = at("2025-01-31 09:00")
    lines_df = spark.range(3 * dumps.LINES_PER_FILE).select(F.lit(hour), F.lit("{}"))
    store.land(lines_df.toDF("dump_hour", "line"))
    assert len(list(Path(store.folder(hour)).glob("*.gz"))) == 3
    num_partitions = store.read().select(F.spark_partition_id()).distinct().count()
    assert num_partitions >= min(3, spark.sparkContext.defaultParallelism)


@pytest.mark.parametrize(
    "name",
    ["branch_activity", "push_ancestry", "release_lead_time", "repo_name_history"],
)
def test_range_partitioning_hot_keys_preserves_results(
    spark, awkward_data, monkeypatch, name
):
    monkeypatch.setattr(sequence, "ROWS_PER_RANGE", 7)
    query = discover_queries()[name]
    assert_tables_equal(
        query(spark, awkward_data), run_sql(get_reference_sql(query), awkward_data)
    )
