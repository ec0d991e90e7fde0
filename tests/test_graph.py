"""Test graph algorithms against pure Python references, on graphs with account and repo hubs."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from commitlake.graph import centrality, queries, sql
from commitlake.graph.communities import detect_communities
from commitlake.graph.network import ACCOUNT, REPO, Network, build_account_repo_edges
from commitlake.graph.similarity import find_related_repos
from tests.building import EDGE_SCHEMA, commit, make_df
from tests.comparing import assert_rows_equal, sort_rows, collect_sorted_rows, run_sql


def generate_edges() -> set[tuple[int, str]]:
    """Generate random edges plus a biclique, two hub accounts, a hub repo, a path and a disconnected component."""
    rng = random.Random(1)
    edges = {(rng.randrange(60), f"r{rng.randrange(50)}") for _ in range(130)}
    edges |= {(account, f"r{repo}") for account in range(6) for repo in range(7)}
    edges |= {
        (hub, f"r{repo}")
        for hub in (100, 101)
        for repo in range(70)
        if rng.random() < 0.8
    }
    edges |= {(account, "hub") for account in range(55)}
    edges |= {
        (200 + step, f"tail{step + offset}") for step in range(4) for offset in (0, 1)
    }
    return edges | {(0, "tail0"), (300, "island"), (301, "island"), (300, "300")}


EDGES = generate_edges()


def build_adjacency(edges) -> dict:
    adjacency = defaultdict(set)
    for account, repo in edges:
        adjacency[account].add(repo)
        adjacency[repo].add(account)
    return adjacency


def parse_node_id(node_type: str, node: str) -> int | str:
    return int(node) if node_type == "account" else node


def compute_modularity(edges, labels: dict) -> float:
    volumes = Counter(labels[node] for edge in edges for node in edge)
    internal_edge_count = sum(
        labels[account] == labels[repo] for account, repo in edges
    )
    return internal_edge_count / len(edges) - sum(
        (v / (2 * len(edges))) ** 2 for v in volumes.values()
    )


@pytest.fixture(scope="module")
def network(spark):
    sharded_network = Network.of(make_df(spark, EDGES, EDGE_SCHEMA), links_per_shard=16)
    assert set(sharded_network.hubs) == {ACCOUNT, REPO}
    return sharded_network


def test_edges_exclude_accounts_with_any_bot_login(spark):
    rows = [
        commit(actor_id=1),
        commit(actor_id=1, actor_login="helper[bot]", repo_name=None),
        commit(actor_id=2, actor_login=None),
        commit(actor_id=2, actor_login="helper[BOT]"),
        commit(actor_id=None),
    ]
    assert collect_sorted_rows(build_account_repo_edges(make_df(spark, rows))) == [
        (2, "acme/app")
    ]


@pytest.mark.parametrize("iterations", [5, 6])
def test_influence_matches_synchronous_pagerank(network, iterations):
    adjacency = build_adjacency(EDGES)
    ranks = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(iterations):
        ranks = {
            node: 0.15 / len(adjacency)
            + 0.85 * sum(ranks[n] / len(adjacency[n]) for n in adjacency[node])
            for node in adjacency
        }
    expected = sort_rows(
        (n, len(adjacency[n]), ranks[n]) for n in adjacency if isinstance(n, str)
    )
    assert_rows_equal(
        collect_sorted_rows(centrality.influence(network, iterations)), expected
    )


def test_distances_match_reference_bfs(network):
    adjacency = build_adjacency(EDGES)
    hops = {"hub": 0}
    queue = ["hub"]
    for node in queue:
        for neighbour in adjacency[node] - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    repos = (node for node in adjacency if isinstance(node, str))
    expected = sort_rows((r, "hub", hops[r] // 2 if r in hops else None) for r in repos)
    assert collect_sorted_rows(centrality.compute_bfs_distances(network)) == expected


@pytest.mark.parametrize("few_changes", [0, 1])
def test_core_numbers_match_sequential_k_core_peeling(
    network, monkeypatch, few_changes
):
    monkeypatch.setattr(centrality, "FEW_CHANGES", few_changes)
    adjacency = build_adjacency(EDGES)
    remaining = build_adjacency(EDGES)
    expected = {}
    core_number = 0
    while remaining:
        node = min(remaining, key=lambda n: len(remaining[n]))
        core_number = max(core_number, len(remaining[node]))
        expected[node] = (len(adjacency[node]), core_number)
        for neighbour in remaining.pop(node):
            remaining[neighbour].remove(node)
    actual = collect_sorted_rows(centrality.compute_core_numbers(network))
    assert len(actual) == len(expected) and core_number > 5
    assert {parse_node_id(*row[:2]): row[2:] for row in actual} == expected


@pytest.mark.parametrize("wide_above", [0, 4, 20, 1000])
def test_related_repos_match_exact_jaccard_for_any_degree_threshold(
    network, wide_above
):
    adjacency = build_adjacency(EDGES)
    candidates_by_repo = defaultdict(list)
    for source_repo, related_repo in itertools.permutations(
        {repo for _, repo in EDGES}, 2
    ):
        if (shared_count := len(adjacency[source_repo] & adjacency[related_repo])) >= 2:
            candidates_by_repo[source_repo].append(
                (
                    -shared_count
                    / len(adjacency[source_repo] | adjacency[related_repo]),
                    related_repo,
                    shared_count,
                )
            )
    expected = sort_rows(
        (repo, rank, related_repo, shared_count, -neg_jaccard)
        for repo, candidates in candidates_by_repo.items()
        for rank, (neg_jaccard, related_repo, shared_count) in enumerate(
            sorted(candidates)[:5], start=1
        )
    )
    assert (
        collect_sorted_rows(find_related_repos(network, wide_above=wide_above))
        == expected
    )


def test_detects_planted_communities_regardless_of_edge_order(spark):
    memberships = itertools.product(range(6), range(4), range(3))
    edges = [
        (10 * team + member, f"t{team}/r{repo}") for team, member, repo in memberships
    ]
    edges += [(0, "t1/r0"), (20, "t3/r0")]
    actual = collect_sorted_rows(
        detect_communities(Network.of(make_df(spark, edges, EDGE_SCHEMA)))
    )
    reordered_df = make_df(spark, reversed(edges), EDGE_SCHEMA).repartition(5)
    assert collect_sorted_rows(detect_communities(Network.of(reordered_df))) == actual
    labels = {parse_node_id(*row[:2]): row[3] for row in actual}
    assert all(labels[account] == labels[repo] for account, repo in edges[:-2])
    assert {size for *_, size in actual} == {7}


def test_sample_data_communities_have_high_modularity(spark, sample_data):
    edges = collect_sorted_rows(run_sql(sql.ACCOUNT_REPO_EDGES, sample_data))
    actual = {
        parse_node_id(*r[:2]): r[2:]
        for r in collect_sorted_rows(queries.repo_communities(spark, sample_data))
    }
    labels = {node: community for node, (_, community, _) in actual.items()}
    community_sizes = Counter(labels.values())
    adjacency = build_adjacency(edges)
    assert actual == {
        node: (len(adjacency[node]), labels[node], community_sizes[labels[node]])
        for node in adjacency
    }
    assert compute_modularity(edges, labels) > 0.8
