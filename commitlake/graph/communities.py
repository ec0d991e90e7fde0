"""Community detection on the account-repository graph by parallel greedy modularity merging."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.graph.network import ACCOUNT, NODE_TYPE, REPO, Network, to_node_columns
from commitlake.operators.components import contract_edges, resolve_final_groups
from commitlake.operators.joins import Join, choose_join
from commitlake.sources.scratch import materialize


def detect_communities(network: Network) -> DataFrame:
    """Return each node's `community`, labelled by a member's node ID, and the community size."""
    levels = compute_merge_levels(network)
    accounts, repos = (
        to_node_columns(assign_communities(network, side, levels), side)
        for side in (ACCOUNT, REPO)
    )
    members = materialize(accounts.union(repos), "members")
    sizes = members.groupBy("community").agg(F.count("*").alias("community_size"))
    with_sizes = choose_join(network.is_large)(
        members, materialize(sizes, "sizes"), ["community"]
    )
    return with_sizes.select(
        "node_type", "node", "degree", "community", "community_size"
    )


def assign_communities(
    network: Network, side: str, levels: list[DataFrame]
) -> DataFrame:
    """Return one side's nodes with their `degree` and `community` after applying `levels`."""
    nodes = network.degrees(side).withColumn("community", _build_node_id(side))
    if not levels:
        return nodes
    groups = resolve_final_groups(levels, choose_join(network.is_large))
    with_groups = nodes.join(groups.toDF("community", "group"), "community", "left")
    return with_groups.select(
        side, "degree", F.coalesce("group", "community").alias("community")
    )


def compute_merge_levels(
    network: Network, min_gain: float = 0.01, max_levels: int = 100
) -> list[DataFrame]:
    """Return one mapping per level from each merging community (`node`) to its new `group`.

    Every node starts in its own community. At each level, communities merge with the neighbour
    that gives the largest modularity gain, and the graph is contracted to the merged communities.
    Iteration stops at the first level that gains less than `min_gain`, which is discarded. The
    algorithm is deterministic and only merges connected nodes.
    """
    edges = network.links.select(
        _build_node_id(ACCOUNT), _build_node_id(REPO), F.lit(1)
    ).toDF("a", "b", "links")
    volumes = _compute_volumes(edges)
    join = choose_join(network.is_large)
    levels, modularity = [], -1.0
    while network.link_count and len(levels) < max_levels:
        candidates = _find_merge_candidates(edges, volumes, network.link_count, join)
        merges = materialize(_resolve_merges(candidates, join), "merges")
        edges = materialize(
            contract_edges(edges, merges, join)
            .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .agg(F.sum("links").alias("links")),
            "edges",
        )
        volumes = _compute_volumes(edges)
        previous_modularity = modularity
        modularity = _compute_modularity(volumes, network.link_count)
        if modularity - previous_modularity < min_gain:
            break
        levels.append(merges)
    return levels


def _build_node_id(side: str) -> Column:
    return F.concat_ws(":", F.lit(NODE_TYPE[side]), side)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = (
        F.struct(F.col(src).alias("node"), F.col(dst).alias("partner"))
        for src, dst in ("ab", "ba")
    )
    return edges.select("*", F.inline(F.array(*directions)))


def _compute_volumes(edges: DataFrame) -> DataFrame:
    """Compute each community's total degree (`volume`) and internal degree (`inside`)."""
    internal_weight = F.when(
        F.col("node") == F.col("partner"), F.col("links")
    ).otherwise(0)
    volumes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.sum("links").alias("volume"), F.sum(internal_weight).alias("inside"))
    )
    return materialize(volumes, "volumes")


def _compute_modularity(volumes: DataFrame, edge_count: int) -> float:
    """Compute modularity from exact sums so partitioning cannot affect the stopping condition."""
    volume = F.col("volume").cast("decimal(18, 0)")
    internal_degree, sum_of_squares = volumes.agg(
        F.sum("inside"), F.sum(volume * volume)
    ).first()
    return (
        internal_degree / (2 * edge_count) - int(sum_of_squares) / (2 * edge_count) ** 2
    )


def _find_merge_candidates(
    edges: DataFrame, volumes: DataFrame, edge_count: int, join: Join
) -> DataFrame:
    """Find each community's neighbour with the largest positive modularity gain."""
    edges = edges.filter(F.col("a") != F.col("b"))
    for endpoint in "ab":
        edges = join(
            edges,
            volumes.select("node", "volume").toDF(endpoint, f"volume_{endpoint}"),
            [endpoint],
        )
    expected_weight = (
        F.col("volume_a").cast("double") * F.col("volume_b") / (2 * edge_count)
    )
    candidate_edges = edges.withColumn("gain", F.col("links") - expected_weight).filter(
        F.col("gain") > 0
    )
    # Break ties by edge hash so nodes along a uniform path can pair up in parallel.
    best_partner = F.max(F.struct("gain", F.xxhash64("a", "b"), "partner"))["partner"]
    return materialize(
        _symmetrize_edges(candidate_edges)
        .groupBy("node")
        .agg(best_partner.alias("partner")),
        "partners",
    )


def _resolve_merges(candidates: DataFrame, join: Join) -> DataFrame:
    """Accept only the merges that cannot chain into one oversized community.

    Communities that select each other merge. A community that no other selected joins its
    partner's group. All remaining merges are deferred.
    """
    reversed_candidates = candidates.select(
        F.col("partner").alias("node"), F.col("node").alias("partner")
    )
    with_pair_id = candidates.withColumn("pair", F.least("node", "partner"))
    merge_targets = materialize(
        reversed_candidates.join(with_pair_id, ["node", "partner"], "left")
        .groupBy("node")
        .agg(F.coalesce(F.min("pair"), "node").alias("group")),
        "anchors",
    )
    leaves = candidates.join(merge_targets, "node", "left_anti")
    leaf_merges = join(
        leaves, merge_targets.withColumnRenamed("node", "partner"), ["partner"]
    )
    return merge_targets.union(leaf_merges.select("node", "group"))
