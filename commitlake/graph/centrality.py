"""Centrality metrics for repositories and accounts: PageRank, BFS distance and k-core numbers."""

import math
from dataclasses import replace
from itertools import count, cycle

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitlake.graph.network import (
    ACCOUNT,
    OPPOSITE_SIDE,
    REPO,
    Network,
    to_node_columns,
)
from commitlake.operators.joins import LARGE_BYTES, choose_join
from commitlake.sources.scratch import (
    materialize,
    new_scratch_path,
    get_materialized_bytes,
)

# Number of message-passing steps in one query plan before the result is materialized.
STEPS_PER_QUERY = 4

# Large networks switch to incremental updates once core estimates drop by less than this per edge.
FEW_CHANGES = 0.02


def influence(
    network: Network, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each repository's PageRank after a fixed number of synchronous iterations.

    The graph is bipartite, so each side depends only on the other's previous values. Each
    iteration computes only the side that contributes to the result, which halves the work.
    """
    node_count = max(
        1, sum(network.links.agg(*map(F.count_distinct, OPPOSITE_SIDE)).first())
    )
    side = ACCOUNT if iterations % 2 else REPO
    ranks = network.degrees(side).withColumn("influence", F.lit(1 / node_count))
    updated_rank = (1 - damping) / node_count + damping * F.sum("share")
    with network.pinned() as pinned:
        for step in range(1, iterations + 1):
            contributions = ranks.select(
                side, (F.col("influence") / F.col("degree")).alias("share")
            )
            ranks = (
                pinned.send(contributions, side)
                .groupBy(OPPOSITE_SIDE[side])
                .agg(F.count("*").alias("degree"), updated_rank.alias("influence"))
            )
            side = OPPOSITE_SIDE[side]
            if step % STEPS_PER_QUERY == 0 or step == iterations:
                ranks = materialize(ranks, "ranks")
    return ranks.withColumnRenamed("degree", "account_count")


def compute_bfs_distances(network: Network) -> DataFrame:
    """Compute shortest distances, in shared-account hops, from the highest-degree repository.

    The breadth-first search expands one level at a time. In an undirected graph, neighbours are in
    the same or an adjacent level, so only the last two levels need to be excluded. Each time the
    depth doubles, edges of earlier levels are pruned so the long tail of iterations scans less data.
    """
    spark = network.links.sparkSession
    repos = network.degrees(REPO)
    source = materialize(
        repos.orderBy(F.desc("degree"), REPO).limit(1).select(REPO), "source"
    )
    levels_dir = new_scratch_path(spark, "layers")

    def read_levels(*depths: int) -> DataFrame:
        paths = [
            f"{levels_dir}/distance={depth}" for depth in depths if depth >= 0
        ] or [levels_dir]
        reader = spark.read.schema(f"{REPO} string, distance int").option(
            "basePath", levels_dir
        )
        return reader.parquet(*paths)

    next_frontier = source
    for depth in count():
        next_frontier.write.parquet(f"{levels_dir}/distance={depth}")
        frontier = read_levels(depth).drop("distance")
        if frontier.isEmpty():
            break
        if depth >= STEPS_PER_QUERY and depth.bit_count() == 1:
            visited = read_levels().filter(F.col("distance") < depth)
            remaining_edges = materialize(
                network.links.join(visited, REPO, "left_anti"), "links"
            )
            network = replace(network, links=remaining_edges)
        accounts = network.send(frontier, REPO).select(ACCOUNT).distinct()
        candidates = network.send(accounts, ACCOUNT).select(
            REPO, F.lit(depth + 1).alias("distance")
        )
        min_distances = (
            candidates.union(read_levels(depth - 1, depth))
            .groupBy(REPO)
            .agg(F.min("distance"))
        )
        next_frontier = min_distances.filter(F.col("min(distance)") > depth).select(
            REPO
        )
    return repos.join(read_levels(), REPO, "left").select(
        REPO, source.scalar().alias("source_repo"), "distance"
    )


def compute_core_numbers(network: Network) -> DataFrame:
    """Compute each node's `core`: the largest k for which it is in a subgraph of minimum degree k.

    Starting from its degree, each node repeatedly takes the h-index of its neighbours' estimates.
    Estimates never increase and converge to the core numbers (Lü, Zhou, Zhang and Stanley, 2016).
    A node at 1 has converged and cannot support a neighbour's estimate above 1, so it is pruned.
    The last few changes can take many iterations, so large networks propagate them incrementally.
    """
    repo_cores = network.degrees(REPO).select(REPO, F.col("degree").alias("core"))
    previous_total = math.inf
    total = network.link_count
    tolerance = FEW_CHANGES * network.link_count if network.is_large else 0
    with network.pinned() as pinned:
        while previous_total - total > tolerance:
            for _ in range(STEPS_PER_QUERY // 2):
                repo_cores = _update_neighbour_cores(
                    pinned, _update_neighbour_cores(pinned, repo_cores, REPO), ACCOUNT
                )
            repo_cores = materialize(repo_cores, "cores")
            previous_total, total = (
                total,
                repo_cores.agg(F.zeroifnull(F.sum("core"))).first()[0],
            )

    def fill_missing_cores(side: str, cores: DataFrame) -> DataFrame:
        joined = network.degrees(side).join(cores, side, "left")
        return joined.withColumn("core", F.coalesce("core", F.lit(1)).cast("int"))

    cores = {
        ACCOUNT: fill_missing_cores(
            ACCOUNT, _update_neighbour_cores(network, repo_cores, REPO)
        ),
        REPO: fill_missing_cores(REPO, repo_cores),
    }
    if total != previous_total:
        cores = _propagate_core_updates(network, cores)
    return to_node_columns(cores[ACCOUNT], ACCOUNT).union(
        to_node_columns(cores[REPO], REPO)
    )


def _propagate_core_updates(
    network: Network, cores: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Iterate to convergence, recomputing only neighbours of nodes whose core estimate decreased.

    Account estimates must be up to date on entry. The materialized base values are not rewritten;
    the few updates are tracked separately and merged at the end.
    """
    base_cores = {side: materialize(df, "cores") for side, df in cores.items()}
    updates = {
        side: df.limit(0).select(side, "core") for side, df in base_cores.items()
    }

    def apply_updates(df: DataFrame, side: str) -> DataFrame:
        joined = df.join(updates[side].toDF(side, "lower"), side, "left")
        return joined.withColumn("core", F.least("core", "lower").cast("int")).drop(
            "lower"
        )

    active_edges = network.links
    for side in cycle((REPO, ACCOUNT)):
        other_side = OPPOSITE_SIDE[side]
        join = choose_join(get_materialized_bytes(active_edges) > LARGE_BYTES)
        neighbour_cores = apply_updates(
            join(active_edges, base_cores[other_side], [other_side]), other_side
        )
        previous_cores = apply_updates(base_cores[side], side).select(
            side, F.col("core").alias("old")
        )
        decreased = previous_cores.join(
            _compute_h_index(neighbour_cores, side).toDF(side, "new"), side
        ).filter("new < old")
        decreased = materialize(decreased, "fallen-cores")
        if decreased.isEmpty():
            return {side: apply_updates(df, side) for side, df in base_cores.items()}
        merged_updates = (
            updates[side].union(decreased.drop("old")).groupBy(side).agg(F.min("core"))
        )
        updates[side] = materialize(merged_updates.toDF(side, "core"), "lowered-cores")
        # A neighbour is affected only if an estimate drops from at least its own value to below it.
        affected_nodes = (
            neighbour_cores.join(decreased, side)
            .filter("new < core AND core <= old")
            .select(other_side)
            .distinct()
        )
        active_edges = materialize(
            network.send(materialize(affected_nodes, "neighbours"), other_side), "links"
        )


def _update_neighbour_cores(network: Network, cores: DataFrame, side: str) -> DataFrame:
    """Compute the updated `core` estimate for each neighbour of the given nodes."""
    return _compute_h_index(
        network.send(cores.filter(F.col("core") > 1), side), OPPOSITE_SIDE[side]
    )


def _compute_h_index(neighbour_cores: DataFrame, node_column: str) -> DataFrame:
    """Compute each node's h-index: the largest h such that h neighbours have `core` at least h."""
    histogram = neighbour_cores.groupBy(node_column, "core").count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy(node_column).orderBy(F.desc("core"))
    )
    candidates = histogram.select(
        node_column, F.least("core", cumulative_count).alias("core")
    )
    return candidates.groupBy(node_column).agg(F.max("core").alias("core"))
