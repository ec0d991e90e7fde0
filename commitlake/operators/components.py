"""Connected components by iterative contraction, based on Bögeholz, Brand and Todor (2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.operators.joins import LARGE_BYTES, Join, choose_join
from commitlake.sources.scratch import materialize, get_materialized_bytes


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` to each `node` that has an edge (`a`, `b`) to another node.

    A component is identified by one of its nodes. Each iteration groups nodes with their neighbours
    and contracts the graph to the edges between groups. A star of any size takes two iterations,
    and a chain of 20,000 nodes takes about ten, each on fewer edges.
    """
    edges = materialize(_simplify_edges(edges), "edges")
    levels, join_fns = [], []
    while not levels or not edges.isEmpty():
        join_fns.append(choose_join(get_materialized_bytes(edges) > LARGE_BYTES))
        levels.append(
            materialize(_group_by_min_neighbour(edges, join_fns[-1]), "groups")
        )
        edges = materialize(
            _simplify_edges(contract_edges(edges, levels[-1], join_fns[-1])), "edges"
        )
    return resolve_final_groups(levels, join_fns[0]).withColumnRenamed(
        "group", "component"
    )


def min_node_per_value(node_values: DataFrame) -> DataFrame:
    """Return the minimum node (`least`) per `value`, with `is_shared` set if it has other nodes."""
    min_nodes = node_values.groupBy("value").agg(
        F.min("node").alias("least"),
        (F.min("node") != F.max("node")).alias("is_shared"),
    )
    return materialize(min_nodes, "holders")


def build_star_edges(node_values: DataFrame, min_nodes: DataFrame) -> DataFrame:
    """Link each node to the minimum node of each of its shared values (see `min_node_per_value`).

    This gives the same components as linking every pair that shares a value, with one edge per row.
    """
    shared = node_values.join(min_nodes.filter("is_shared"), "value")
    return shared.select(F.col("least").alias("a"), F.col("node").alias("b"))


def contract_edges(edges: DataFrame, groups: DataFrame, join_fn: Join) -> DataFrame:
    """Replace both endpoints of each edge with their `group`, leaving unmapped nodes unchanged."""
    for endpoint in "ab":
        mapping = groups.select(F.col("node").alias(endpoint), "group")
        edges = join_fn(edges, mapping, [endpoint], "left").withColumn(
            endpoint, F.coalesce("group", endpoint)
        )
        edges = edges.drop("group")
    return edges


def resolve_final_groups(levels: list[DataFrame], join_fn: Join) -> DataFrame:
    """Map each first-level `node` to its final `group` by composing the mappings of all levels.

    Composition starts from the last, smallest level, so the first is joined only once.
    """
    *earlier_levels, resolved = levels
    for level in reversed(earlier_levels):
        mapping = resolved.select(
            F.col("node").alias("group"), F.col("group").alias("onward")
        )
        resolved = join_fn(level, mapping, ["group"], "left").select(
            "node", F.coalesce("onward", "group").alias("group")
        )
    return resolved


def _group_by_min_neighbour(edges: DataFrame, join_fn: Join) -> DataFrame:
    """Assign each node its grandparent as its `group`.

    A node's parent is the node with the minimum hash among itself and its neighbours.
    """
    hash_a, hash_b = F.xxhash64("a"), F.xxhash64("b")
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(hash_a < hash_b, F.col("a")).otherwise(F.col("b")).alias("parent"),
        F.least(hash_a, hash_b).alias("hash"),
    )
    parents = candidates.groupBy("node").agg(F.min_by("parent", "hash").alias("parent"))
    parents = materialize(parents, "parents")
    return join_fn(parents, parents.toDF("parent", "group"), ["parent"]).select(
        "node", "group"
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, normalize edge direction and deduplicate."""
    endpoints = (F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()
