"""Resolve the nodes of a forest to their roots by pointer jumping."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.sources.scratch import materialize

# Each iteration doubles the path length covered, so this is enough for any forest.
_MAX_PASSES = 64


def resolve_root_paths(edges: DataFrame) -> DataFrame:
    """Extend each edge (`node`, `target`, `distance`) to its root, summing the distances.

    A node has at most one outgoing edge, and a root has none. Each iteration joins unresolved paths
    to the paths starting at their targets, so a chain of n edges takes about log2(n) iterations.
    """
    paths = edges.withColumn("is_done", F.lit(False))
    resolved = []
    for _ in range(_MAX_PASSES):
        resolved.append(paths.filter("is_done"))
        unresolved = paths.filter(~F.col("is_done"))
        if unresolved.isEmpty():
            return reduce(DataFrame.union, resolved).drop("is_done")
        next_hops = reduce(DataFrame.union, resolved, unresolved).select(
            F.col("node").alias("target"),
            F.struct("target", "distance", "is_done").alias("next"),
        )
        extended = unresolved.join(next_hops, "target", "left").select(
            "node",
            F.coalesce("next.target", "target").alias("target"),
            (F.col("distance") + F.zeroifnull("next.distance")).alias("distance"),
            F.coalesce("next.is_done", F.lit(True)).alias("is_done"),
        )
        paths = materialize(extended, "paths")
    raise ValueError("the steps contain a cycle")
