"""The bipartite graph of accounts and the repositories they push to."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.functions.authors import is_pushed_by_app
from commitlake.operators.filters import filter_not_null
from commitlake.sources.scratch import materialize

# The two sides of the bipartite graph, each identified by its node key column.
ACCOUNT = "actor_id"
REPO = "repo_name"
OPPOSITE_SIDE = {ACCOUNT: REPO, REPO: ACCOUNT}
NODE_TYPE = {ACCOUNT: "account", REPO: "repo"}

EDGES_PER_SHARD = 250_000


def build_account_repo_edges(commits: DataFrame) -> DataFrame:
    """Return distinct (account, repository) pairs, excluding accounts ever flagged as an app."""
    pairs = materialize(
        filter_not_null(commits, ACCOUNT)
        .groupBy(ACCOUNT, REPO)
        .agg((F.count_if(is_pushed_by_app()) > 0).alias("is_app")),
        "pairs",
    )
    app_accounts = materialize(
        pairs.filter("is_app").select(ACCOUNT).distinct(), "apps"
    )
    non_app_pairs = filter_not_null(pairs, REPO).filter(~F.col("is_app"))
    return non_app_pairs.join(app_accounts, ACCOUNT, "left_anti").select(ACCOUNT, REPO)


def to_node_columns(df: DataFrame, side: str) -> DataFrame:
    """Replace one side's key column with `node_type` and `node` so both sides share a schema."""
    node_columns = (
        F.lit(NODE_TYPE[side]).alias("node_type"),
        F.col(side).cast("string").alias("node"),
    )
    return df.select(*node_columns, *(name for name in df.columns if name != side))


@dataclass(frozen=True)
class Network:
    """Materialized edges (`links`) and each side's `hubs`: high-degree nodes with sharded edges."""

    links: DataFrame
    link_count: int
    is_large: bool
    hubs: dict[str, DataFrame]
    _pinned: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def of(cls, edges: DataFrame, links_per_shard: int = EDGES_PER_SHARD) -> "Network":
        """Build a network from distinct edges, materializing them for iterative algorithms."""
        edges = materialize(edges, "links")
        edge_count, hubs = edges.count(), {}
        is_large = edge_count > links_per_shard
        for side in OPPOSITE_SIDE if is_large else ():
            shard_count = F.ceil(F.count("*") / links_per_shard).alias("shards")
            hub_nodes = materialize(
                edges.groupBy(side).agg(shard_count).filter(F.col("shards") > 1), "hubs"
            )
            if not hub_nodes.isEmpty():
                hubs[side] = hub_nodes
        return cls(edges, edge_count, is_large, hubs)

    def degrees(self, side: str) -> DataFrame:
        """Return the `degree` of each node on one side."""
        return self.links.groupBy(side).agg(F.count("*").alias("degree"))

    def send(self, values: DataFrame, side: str) -> DataFrame:
        """Join one side's node values to their edges, returning one row per matching edge.

        Hub keys are salted to avoid skew: a hub's values are replicated to each of its shards, so
        no single task joins all of its edges.
        """
        if side in self.hubs:
            shard_ids = F.sequence(F.lit(0), F.coalesce("shards", F.lit(1)) - 1)
            values = values.join(self.hubs[side], side, "left").select(
                *values.columns, F.explode(shard_ids).alias("shard")
            )
        edges = self._pinned[side] if self._pinned else self._sharded_links(side)
        return edges.join(values, self._join_key(side)).drop("shard")

    @contextmanager
    def pinned(self) -> Iterator["Network"]:
        """Temporarily cache a large network's edges, partitioned and sorted by each join key.

        Repeated `send` calls then shuffle only the values. Lost cache partitions are recomputed
        from the materialized edges.
        """
        cached = {}
        try:
            for side in OPPOSITE_SIDE if self.is_large else ():
                join_key = self._join_key(side)
                partitioned_edges = (
                    self._sharded_links(side)
                    .repartition(*join_key)
                    .sortWithinPartitions(*join_key)
                )
                cached[side] = partitioned_edges.persist()
                cached[side].count()
            yield replace(self, _pinned=cached)
        finally:
            for edges in cached.values():
                edges.unpersist()

    def _join_key(self, side: str) -> list[str]:
        return [side, "shard"] if side in self.hubs else [side]

    def _sharded_links(self, side: str) -> DataFrame:
        if side not in self.hubs:
            return self.links
        shard = F.pmod(F.xxhash64(OPPOSITE_SIDE[side]), F.coalesce("shards", F.lit(1)))
        with_hubs = self.links.join(self.hubs[side], side, "left")
        return with_hubs.select(*self.links.columns, shard.alias("shard"))
