"""Identity resolution and fork detection using connected components over shared values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.functions.events import UNKNOWN
from commitlake.operators.components import (
    connected_components,
    min_node_per_value,
    build_star_edges,
)
from commitlake.sources.scratch import materialize

# Lower-cased placeholder names and emails that unrelated people share.
PLACEHOLDER_IDENTIFIERS = (UNKNOWN, "root", "")


def contributor_identities(commits: DataFrame) -> DataFrame:
    """Resolve each alias (author name and email) to a contributor identity.

    Aliases are linked transitively if they share a name or an email, ignoring case. The minimum
    alias, ordered by email and then name, is the canonical identity.
    """
    alias = F.struct("author_email", "author_name").alias("node")
    aliases = commits.groupBy("author_email", "author_name").agg(
        F.count("*").alias("commits")
    )
    aliases = materialize(aliases.select(alias, "commits"), "aliases")
    match_keys = (
        F.struct(F.lit(field).alias("field"), F.lower(f"node.{field}").alias("text"))
        for field in ("author_name", "author_email")
    )
    alias_keys = aliases.select("node", F.explode(F.array(*match_keys)).alias("value"))
    alias_keys = alias_keys.filter(~F.col("value.text").isin(*PLACEHOLDER_IDENTIFIERS))
    components = connected_components(
        build_star_edges(alias_keys, min_node_per_value(alias_keys))
    )

    members = _with_component(aliases, components)
    identities = members.groupBy("component").agg(
        F.min("node").alias("least"),
        F.count("*").alias("alias_count"),
        F.sum("commits").alias("identity_commits"),
    )
    return members.join(materialize(identities, "people"), "component").select(
        "node.author_name",
        "node.author_email",
        F.col("least.author_name").alias("identity_name"),
        F.col("least.author_email").alias("identity_email"),
        "alias_count",
        "identity_commits",
    )


def fork_families(commits: DataFrame) -> DataFrame:
    """Group repositories that share commits, directly or transitively, into fork families.

    All repositories containing a commit are in the same family, so attributing each commit to the
    minimum repository name reduces the family's distinct commit count to a sum.
    """
    valid_commits = commits.filter(F.col("repo_name") != "")
    repo_commits = valid_commits.select(
        F.col("repo_name").alias("node"), F.col("commit_sha").alias("value")
    )
    repo_commits = materialize(repo_commits.distinct(), "holdings")
    min_repo_per_commit = min_node_per_value(repo_commits)
    repos = (
        repo_commits.select("node", F.lit(0).alias("commits"))
        .union(min_repo_per_commit.select("least", F.lit(1)))
        .groupBy("node")
        .agg(F.sum("commits").alias("commits"))
    )
    members = _with_component(
        repos, connected_components(build_star_edges(repo_commits, min_repo_per_commit))
    )
    families = members.groupBy("component").agg(
        F.min("node").alias("family"),
        F.count("*").alias("family_size"),
        F.sum("commits").alias("family_commits"),
    )
    return members.join(materialize(families, "families"), "component").select(
        F.col("node").alias("repo_name"), "family", "family_size", "family_commits"
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add a `component` column to all nodes. An isolated node is its own component."""
    joined = nodes.join(components, "node", "left")
    return materialize(
        joined.withColumn("component", F.coalesce("component", "node")), "members"
    )
