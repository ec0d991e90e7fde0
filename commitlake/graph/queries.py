"""Predefined graph queries on the silver commit history."""

from pyspark.sql import DataFrame, SparkSession

from commitlake.graph import centrality, communities, families, similarity
from commitlake.graph.network import Network, build_account_repo_edges
from commitlake.sources import datasets


def contributor_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve author names and emails to contributor identities.

    The gold tables count every author name as a contributor. This identifies the distinct people.
    """
    return families.contributor_identities(datasets.commits(spark, data_dir))


def fork_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group forks and mirrors that share commits into families.

    Each commit is counted once per family, regardless of how many members contain it.
    """
    return families.fork_families(datasets.commits(spark, data_dir))


def related_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's top five matches by Jaccard similarity of their accounts."""
    return similarity.find_related_repos(_load_network(spark, data_dir))


def repo_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repository's PageRank in the account-repository graph."""
    return centrality.influence(_load_network(spark, data_dir))


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-account hops from the highest-degree repository to each repository."""
    return centrality.compute_bfs_distances(_load_network(spark, data_dir))


def collaboration_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-core decomposition of the account-repository graph."""
    return centrality.compute_core_numbers(_load_network(spark, data_dir))


def repo_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely connected communities of accounts and repositories."""
    return communities.detect_communities(_load_network(spark, data_dir))


def _load_network(spark: SparkSession, data_dir: str) -> Network:
    return Network.of(build_account_repo_edges(datasets.commits(spark, data_dir)))
