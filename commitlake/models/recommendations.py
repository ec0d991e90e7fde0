"""Recommend repositories that an account may contribute to next.

Every repository belongs to three groups (the `circle` column): its community in the
account-repository graph, its owner, and the whole site. An account's score for a repository is the
maximum, over those groups, of the fraction of the account's interactions that fall in the group
times the repository's share of the group's interactions.

All accounts therefore rank a group's repositories in the same order. An account with k
interactions in a group needs only the group's top n + k as candidates for an exact top n, which
avoids a cross join of accounts and repositories.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.functions.authors import is_pushed_by_app
from commitlake.graph.communities import assign_communities, compute_merge_levels
from commitlake.graph.network import ACCOUNT, REPO, Network
from commitlake.operators.filters import filter_not_null
from commitlake.operators.joins import choose_join
from commitlake.operators.ranking import top_n_per_group
from commitlake.operators.sequence import (
    Ordering,
    PrecedingSum,
    with_preceding_aggregates,
)
from commitlake.sources.scratch import materialize

# After this many levels of merging, communities are about the size of a team and its projects.
COMMUNITY_LEVELS = 3

PLACES_PER_CHUNK = 10_000


def get_known_interactions(commits: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Return distinct (account, repository) pairs for pushes before the cutoff, excluding apps."""
    past_commits = filter_not_null(commits, ACCOUNT, REPO).filter(
        F.col("created_at") < cutoff
    )
    return past_commits.filter(~is_pushed_by_app()).select(ACCOUNT, REPO).distinct()


def recommend(network: Network, top_n: int = 10) -> DataFrame:
    """Return each account's `top_n` repositories by score, excluding those it has pushed to."""
    members = _group_members(network)
    affinities = materialize(
        network.send(members.select(REPO, "circle"), REPO)
        .groupBy(ACCOUNT, "circle")
        .agg(F.count("*").alias("links"))
        .join(materialize(network.degrees(ACCOUNT), "degrees"), ACCOUNT),
        "interests",
    )
    positions = _candidate_positions(
        affinities, top_n, has_hubs=ACCOUNT in network.hubs
    )
    top_repos = _top_repos_per_group(members, affinities, top_n)
    scores = (
        choose_join(network.is_large)(positions, top_repos, ["circle", "place"])
        .groupBy(ACCOUNT, REPO)
        .agg(F.max(F.col("links") / F.col("degree") * F.col("share")).alias("score"))
        .join(network.links, [ACCOUNT, REPO], "left_anti")
    )
    recommendations = top_n_per_group(scores, [ACCOUNT], [F.desc("score"), REPO], top_n)
    return recommendations.select(ACCOUNT, "rank", REPO, "score")


def _candidate_positions(
    affinities: DataFrame, top_n: int, has_hubs: bool
) -> DataFrame:
    """Explode each (account, group) pair into one row per candidate position (`place`).

    Positions are chunked so that those of a hub account can be spread across tasks.
    """
    max_position = F.col("links") + top_n
    chunk_start = F.col("first")
    chunk_starts = F.explode(
        F.sequence(F.lit(1), max_position, F.lit(PLACES_PER_CHUNK))
    )
    chunks = affinities.withColumn("first", chunk_starts)
    if has_hubs:
        chunks = chunks.repartition(
            affinities.sparkSession.sparkContext.defaultParallelism
        )
    positions = F.sequence(
        chunk_start, F.least(chunk_start + PLACES_PER_CHUNK - 1, max_position)
    )
    return chunks.withColumn("place", F.explode(positions))


def _group_members(network: Network) -> DataFrame:
    """Return one row per repository and group (`circle`), with its number of `accounts`."""
    communities = assign_communities(
        network, REPO, compute_merge_levels(network, max_levels=COMMUNITY_LEVELS)
    )
    group_ids = F.array(
        F.concat(F.lit("community "), "community"),
        F.concat(F.lit("owner "), F.substring_index(REPO, "/", 1)),
        F.lit("site"),
    )
    members = communities.select(REPO, "degree", F.explode(group_ids))
    return materialize(members.toDF(REPO, "accounts", "circle"), "circles")


def _top_repos_per_group(
    members: DataFrame, affinities: DataFrame, top_n: int
) -> DataFrame:
    """Return each group's most popular repositories with their position (`place`) and `share`.

    Each ranking is truncated at the last candidate position that any account needs.
    """
    by_popularity = Ordering(["circle"], [-F.col("accounts"), REPO])
    totals = members.groupBy("circle").agg(F.sum("accounts").alias("total"))
    rank_limits = affinities.groupBy("circle").agg(
        (F.max("links") + top_n).alias("depth")
    )
    top_repos = (
        with_preceding_aggregates(members, by_popularity, ahead=PrecedingSum(F.lit(1)))
        .join(
            materialize(totals.join(rank_limits, "circle"), "circle-totals"), "circle"
        )
        .filter(F.col("ahead") < F.col("depth"))
        .select("circle", REPO, F.col("ahead") + 1, F.col("accounts") / F.col("total"))
    )
    return materialize(top_repos.toDF("circle", REPO, "place", "share"), "favourites")
