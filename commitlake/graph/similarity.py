"""Top-N repository similarity search using the Jaccard index of account sets.

Counting shared accounts with a self-join is quadratic in an account's degree, so it is only
practical for low-degree accounts. High-degree ("wide") accounts are handled without enumerating
their pairs, and the result is still exact:

* Repositories with the same set of high-degree accounts form an equivalence class. For a repository
  that shares no other accounts with them, class members differ only in size and name, so only the
  first few in that order can reach its top N.
* Likewise, among the classes that contain a given subset of high-degree accounts, only the first
  few matter. A class with few high-degree accounts therefore just looks up each of its subsets.
* When either side has many high-degree accounts, a few seed candidates give a lower bound on the
  Nth-best score. Prefix filtering requires a candidate to share one of the repository's rarest
  accounts (Bayardo, Ma and Srikant, 2007), and bitmap filtering gives an upper bound on its score
  (Sandes, Teodoro and Melo, 2020). Only pairs that pass both filters are scored, and only the top
  matches are materialized.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitlake.graph.network import ACCOUNT, REPO, Network
from commitlake.operators.ranking import top_n_per_group
from commitlake.sources.scratch import materialize

MIN_SHARED_ACCOUNTS = 2

# Performance tuning parameters; they do not affect the result.
WIDE_ABOVE_REPOS = 100
FEW_WIDE_ACCOUNTS = 6
SEED_ACCOUNTS = 16
TARGETS_PER_SHARD = 10_000
BITMAP_WORDS = 4

OTHER = "related_repo"
PAIR = [REPO, OTHER]


def find_related_repos(
    network: Network, top_n: int = 5, wide_above: int = WIDE_ABOVE_REPOS
) -> DataFrame:
    """Return each repository's `top_n` closest matches that share at least two accounts with it."""
    sizes = (
        network.degrees(REPO)
        .toDF(REPO, "size")
        .filter(F.col("size") >= MIN_SHARED_ACCOUNTS)
    )
    sizes = materialize(sizes, "sizes")
    multi_repo_accounts = network.degrees(ACCOUNT).filter(F.col("degree") > 1)
    edges = network.send(multi_repo_accounts, ACCOUNT).join(sizes, REPO, "left_semi")
    edges = materialize(edges, "sharing-links")
    low_degree_edges = edges.filter(F.col("degree") <= wide_above).select(ACCOUNT, REPO)
    high_degree_edges = edges.filter(F.col("degree") > wide_above)

    overlaps = (
        low_degree_edges.join(low_degree_edges.withColumnRenamed(REPO, OTHER), ACCOUNT)
        .filter(F.col(REPO) != F.col(OTHER))
        .groupBy(*PAIR)
        .agg(F.count("*").alias("shared_accounts"))
    )
    if not high_degree_edges.isEmpty():
        overlaps = _add_high_degree_accounts(overlaps, high_degree_edges, sizes, top_n)

    return _select_top_pairs(overlaps, sizes, top_n).select(
        REPO, "rank", OTHER, "shared_accounts", "similarity"
    )


def _select_top_pairs(overlaps: DataFrame, sizes: DataFrame, top_n: int) -> DataFrame:
    """Compute `similarity` from `shared_accounts` and keep the `top_n` pairs per repository."""
    scored = (
        overlaps.filter(F.col("shared_accounts") >= MIN_SHARED_ACCOUNTS)
        .join(sizes, REPO)
        .join(sizes.toDF(OTHER, "other_size"), OTHER)
        .withColumn("similarity", _jaccard(F.col("shared_accounts")))
    )
    return top_n_per_group(scored, [REPO], [F.desc("similarity"), OTHER], top_n)


def _jaccard(intersection_size: Column) -> Column:
    return intersection_size / (F.col("size") + F.col("other_size") - intersection_size)


def _add_high_degree_accounts(
    overlaps: DataFrame, high_degree_edges: DataFrame, sizes: DataFrame, top_n: int
) -> DataFrame:
    """Add candidate pairs from high-degree accounts and include those accounts in the counts."""
    # Two independent 64-bit hashes of the account set, which tasks can combine in any order.
    signature = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), ACCOUNT)) for seed in (1, 2))
    )
    bit_index = F.pmod(F.xxhash64(ACCOUNT), F.lit(64 * BITMAP_WORDS)).cast("int")
    words = (
        F.call_function(
            "shiftleft", (F.shiftright(bit_index, 6) == word).cast("long"), bit_index
        )
        for word in range(BITMAP_WORDS)
    )
    profiles = high_degree_edges.groupBy(REPO).agg(
        F.count("*").alias("wide_count"),
        signature.alias("class"),
        F.array(*map(F.bit_or, words)).alias("bitmap"),
    )
    profiles = materialize(profiles, "profiles")
    class_candidates = _generate_class_candidates(
        profiles, high_degree_edges, sizes, top_n
    ).withColumn("shared_accounts", F.lit(0))
    candidates = materialize(
        _sum_shared_accounts(overlaps.unionByName(class_candidates)), "candidates"
    )
    return _sum_shared_accounts(
        candidates.unionByName(
            _find_high_degree_overlaps(candidates, profiles, high_degree_edges)
        )
    )


def _generate_class_candidates(
    profiles: DataFrame, high_degree_edges: DataFrame, sizes: DataFrame, top_n: int
) -> DataFrame:
    """Pair each repository with its top matches, counting only shared high-degree accounts."""
    members = profiles.filter(F.col("wide_count") >= MIN_SHARED_ACCOUNTS).join(
        sizes, REPO
    )
    # Keep one extra candidate because a repository may be among the top members of its own class.
    limit = top_n + 1
    top_members = materialize(
        top_n_per_group(members, ["class"], ["size", REPO], limit), "first-members"
    )

    # Class members of equal size have the same top matches, so search with one representative.
    group_keys = ["class", "size"]
    representatives = materialize(
        top_n_per_group(members, group_keys, [REPO], 1).drop("rank"), "seekers"
    )

    def select_top_matches(pairs: DataFrame) -> DataFrame:
        return _select_top_pairs(
            _sum_shared_accounts(
                _find_high_degree_overlaps(
                    pairs.distinct(), profiles, high_degree_edges
                )
            ),
            sizes,
            limit,
        )

    subset_candidates = _find_candidates_by_subset(
        high_degree_edges.join(top_members.filter(F.col("rank") == 1), REPO), limit
    ).distinct()
    subset_candidates = subset_candidates.join(
        top_members.select("class", REPO).toDF("other_class", OTHER), "other_class"
    )
    pairs = representatives.join(subset_candidates, "class").select(*PAIR)
    if not top_members.filter(F.col("wide_count") > FEW_WIDE_ACCOUNTS).isEmpty():
        pairs = pairs.union(
            _find_candidates_by_pruning(
                representatives,
                top_members.drop("rank"),
                high_degree_edges,
                select_top_matches,
                limit,
            )
        )
    group_matches = (
        select_top_matches(pairs)
        .select(*PAIR)
        .join(representatives, REPO)
        .select(*group_keys, OTHER)
    )
    pairs = members.join(materialize(group_matches, "offers"), group_keys).select(*PAIR)
    return pairs.filter(F.col(REPO) != F.col(OTHER))


def _find_candidates_by_subset(class_accounts: DataFrame, limit: int) -> DataFrame:
    """Pair each class with the top `limit` classes containing each of its account subsets.

    Only classes with at most `FEW_WIDE_ACCOUNTS` high-degree accounts are considered.
    """
    mask = F.col("mask")
    masks = F.sequence(
        F.lit(1), F.pow(F.lit(2), F.array_size("accounts")).cast("int") - 1
    )
    subsets = materialize(
        class_accounts.filter(F.col("wide_count") <= FEW_WIDE_ACCOUNTS)
        .groupBy("class", "size", REPO)
        .agg(F.sort_array(F.collect_list(ACCOUNT)).alias("accounts"))
        .withColumn("mask", F.explode(masks))
        .filter(F.bit_count(mask) >= MIN_SHARED_ACCOUNTS)
        .withColumn(
            "subset", F.filter("accounts", lambda _, index: F.bit_get(mask, index) == 1)
        )
        .drop("accounts", "mask"),
        "subsets",
    )
    top_classes = top_n_per_group(subsets, ["subset"], ["size", REPO], limit)
    top_classes = materialize(
        top_classes.select("subset", F.col("class").alias("other_class")), "leaders"
    )
    return subsets.join(top_classes, "subset").select("class", "other_class")


def _find_candidates_by_pruning(
    representatives: DataFrame,
    targets: DataFrame,
    high_degree_edges: DataFrame,
    select_top_matches: Callable[[DataFrame], DataFrame],
    limit: int,
) -> DataFrame:
    """Find candidate matches for each representative using prefix and bitmap filtering.

    Covers pairs where either side has more than `FEW_WIDE_ACCOUNTS` high-degree accounts.
    """
    degree_window = Window.partitionBy(REPO).orderBy("degree", ACCOUNT)
    ranked_edges = high_degree_edges.select(
        REPO,
        ACCOUNT,
        F.row_number().over(degree_window).alias("place"),
        F.bit_xor(F.xxhash64(ACCOUNT)).over(degree_window).alias("prefix"),
    )
    ranked_edges = materialize(ranked_edges, "ordered-links")

    # Seed the lower bound with the smallest repositories that have the same rarest accounts.
    prefixes = ranked_edges.filter(
        F.col("place").between(MIN_SHARED_ACCOUNTS, SEED_ACCOUNTS)
    )
    seed_candidates = top_n_per_group(
        prefixes.join(targets, REPO), ["prefix"], ["size", REPO], limit
    )
    seed_candidates = materialize(
        seed_candidates.select("prefix", F.col(REPO).alias(OTHER)), "likely-partners"
    )
    seed_matches = select_top_matches(
        prefixes.join(representatives, REPO, "left_semi")
        .join(seed_candidates, "prefix")
        .select(*PAIR)
    )
    lower_bounds = seed_matches.filter(F.col("rank") == limit).select(
        REPO, F.col("similarity").alias("bound")
    )

    min_overlap = F.greatest(
        F.ceil(F.col("bound") * F.col("size") - 1e-6), F.lit(MIN_SHARED_ACCOUNTS)
    )
    probes = (
        ranked_edges.join(
            representatives.join(lower_bounds, REPO, "left").fillna({"bound": 0.0}),
            REPO,
        )
        .filter(F.col("place") <= F.col("wide_count") - min_overlap + 1)
        .select(
            ACCOUNT,
            F.col(REPO).alias("seeker"),
            "size",
            "wide_count",
            "bitmap",
            "bound",
        )
    )
    probes = materialize(probes, "probes")

    def build_inverted_index(repos: DataFrame) -> Network:
        profile_columns = (
            F.col(name).alias(f"other_{name}")
            for name in ("size", "wide_count", "bitmap")
        )
        edges = ranked_edges.join(repos, REPO).select(ACCOUNT, REPO, *profile_columns)
        return Network.of(edges, TARGETS_PER_SHARD)

    has_many_accounts = F.col("wide_count") > FEW_WIDE_ACCOUNTS
    candidates = build_inverted_index(targets.filter(has_many_accounts)).send(
        probes, ACCOUNT
    )
    candidates = candidates.unionByName(
        build_inverted_index(targets.filter(~has_many_accounts)).send(
            probes.filter(has_many_accounts), ACCOUNT
        )
    )
    filtered_candidates = candidates.filter(
        _jaccard(_overlap_upper_bound()) >= F.col("bound")
    )
    return filtered_candidates.select("seeker", REPO).toDF(*PAIR)


def _overlap_upper_bound() -> Column:
    """Return an upper bound on the number of shared high-degree accounts.

    Each bit that differs between the bitmaps implies at least one unshared account.
    """
    count = F.col("wide_count")
    other_count = F.col("other_wide_count")
    hamming_distance = sum(
        F.bit_count(F.col("bitmap")[word].bitwiseXOR(F.col("other_bitmap")[word]))
        for word in range(BITMAP_WORDS)
    )
    return F.least(
        count, other_count, F.shiftright(count + other_count - hamming_distance, 1)
    )


def _find_high_degree_overlaps(
    pairs: DataFrame, profiles: DataFrame, high_degree_edges: DataFrame
) -> DataFrame:
    """Return one row per pair and shared high-degree account, probing from the side with fewer."""
    counts = profiles.select(REPO, "wide_count")
    edges = high_degree_edges.select(ACCOUNT, REPO)
    is_smaller_side = F.col("wide_count") <= F.col("other_count")
    return (
        pairs.join(counts, REPO)
        .join(counts.toDF(OTHER, "other_count"), OTHER)
        .withColumn(
            "lighter", F.when(is_smaller_side, F.col(REPO)).otherwise(F.col(OTHER))
        )
        .withColumn(
            "heavier", F.when(is_smaller_side, F.col(OTHER)).otherwise(F.col(REPO))
        )
        .join(edges.toDF(ACCOUNT, "lighter"), "lighter")
        .join(edges.toDF(ACCOUNT, "heavier"), [ACCOUNT, "heavier"], "left_semi")
        .select(*PAIR, F.lit(1).alias("shared_accounts"))
    )


def _sum_shared_accounts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*PAIR).agg(F.sum("shared_accounts").alias("shared_accounts"))
