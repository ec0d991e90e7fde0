"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from commitlake.llm.anchors import find_near_duplicate_edges
from commitlake.llm.corpus import document_key, text_or_empty
from commitlake.llm.workers import derive
from commitlake.operators.components import connected_components
from commitlake.operators.joins import skew_aware_lookup
from commitlake.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group rows into connected components of fingerprints within Hamming distance `max_distance`.

    For each input row, returns `doc_id`, the hex `fingerprint`, `component_id` (the smallest ID in
    the group), `group_size`, a `kept` flag and the `document` key. Exactly one row per group is
    kept, even among duplicate rows, and non-null IDs take precedence. Text that is null or has no
    words gets fingerprint zero. Other columns are ignored. Empty input returns an empty result.

    Full texts are read once and never shuffled. Fingerprints are deduplicated before comparison.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("a shingle needs a word, and a distance cannot be negative")
    fingerprints_df = derive(
        documents.select(document_key(), text_or_empty().cast("binary").alias("text")),
        ["text"],
        lambda text: (fingerprint(text, shingle_words),),
        "fingerprint long",
    )
    indexed_df = fingerprints_df.select(
        "*", "document.doc_id", F.monotonically_increasing_id().alias("row")
    )
    fingerprints_df = materialize(indexed_df, "fingerprints")
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min(F.struct(F.isnull("doc_id").alias("unknown"), "doc_id", "row")).alias(
            "first"
        ),
        F.count("*").alias("uses"),
    )
    groups_df = _group_fingerprints(
        materialize(distinct_df, "distinct-fingerprints"), max_distance
    )
    return skew_aware_lookup(
        fingerprints_df, materialize(groups_df, "groups"), ["fingerprint"], "uses"
    ).select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "document",
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash: the bits set in more than half of the shingle hashes.

    Only ASCII letters are lowercased. Text shorter than `shingle_words` forms a single shingle.
    """
    words = text.lower().split()
    shifted_words = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _group_fingerprints(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    """Return each fingerprint's `uses` with the `first` row and `group_size` of its component."""
    components_df = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance)
    )
    members_df = distinct_df.join(
        components_df.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    members_df = materialize(members_df, "members")
    connected_df = members_df.filter(F.col("component").isNotNull())
    component_stats_df = connected_df.groupBy("component").agg(
        F.min("first").alias("first"),
        F.sum("uses").alias("group_size"),
        F.count("*").alias("count"),
    )
    joined_df = skew_aware_lookup(
        connected_df.drop("first"), component_stats_df, ["component"], "count"
    )
    isolated_df = members_df.filter(F.col("component").isNull()).withColumn(
        "group_size", F.col("uses")
    )
    return isolated_df.unionByName(joined_df.drop("count")).drop("component")
