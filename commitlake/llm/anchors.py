"""Similarity join on 64-bit fingerprints using the anchor points algorithm (Afrati et al., 2012).

Anchors are the codewords of a covering code. A value's home anchor is the one within its covering
radius. Each value is replicated to every anchor within that radius plus the distance threshold,
which includes the home anchors of all its near duplicates, so comparing per anchor misses no pairs.

A code over all 64 bits would need about 10,000 replicas per fingerprint for a distance of 3.
Each half is therefore covered separately: two near-duplicate fingerprints differ by at most half
the distance in one of their halves. The Hamming code of length 31 is perfect, with radius 1 and
2^26 anchors, and needs 31 replicas on average.
"""

from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.llm.workers import Batches, map_batches
from commitlake.sources.scratch import materialize

CHECK_BITS = 5
CODE_BITS = 2**CHECK_BITS - 1
COVERING_RADIUS = 1

# Skewed anchors are salted into cells of about this many home fingerprints each.
HOMES_PER_CELL = 1024


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (`a`, `b`) connecting distinct `fingerprint`s into near-duplicate clusters.

    Each task reduces its matching pairs to star graphs instead of emitting them all. The connected
    components are the same as for the full set of pairs within `max_distance`.
    """
    halves = fingerprints.select(
        "fingerprint", F.explode(_split_fingerprint()).alias("half")
    )
    halves = halves.withColumn("syndrome", _compute_syndrome(F.col("half")))
    home_anchor = F.col("half").bitwiseXOR(_lookup_offsets(COVERING_RADIUS)[0])
    skewed_anchors = (
        halves.groupBy(home_anchor.alias("anchor"))
        .agg(F.ceil(F.count("*") / HOMES_PER_CELL).alias("cells"))
        .filter(F.col("cells") > 1)
    )

    offsets = _lookup_offsets(COVERING_RADIUS + max_distance // 2)
    replicas = halves.withColumn("offset", F.explode(offsets)).select(
        "fingerprint",
        F.col("half").bitwiseXOR(F.col("offset")).alias("anchor"),
        (F.bit_count("offset") <= COVERING_RADIUS).alias("is_home"),
    )
    num_cells = F.coalesce("cells", F.lit(1))
    is_assigned_cell = F.col("cell") == F.pmod(F.xxhash64("fingerprint"), num_cells)
    salted = (
        replicas.join(materialize(skewed_anchors, "crowded-anchors"), "anchor", "left")
        .withColumn("cell", F.explode(F.sequence(F.lit(0), num_cells - 1)))
        .select(
            (F.shiftleft("cell", 32) + F.col("anchor")).alias("cell"),
            (F.col("is_home") & is_assigned_cell).alias("is_home"),
            "fingerprint",
        )
    )
    ordered = salted.repartition("cell").sortWithinPartitions("cell", F.desc("is_home"))
    return map_batches(
        ordered, partial(_compare_within_cells, max_distance), "a long, b long"
    )


def compute_anchor_offsets(radius: int) -> list[list[int]]:
    """Return, per syndrome, the XOR masks of weight at most `radius` that map a word to an anchor."""
    offsets = [[] for _ in range(CODE_BITS + 1)]
    for weight in range(radius + 1):
        for positions in combinations(range(1, CODE_BITS + 1), weight):
            offsets[reduce(xor, positions, 0)].append(
                sum(1 << bit - 1 for bit in positions)
            )
    return offsets


def _lookup_offsets(radius: int) -> Column:
    table = F.from_json(
        F.lit(str(compute_anchor_offsets(radius))), "array<array<long>>"
    )
    return table[F.col("syndrome")]


def _split_fingerprint() -> Column:
    """Return the low 31 bits of each fingerprint half, with the half's index in bit 31."""
    words = (
        F.shiftright("fingerprint", 32 * half).bitwiseAND(2**CODE_BITS - 1)
        for half in (0, 1)
    )
    return F.array(*(bits + (half << CODE_BITS) for half, bits in enumerate(words)))


def _compute_syndrome(word: Column) -> Column:
    """Return the 1-based bit position where a word differs from its anchor, or 0 for an anchor."""
    masks = (
        sum(1 << bit - 1 for bit in range(1, CODE_BITS + 1) if bit >> check_bit & 1)
        for check_bit in range(CHECK_BITS)
    )
    return sum(
        F.bit_count(word.bitwiseAND(mask)) % 2 * 2**n for n, mask in enumerate(masks)
    )


def _compare_within_cells(max_distance: int, batches: Batches) -> Batches:
    """Compare each row with its cell's home rows. Home rows sort first, so only they are buffered."""
    home_cells = home_values = np.empty(0, np.int64)
    for batch in batches:
        cells, is_home, values = (
            column.to_numpy(zero_copy_only=False) for column in batch
        )
        carry_over = home_cells == cells[0]
        home_cells = np.concatenate([home_cells[carry_over], cells[is_home]])
        home_values = np.concatenate([home_values[carry_over], values[is_home]])

        home_idx, end_idx = (
            np.searchsorted(home_cells, cells, side) for side in ("left", "right")
        )
        pairs = []
        while (is_active := home_idx < end_idx).any():
            values = values[is_active]
            home_idx = home_idx[is_active]
            end_idx = end_idx[is_active]
            distance = np.bitwise_count(
                (values ^ home_values[home_idx]).view(np.uint64)
            )
            is_match = (distance > 0) & (distance <= max_distance)
            pairs.append(np.stack([values[is_match], home_values[home_idx[is_match]]]))
            home_idx += 1
        if pairs:
            yield pa.record_batch(
                list(_build_star_edges(np.hstack(pairs))), names=["a", "b"]
            )


def _build_star_edges(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from the minimum value of each connected component to its other values."""
    values, edges = np.unique(pairs, return_inverse=True)
    edges = edges.reshape(pairs.shape)
    roots = np.arange(len(values))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_leaf = values[roots] != values
    return values[roots][is_leaf], values[is_leaf]
