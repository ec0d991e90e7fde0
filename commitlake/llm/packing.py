"""Best-fit packing of documents into training sequences, with related documents in separate bins.

Following Ding et al. (2024), only documents longer than a sequence are split, into full-length
pieces and a remainder. Pieces are hash-partitioned into pools of bounded size, so each pool reflects
the corpus distribution of lengths, sources and duplicates. Pools are packed in parallel.
"""

import math
import re
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_hexdigest

from commitlake.llm.corpus import document_key, text_or_empty
from commitlake.llm.workers import derive
from commitlake.operators.dedup import deduplicate_by_key
from commitlake.operators.joins import hot_keys
from commitlake.sources.scratch import materialize
from commitlake.sources.shipping import ship_library

CAPACITY_WORDS = 1024
PIECES_PER_POOL = 4096


def pack_documents(documents: DataFrame, capacity: int = CAPACITY_WORDS) -> DataFrame:
    """Pack documents by word count, treating identical word sequences as one cluster.

    Null text has zero words. Columns other than `doc_id`, `text` and `source` are ignored. To use
    token counts or near-duplicate clusters, call `pack` with those columns instead.
    """
    texts = documents.select(
        document_key(),
        F.col("source").cast("string"),
        text_or_empty().cast("binary").alias("text"),
    )
    return pack(
        derive(texts, ["text"], _count_and_hash_words, "length long, cluster string"),
        capacity,
    )


def pack(
    items: DataFrame, capacity: int, pool_pieces: int = PIECES_PER_POOL
) -> DataFrame:
    """Assign items with `document`, `length`, `source` and `cluster` columns to bins.

    No bin exceeds the capacity or holds two pieces from the same source or cluster. A null source
    or cluster never conflicts. Returns those columns for each zero-indexed `piece`, along with the
    piece's `length`, `bin_id` and `offset` within the bin.

    An item with a null or zero length yields one empty piece with no bin. Duplicate rows are all
    packed. Ties are broken by key, so bin assignments do not depend on row order. Empty input
    produces empty output.
    """
    if capacity < 1:
        raise ValueError("a bin must have room for something")
    length = F.greatest(F.col("length").cast("long"), F.lit(0)).alias("length")
    row_id = F.monotonically_increasing_id().alias("row")
    items = materialize(
        items.select("document", "source", "cluster", length, row_id), "items"
    )
    n_pieces = F.greatest(F.ceil(F.col("length") / capacity), F.lit(1))
    n_pools = math.ceil((items.agg(F.sum(n_pieces)).first()[0] or 1) / pool_pieces)

    # Salt hot keys with the row id; otherwise their duplicates would all hash to the same pool.
    skewed_keys = hot_keys(items.groupBy("document").count(), ["document"])
    pool_hash = F.xxhash64(
        "document", "piece", F.when(F.col("count").isNotNull(), F.col("row"))
    )
    pieces = (
        items.join(skewed_keys, "document", "left")
        .withColumn("piece", F.explode(F.sequence(F.lit(0), n_pieces - 1)))
        .select(
            "document",
            "piece",
            "source",
            "cluster",
            F.least(F.col("length") - F.col("piece") * capacity, F.lit(capacity)).alias(
                "length"
            ),
            F.pmod(pool_hash, F.lit(n_pools)).alias("pool"),
        )
    )
    ship_library(items.sparkSession)
    placements = pieces.withColumns(
        dict.fromkeys(["bin", "offset"], F.lit(None).cast("long"))
    )
    placements = pieces.groupBy("pool").applyInArrow(
        lambda pool: _pack_pool(pool, capacity), placements.schema
    )
    bin_id = (F.col("bin") * n_pools + F.col("pool")).alias("bin_id")
    return placements.select(
        "document", "piece", "length", bin_id, "offset", "source", "cluster"
    )


def with_piece_texts(
    placements: DataFrame, documents: DataFrame, capacity: int = CAPACITY_WORDS
) -> DataFrame:
    """Add `text` to each piece from `pack_documents`. The pieces concatenate to the full text."""
    texts = documents.select(document_key(), text_or_empty().alias("text"))
    pieces = derive(
        texts, ["text"], partial(_chunk_text, capacity), "texts array<string>"
    )
    pieces = pieces.select("document", F.posexplode("texts").alias("piece", "text"))
    join_keys = ["document", "piece"]
    pieces = deduplicate_by_key(
        pieces.withColumn("piece", F.col("piece").cast("long")), join_keys
    )
    return placements.join(pieces, join_keys)


def pack_best_fit(
    pieces: Iterable[tuple[int, int, int]], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield (bin, offset) for each piece, given as (length, source bit, cluster bit).

    Open bins are sorted by remaining capacity and track their sources and clusters in bitmasks.
    The search starts at the fullest bin that fits the piece and scans forward until it finds one
    with neither bit set. If there is none, a new bin is opened.
    """
    open_bins: list[tuple[int, int, int, int]] = []
    n_bins = 0
    for length, source_bit, cluster_bit in pieces:
        for index in range(bisect_left(open_bins, (length,)), len(open_bins)):
            remaining, bin_id, source_mask, cluster_mask = open_bins[index]
            if not (source_mask & source_bit or cluster_mask & cluster_bit):
                del open_bins[index]
                break
        else:
            remaining = capacity
            bin_id = n_bins
            source_mask = 0
            cluster_mask = 0
            n_bins += 1
        yield bin_id, capacity - remaining
        if remaining > length:
            insort(
                open_bins,
                (
                    remaining - length,
                    bin_id,
                    source_mask | source_bit,
                    cluster_mask | cluster_bit,
                ),
            )


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    tie_breakers = (
        (name, "ascending") for name in ("document", "piece", "source", "cluster")
    )
    pool = pool.sort_by([("length", "descending"), *tie_breakers])
    lengths = filter(None, pool["length"].to_pylist())
    placements = list(
        pack_best_fit(
            zip(
                lengths,
                _encode_bitmasks(pool["source"]),
                _encode_bitmasks(pool["cluster"]),
            ),
            capacity,
        )
    )
    bins, offsets = zip(
        *placements, *[(None, None)] * (pool.num_rows - len(placements))
    )
    pool = pool.append_column("bin", pa.array(bins, pa.int64()))
    return pool.append_column("offset", pa.array(offsets, pa.int64()))


def _encode_bitmasks(values: pa.ChunkedArray) -> list[int]:
    """Encode each distinct value as a one-hot bitmask, and null as 0."""
    codes = values.combine_chunks().dictionary_encode().indices.to_pylist()
    return [0 if code is None else 1 << code for code in codes]


def _count_and_hash_words(text: bytes) -> tuple[int, str]:
    words = text.split()
    return len(words), xxh64_hexdigest(b" ".join(words))


def _chunk_text(capacity: int, text: str) -> tuple[list[str]]:
    """Split text into pieces of up to `capacity` words, preserving trailing whitespace."""
    pieces = re.findall(rf"\s*+(?:\S++\s*+){{0,{capacity}}}+", text, re.ASCII)
    return (pieces[:-1] or pieces,)
