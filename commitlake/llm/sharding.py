"""Size-bounded sharding using extendible hashing (Fagin, Nievergelt, Pippenger and Strong).

A document's address is the 64-bit hash of its ID. A bucket holds all addresses with a given prefix
and is split on the next bit only if it exceeds the byte limit. As the corpus grows, documents in
buckets that are not split therefore keep their shard assignments.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitlake.llm.corpus import text_or_empty
from commitlake.operators.sequence import (
    Ordering,
    PrecedingSum,
    with_preceding_aggregates,
)
from commitlake.sources.scratch import materialize

MAX_SHARD_BYTES = 64 << 20
ADDRESS_BITS = 64

# Maximum address bits resolved per directory level. This bounds the number of slots per bucket.
MAX_LEVEL_BITS = 16


@dataclass(frozen=True)
class ShardDirectory:
    """Maps each `slot`, an address prefix whose length is in `depths`, to its `bucket`.

    Only dense regions of the address space have slots at deeper levels. `rows_per_page` is set for
    oversized buckets that cannot be split because all their rows share one ID.
    """

    slots: DataFrame
    depths: tuple[int, ...]

    def route(self, df: DataFrame) -> DataFrame:
        """Add the `bucket` and `rows_per_page` for each row's `address`."""
        entry = F.struct("bucket", "rows_per_page")
        for depth in self.depths:
            level_df = self.slots.filter(F.length("slot") == depth)
            df = df.withColumn("slot", F.substring("address", 1, depth)).join(
                level_df.select("slot", entry.alias(f"entry_{depth}")), "slot", "left"
            )
        entry_cols = [f"entry_{depth}" for depth in self.depths]
        routed_df = df.withColumn("entry", F.coalesce(*entry_cols))
        return routed_df.select("*", "entry.*").drop("slot", "entry", *entry_cols)


def write_shards(
    documents: DataFrame, output_dir: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Run `assign_shards`, write one Parquet file per shard to a new directory and read it back."""
    sharded_df = assign_shards(documents, max_bytes)
    sharded_df.repartition("shard").write.partitionBy("shard").parquet(output_dir)
    return documents.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)


def assign_shards(documents: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """Add a `shard` column, limiting each shard to `max_bytes` of UTF-8 text.

    Shards are named `b<prefix>` after their bucket. A single text over the limit gets its own
    shard. Rows with duplicate or null IDs share a hash and cannot be split, so if together they
    exceed the limit they go to overflow pages named `b<prefix>-<page>`. Null text counts as zero
    bytes. Any existing `shard` column is overwritten and all others are preserved. Empty input
    returns an empty result.
    """
    if max_bytes < 1:
        raise ValueError("a shard must hold at least one byte")
    entries_df = documents.select(
        F.xxhash64(F.col("doc_id").cast("long")).alias("hash"),
        F.octet_length(text_or_empty()).cast("long").alias("bytes"),
        F.struct("*").alias("row"),
    )
    directory = build_directory(entries_df.drop("row"), max_bytes)
    routed_df = directory.route(entries_df.withColumn("address", _hash_address()))
    shard = F.concat(F.lit("b"), "bucket")
    if directory.slots.filter(F.col("rows_per_page").isNotNull()).isEmpty():
        return _with_shard(routed_df, shard)

    overflow_df = routed_df.filter(F.col("rows_per_page").isNotNull()).withColumns(
        {"text_hash": F.xxhash64("row.text"), "number": F.monotonically_increasing_id()}
    )
    ordering = Ordering(["bucket"], ["text_hash", "number"])
    page = F.call_function("div", F.col("ahead"), F.col("rows_per_page"))
    paged_df = with_preceding_aggregates(
        overflow_df, ordering, ahead=PrecedingSum(F.lit(1))
    )
    unpaged_df = _with_shard(routed_df.filter(F.col("rows_per_page").isNull()), shard)
    return unpaged_df.union(
        _with_shard(paged_df, F.concat_ws("-", shard, page.cast("string")))
    )


def build_directory(entries_df: DataFrame, max_bytes: int) -> ShardDirectory:
    """Build the shard directory from entries with `hash` and `bytes` columns.

    Each level makes one pass over the entries in buckets that are still oversized. It extends the
    prefix by as many bits as the largest bucket is likely to need, sums the bytes per prefix and
    splits the buckets on those totals.
    """
    pending_df = materialize(entries_df, "entries").withColumn(
        "address", _hash_address()
    )
    largest_bucket_bytes = pending_df.agg(F.sum("bytes")).first()[0] or 0
    depth, levels = 0, {}
    while True:
        extra_bits = min(
            (largest_bucket_bytes // max_bytes).bit_length() + 1, MAX_LEVEL_BITS
        )
        min_depth = depth
        depth = min(depth + extra_bits, ADDRESS_BITS)
        pending_df = pending_df.withColumn("slot", F.substring("address", 1, depth))
        slots_df = materialize(
            _split_buckets(pending_df, min_depth, depth, max_bytes), "slots"
        )
        is_unassigned = F.col("bucket").isNull()
        largest_bucket_bytes, assigned_count = slots_df.agg(
            F.max(F.when(is_unassigned, F.col("bytes"))), F.count("bucket")
        ).first()
        if assigned_count or largest_bucket_bytes is None:
            levels[depth] = slots_df.filter(~is_unassigned).drop("bytes")
        if largest_bucket_bytes is None:
            return ShardDirectory(
                reduce(DataFrame.union, levels.values()), tuple(levels)
            )
        if assigned_count:
            pending_df = materialize(
                pending_df.join(slots_df.filter(is_unassigned), "slot", "left_semi"),
                "open",
            )


def _split_buckets(
    entries_df: DataFrame, min_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Return each slot's `bytes` and shortest prefix (>= `min_depth` bits) needing no split."""
    slots_df = entries_df.groupBy("slot").agg(
        F.sum("bytes").alias("bytes"),
        F.max("bytes").alias("largest"),
        F.count("*").alias("rows"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    prefix_lengths = F.sequence(F.lit(min_depth), F.lit(depth))
    prefixes = F.transform(prefix_lengths, lambda length: F.left(F.col("slot"), length))
    bucket_window = Window.partitionBy("bucket")
    candidates_df = slots_df.withColumn("bucket", F.explode(prefixes)).withColumns(
        {
            "fits": F.sum("bytes").over(bucket_window) <= max_bytes,
            "has_one_id": F.min("low").over(bucket_window)
            == F.max("high").over(bucket_window),
        }
    )
    rows_per_page = F.when(
        ~F.col("fits") & (F.col("rows") > 1),
        F.greatest(F.floor(F.try_divide(F.lit(max_bytes), F.col("largest"))), F.lit(1)),
    )
    entry = F.struct("bucket", rows_per_page.alias("rows_per_page"))
    shortest_entry = F.min(F.when(F.col("fits") | F.col("has_one_id"), entry)).alias(
        "entry"
    )
    return (
        candidates_df.groupBy("slot", "bytes")
        .agg(shortest_entry)
        .select("slot", "bytes", "entry.*")
    )


def _hash_address() -> Column:
    return F.lpad(F.bin("hash"), ADDRESS_BITS, "0")


def _with_shard(df: DataFrame, shard: Column) -> DataFrame:
    return df.select(F.col("row").withField("shard", shard).alias("row")).select(
        "row.*"
    )
