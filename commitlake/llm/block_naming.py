"""Exact deduplication using deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks. Sorting groups identical blocks, and each group is assigned
an integer name. Adjacent pairs of names are then named the same way, level by level, until each
text is reduced to one name. Two texts have the same final level and name if and only if they are
equal: hashes are used only for partitioning.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitlake.llm.corpus import document_key, text_or_empty
from commitlake.operators.joins import MIN_HOT_ROWS, hot_keys, skew_aware_lookup
from commitlake.sources.scratch import materialize

BLOCK_CHARS = 4096

# Maximum number of separately sorted runs (salt buckets) per hot key.
MAX_RUNS = 8192

_IDENTITY_COLUMNS = ["level", "name"]
_POSITION_COLUMNS = ["document", "position", "length"]


def find_exact_duplicates(
    documents: DataFrame, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Group rows by whitespace-normalized text and mark the row to keep in each group.

    Returns `doc_id`, `keep_id`, `group_size`, `kept`, the `text_sha256` of the normalized text and
    the `document` key for every input row. The smallest id is kept, with null ids sorted last.
    Null text is treated as empty. Duplicate rows are all counted, and exactly one row per group is
    kept. Other columns are ignored, and empty input produces an empty result.

    Texts are scanned twice and shuffled once as blocks, so long documents do not cause skew.
    """
    texts = documents.select(
        document_key(), normalize_whitespace(text_or_empty()).alias("text")
    )
    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), 0)
    hashed = texts.select(
        "document",
        F.monotonically_increasing_id().alias("row"),
        F.sha2("text", 256).alias("text_sha256"),
        F.transform(blocks, lambda block: F.xxhash64(block)).alias("hashes"),
    )
    hashed = materialize(hashed, "texts")
    identities = _compute_document_identities(
        texts.select("document", blocks.alias("blocks")), hashed
    )

    members = (
        hashed.drop("hashes")
        .join(identities, "document")
        .select("*", "document.doc_id")
    )
    members = materialize(members, "identities")
    groups = members.groupBy(*_IDENTITY_COLUMNS).agg(
        F.min(F.struct(F.isnull("doc_id").alias("unknown"), "doc_id", "row")).alias(
            "first"
        ),
        F.count("*").alias("group_size"),
    )
    return skew_aware_lookup(
        members, materialize(groups, "groups"), _IDENTITY_COLUMNS, "group_size"
    ).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
        "document",
    )


def normalize_whitespace(text: Column) -> Column:
    """Collapse ASCII whitespace runs to one space. The regex skips single spaces, the common case."""
    return F.regexp_replace(text, r"\s(?:\s+|(?<! ))", " ")


def _compute_document_identities(
    texts: DataFrame, block_hashes: DataFrame
) -> DataFrame:
    """Reduce each `document`'s `blocks` to a single `name` and return it with its `level`."""
    length = F.greatest(F.size("blocks"), F.lit(1)).alias("length")
    blocks = texts.select("document", length, "blocks").select(
        "document", "length", F.posexplode_outer("blocks").alias("position", "value")
    )
    hashes = block_hashes.select(F.explode_outer("hashes").alias("hash"))
    names = _assign_names_by_rank(
        blocks.fillna({"position": 0, "value": ""}),
        hashes.select(F.coalesce("hash", F.xxhash64(F.lit(""))).alias("hash")),
    )

    max_blocks = block_hashes.agg(F.max(F.size("hashes"))).first()[0] or 1
    levels = [names]
    for _ in range((max_blocks - 1).bit_length()):
        pairs = _pair_adjacent_names(levels[-1].filter(F.col("length") > 1))
        levels.append(
            _assign_names_by_rank(
                pairs, pairs.select(F.xxhash64("value").alias("hash"))
            )
        )
    identities_by_level = (
        names.filter(F.col("length") == 1).select(
            "document", F.lit(level).alias("level"), "name"
        )
        for level, names in enumerate(levels)
    )
    return reduce(DataFrame.union, identities_by_level).distinct()


def _pair_adjacent_names(names: DataFrame) -> DataFrame:
    """Pair adjacent names within each document, padding with null if the count is odd."""
    left, right = (
        F.max(F.when(F.col("position") % 2 == parity, F.col("name")))
        for parity in (0, 1)
    )
    return names.groupBy(
        "document",
        F.shiftright("position", 1).alias("position"),
        F.shiftright(F.col("length") + 1, 1).alias("length"),
    ).agg(F.struct(left.alias("left"), right.alias("right")).alias("value"))


def _assign_names_by_rank(items: DataFrame, hashes: DataFrame) -> DataFrame:
    """Replace each `value` with a `name`: the rank of its first occurrence after sorting.

    `hashes` contains the hash of every item's value. Hot keys are salted across multiple runs.
    Only the first row of each run retains its value, which is used to give all runs the same name.
    """
    num_runs = F.least(F.ceil(F.col("count") / MIN_HOT_ROWS), F.lit(MAX_RUNS))
    salt = F.when(
        F.col("count").isNotNull(), F.pmod(F.xxhash64("document", "position"), num_runs)
    )
    hot_hashes = hot_keys(hashes.groupBy("hash").count(), ["hash"])
    with_counts = items.withColumn("hash", F.xxhash64("value")).join(
        hot_hashes, "hash", "left"
    )
    salted = with_counts.withColumn("run", salt).repartition("hash", "run")
    ranked = salted.sortWithinPartitions("hash", "run", "value").withColumn(
        "rank", F.monotonically_increasing_id()
    )
    value_window = Window.partitionBy("hash", "run", "value")
    named = ranked.withColumn("name", F.min("rank").over(value_window))
    is_first_in_run = F.col("run").isNotNull() & (F.col("rank") == F.col("name"))
    named = named.select(
        *_POSITION_COLUMNS,
        "name",
        F.when(is_first_in_run, F.col("value")).alias("value"),
    )
    named = materialize(named, "names")

    canonical_names = named.filter(F.col("value").isNotNull()).select(
        "name", F.min("name").over(Window.partitionBy("value")).alias("agreed")
    )
    resolved = named.join(materialize(canonical_names, "agreed-names"), "name", "left")
    return resolved.select(
        *_POSITION_COLUMNS, F.coalesce("agreed", "name").alias("name")
    )
