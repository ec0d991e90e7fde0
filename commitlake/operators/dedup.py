"""Deterministic deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from commitlake.operators.ranking import top_n_per_group


def deduplicate_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep the first row per key, ordered by the remaining columns ascending with nulls first.

    Unlike `dropDuplicates`, the result does not depend on partitioning or retries. Each task
    deduplicates locally before the shuffle, so heavily duplicated keys do not cause skew.
    """
    order_cols = [name for name in df.columns if name not in key_cols]
    return top_n_per_group(df, key_cols, order_cols, 1, rank="_copy").drop("_copy")
