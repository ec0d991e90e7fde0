"""Join helpers."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.sources.scratch import materialize

# Any key outside the top `MAX_HOT_KEYS` accounts for less than 0.1% of the rows. These settings
# affect join performance only, never the result.
MAX_HOT_KEYS = 1024
MIN_HOT_ROWS = 100
MAX_SALTS = 1024

# A materialized table up to this size is small enough for a single task.
LARGE_BYTES = 32 << 20

Join = Callable[..., DataFrame]
"""A function taking two DataFrames, join keys and an optional join type, like `DataFrame.join`."""


def hot_keys(
    table: DataFrame, key: Sequence[str], count_col: str = "count"
) -> DataFrame:
    """Return the top keys by `count_col`, capped for broadcasting. `table` has one row per key."""
    frequent_keys = table.filter(F.col(count_col) >= MIN_HOT_ROWS).orderBy(
        F.desc(count_col), *key
    )
    return F.broadcast(frequent_keys.limit(MAX_HOT_KEYS))


def skew_aware_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, broadcasting hot keys so that their rows are not shuffled.

    `table` has one narrow row per key, and its `count_col` holds that key's frequency in `rows`.
    Both sides are read twice.
    """
    key, hot_lookup = list(key), hot_keys(table, key, count_col)
    non_hot_df = rows.join(hot_lookup, key, "left_anti").join(table, key, how)
    return non_hot_df.unionByName(rows.join(hot_lookup, key))


def salted_join(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, salting the hot keys in `rows` to spread them across tasks.

    Matching rows in `table` are replicated for each salt value. `rows` is read twice, once to
    count its keys.
    """
    key = list(key)
    hot_counts = F.broadcast(
        materialize(hot_keys(rows.groupBy(*key).count(), key), "hot-keys")
    )
    hot_counts = hot_counts.withColumnRenamed("count", "_uses")
    num_salts = F.least(
        F.ceil(F.coalesce("_uses", F.lit(1)) / MIN_HOT_ROWS), F.lit(MAX_SALTS)
    )
    row_salt = F.pmod(F.xxhash64(*rows.columns), num_salts)
    all_salts = F.sequence(F.lit(0), num_salts - 1)
    salted = rows.join(hot_counts, key, "left").select(
        *rows.columns, row_salt.alias("_salt")
    )
    replicated = table.join(hot_counts, key, "left").select(
        *table.columns, F.explode(all_salts).alias("_salt")
    )
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt")


def choose_join(is_large: bool) -> Join:
    """Return `salted_join` for large inputs, or a plain join if the data fits in a single task."""
    return salted_join if is_large else lambda rows, *args: rows.join(*args)


def null_safe_semi_join(
    rows: DataFrame, other: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key exists in `other`, using null-safe equality."""
    return _filter_by_keys(rows, other, key, "left_semi")


def null_safe_anti_join(
    rows: DataFrame, other: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not exist in `other`, using null-safe equality."""
    return _filter_by_keys(rows, other, key, "left_anti")


def _filter_by_keys(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    other_keys = other.select(*(F.col(name).alias(f"known_{name}") for name in key))
    join_condition = [F.col(name).eqNullSafe(F.col(f"known_{name}")) for name in key]
    return rows.join(other_keys, join_condition, how)
