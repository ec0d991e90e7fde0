"""Skew-aware ordered window operations that avoid sorting a hot key in a single task.

A window partitioned by branch, repository or date sends all rows of the largest key to one task.
These operators count rows per key first and use a plain window for non-hot keys. Hot keys are
range-partitioned evenly by the sort order. Windows run within each range, and one summary row per
range carries the running aggregate into subsequent ranges.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from commitlake.sources.scratch import materialize, get_materialized_bytes

# A key with more rows than this is hot. Both settings affect performance only, never the result.
ROWS_PER_RANGE = 200_000
MAX_RANGES = 20_000

_BEFORE = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Ordering:
    """A window definition: partition by `key` and sort by `order`, ascending.

    The columns must be non-null and together uniquely identify a row.
    """

    key: Sequence[str]
    order: Sequence[Column | str]

    def window(self, *extra_partition_cols: str) -> WindowSpec:
        """Build the window spec, optionally with additional partition columns."""
        return Window.partitionBy(*self.key, *extra_partition_cols).orderBy(*self.order)


@dataclass(frozen=True)
class PrecedingLast:
    """The last non-null value among the preceding rows, or null if there is none."""

    value: Column

    def of_range(self, position: Column) -> Column:
        return F.max_by(self.value, F.when(self.value.isNotNull(), position))

    @staticmethod
    def over(value: Column, window: WindowSpec) -> Column:
        return F.last(value, ignorenulls=True).over(window)

    @staticmethod
    def combine(earlier: Column, later: Column) -> Column:
        return F.coalesce(later, earlier)


@dataclass(frozen=True)
class PrecedingSum:
    """The sum of a value over the preceding rows, or 0 if there are none."""

    value: Column

    def of_range(self, position: Column) -> Column:
        return F.sum(self.value)

    @staticmethod
    def over(value: Column, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(value).over(window), F.lit(0))

    @staticmethod
    def combine(earlier: Column, later: Column) -> Column:
        return earlier + later


PrecedingAggregate = PrecedingLast | PrecedingSum


def with_preceding_aggregates(
    df: DataFrame, ordering: Ordering, **aggregates: PrecedingAggregate
) -> DataFrame:
    """Add one column per aggregate, computed over all preceding rows with the same key."""
    non_hot_df, hot_df = _split_hot_keys(df, ordering)
    preceding_rows = ordering.window().rowsBetween(*_BEFORE)
    result = non_hot_df.withColumns(
        {name: agg.over(agg.value, preceding_rows) for name, agg in aggregates.items()}
    )
    if hot_df is None:
        return result
    return result.union(
        _aggregate_across_ranges(hot_df, ordering, aggregates).select(*result.columns)
    )


def with_tile(
    df: DataFrame, ordering: Ordering, num_tiles: int, name: str
) -> DataFrame:
    """Add each row's 1-based `ntile` within its key. The first tiles take any remainder rows."""
    non_hot_df, hot_df = _split_hot_keys(df, ordering)
    result = non_hot_df.withColumn(name, F.ntile(num_tiles).over(ordering.window()))
    if hot_df is None:
        return result
    indexed = _aggregate_across_ranges(
        hot_df, ordering, {"_ahead": PrecedingSum(F.lit(1))}
    )
    row_index = F.col("_ahead")
    base_size = F.floor(F.col("_size") / num_tiles)
    remainder = F.col("_size") % num_tiles
    in_larger_tile = row_index < remainder * (base_size + 1)
    tile = F.when(in_larger_tile, row_index / (base_size + 1)).otherwise(
        (row_index - remainder) / base_size
    )
    return result.union(
        indexed.withColumn(name, tile.cast("int") + 1).select(*result.columns)
    )


def as_of_join(
    df: DataFrame,
    candidates: DataFrame,
    ordering: Ordering,
    value: str,
    inclusive: bool,
) -> DataFrame:
    """Add the `value` of the nearest preceding candidate with the same key to each row.

    Both sides must have the `ordering` columns, which only need to be unique in `candidates`. With
    `inclusive`, exact matches also count. Uses a union and a window, so no row pairs are generated.
    """
    combined = df.withColumn("_side", F.lit(0)).unionByName(
        candidates.withColumn("_side", F.lit(-1 if inclusive else 1)),
        allowMissingColumns=True,
    )
    # Break ties by hash so that many rows with the same sort key can span multiple ranges.
    ordering = Ordering(
        ordering.key, [*ordering.order, "_side", F.xxhash64(*df.columns)]
    )
    matched = with_preceding_aggregates(
        combined, ordering, **{value: PrecedingLast(F.col(value))}
    )
    return matched.filter(F.col("_side") == 0).select(*df.columns, value)


def _split_hot_keys(
    df: DataFrame, ordering: Ordering
) -> tuple[DataFrame, DataFrame | None]:
    """Split into non-hot rows and hot rows with `_size` and `_range` (None if no key is hot)."""
    df = materialize(df, "unordered")
    key_cols = list(ordering.key)
    key_counts = df.groupBy(*key_cols).agg(F.count("*").alias("_size"))
    hot_keys = key_counts.filter(F.col("_size") > ROWS_PER_RANGE)
    # Distinct rows take at least one byte each, so the count can be skipped for small tables.
    if get_materialized_bytes(df) <= ROWS_PER_RANGE or hot_keys.isEmpty():
        return df, None

    hot_keys = materialize(hot_keys, "hot-keys")
    required_ranges = math.ceil(
        hot_keys.agg(F.sum("_size")).first()[0] / ROWS_PER_RANGE
    )
    num_ranges = min(
        max(required_ranges, df.sparkSession.sparkContext.defaultParallelism),
        MAX_RANGES,
    )
    partitioned = df.join(hot_keys, key_cols).repartitionByRange(
        num_ranges, *key_cols, *ordering.order
    )
    # Spark resamples range boundaries on every evaluation, so materialize to keep them stable.
    hot_df = materialize(
        partitioned.withColumn("_range", F.spark_partition_id()), "ranges"
    )
    return df.join(hot_keys, key_cols, "left_anti").select(*df.columns), hot_df


def _aggregate_across_ranges(
    hot_df: DataFrame, ordering: Ordering, aggregates: Mapping[str, PrecedingAggregate]
) -> DataFrame:
    group_cols = [*ordering.key, "_range"]
    preceding_ranges = Ordering(ordering.key, ["_range"]).window().rowsBetween(*_BEFORE)
    preceding_rows = ordering.window("_range").rowsBetween(*_BEFORE)

    position = F.struct(*ordering.order)
    summaries = hot_df.groupBy(*group_cols).agg(
        *(agg.of_range(position).alias(name) for name, agg in aggregates.items())
    )
    carryover = F.struct(
        *(
            agg.over(F.col(name), preceding_ranges).alias(name)
            for name, agg in aggregates.items()
        )
    )
    result_cols = {
        name: agg.combine(F.col("_carried")[name], agg.over(agg.value, preceding_rows))
        for name, agg in aggregates.items()
    }
    with_carryover = hot_df.join(
        summaries.select(*group_cols, carryover.alias("_carried")), group_cols
    )
    return with_carryover.withColumns(result_cols)
