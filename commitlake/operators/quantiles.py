"""Exact percentiles computed from histograms, without loading a whole group into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def percentile_position(count: Column, percent: int) -> Column:
    """Return a percentile's 1-based rank among `count` sorted values, using integer arithmetic."""
    return F.call_function("div", count * percent + 99, F.lit(100))


def exact_percentile(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percent: int,
    bucket_width: int = 4096,
) -> DataFrame:
    """Compute the nearest-rank percentile of an integer column per group, ignoring nulls.

    A coarse histogram finds the bucket containing rank ceil(n * percent / 100), and a histogram of
    that bucket finds the value. `df` is read twice, and `group_cols` must not contain nulls.
    """
    bucketed = df.filter(F.col(value_col).isNotNull()).select(
        *group_cols, value_col, F.floor(F.col(value_col) / bucket_width).alias("bucket")
    )
    group_window = Window.partitionBy(*group_cols)

    def find_bin(histogram: DataFrame, order_col: str, position: Column) -> DataFrame:
        preceding_count = F.sum("count").over(group_window.orderBy(order_col)) - F.col(
            "count"
        )
        bins = histogram.withColumn("position", position - preceding_count)
        return bins.filter(F.col("position").between(1, F.col("count"))).drop("count")

    bucket_counts = bucketed.groupBy(*group_cols, "bucket").count()
    target_bucket = find_bin(
        bucket_counts,
        "bucket",
        percentile_position(F.sum("count").over(group_window), percent),
    )
    value_counts = (
        bucketed.groupBy(*group_cols, "bucket", value_col)
        .count()
        .join(target_bucket, [*group_cols, "bucket"])
    )
    return find_bin(value_counts, value_col, F.col("position")).select(
        *group_cols, value_col
    )
