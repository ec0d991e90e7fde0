"""Gap-based sessionization: build time spans from events and merge nearby spans."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitlake.functions.time import MICROS_PER_SECOND, time_bucket


def build_spans(
    df: DataFrame, key_cols: Sequence[str], timestamp_col: str, gap_seconds: int
) -> DataFrame:
    """Aggregate timestamps into spans (`start`, `end`) with no internal gap over `gap_seconds`.

    Produces at most one span per key and `gap_seconds` time bucket, regardless of event volume.
    """
    bucket = time_bucket(timestamp_col, gap_seconds).alias("slot")
    bounds = (F.min(timestamp_col).alias("start"), F.max(timestamp_col).alias("end"))
    return df.groupBy(*key_cols, bucket).agg(*bounds).drop("slot")


def merge_spans(
    spans: DataFrame, key_cols: Sequence[str], gap_seconds: int, *aggregates: Column
) -> DataFrame:
    """Merge each key's spans that overlap or are at most `gap_seconds` apart.

    `aggregates` are computed over the input spans of each merged span.
    """
    window = Window.partitionBy(*key_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    gap_micros = F.unix_micros("start") - F.unix_micros(prev_max_end)
    return (
        spans.withColumn("opens", gap_micros > gap_seconds * MICROS_PER_SECOND)
        .withColumn("number", F.count_if("opens").over(window))
        .groupBy(*key_cols, "number")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *aggregates)
        .drop("number")
    )
