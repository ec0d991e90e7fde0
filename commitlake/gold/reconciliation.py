"""Detect gold partitions that are out of sync with silver."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.gold.activity import materialize_human_activity
from commitlake.gold.publishing import GOLD_TABLES, GoldTable


def reconcile(
    commits: DataFrame, gold_root: str, tables: Sequence[GoldTable] = GOLD_TABLES
) -> DataFrame:
    """Compare each stored gold partition with a rebuild from silver, without modifying any table.

    The `status` is `current`, `stale`, `missing` (never published) or `orphaned`. Silver no longer
    produces rows for an orphaned partition, so republishing would not overwrite it.
    """
    activity = materialize_human_activity(commits)
    comparison_df = reduce(
        DataFrame.unionByName,
        (_compare_stored_to_expected(t, activity, gold_root) for t in tables),
    )
    stored_count = F.col("stored_rows")
    expected_count = F.col("expected_rows")
    status = (
        F.when(stored_count == 0, "missing")
        .when(expected_count == 0, "orphaned")
        .when(
            F.col("matching_rows") == F.greatest(stored_count, expected_count),
            "current",
        )
        .otherwise("stale")
    )
    return comparison_df.withColumn("status", status)


def _compare_stored_to_expected(
    table: GoldTable, activity: DataFrame, gold_root: str
) -> DataFrame:
    """Compare rows by grouping on all columns. Unlike a join, this is null-safe and detects duplicates."""
    stored_df = table.open(activity.sparkSession, gold_root).read_or_empty()
    columns = table.layout.schema.names
    is_stored = F.col("is_stored")
    combined_df = stored_df.select(*columns, F.lit(True).alias("is_stored")).union(
        table.build(activity).select(*columns, F.lit(False))
    )
    row_counts = combined_df.groupBy(*columns).agg(
        F.count_if(is_stored).alias("stored"), F.count_if(~is_stored).alias("expected")
    )
    partition_columns = table.layout.calendar_columns()
    return row_counts.groupBy(
        F.lit(table.name).alias("gold_table"), *partition_columns
    ).agg(
        F.sum("stored").alias("stored_rows"),
        F.sum("expected").alias("expected_rows"),
        F.sum(F.least("stored", "expected")).alias("matching_rows"),
    )
