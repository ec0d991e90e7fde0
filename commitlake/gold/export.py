"""Export gold tables as sorted JSON Lines for a dashboard that reads files without sorting."""

import uuid
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commitlake.gold.publishing import GOLD_TABLES, GoldTable
from commitlake.schemas import DAY_PARTITION_COLUMNS
from commitlake.session import run_concurrently
from commitlake.sources import filesystem
from commitlake.sources.scratch import materialize

_FILE_SPLIT_KEYS = ["gold_table", "file_name", "file_block_start"]
_DIMENSION_COLUMNS = [
    *DAY_PARTITION_COLUMNS,
    "repo_name",
    "branch",
    "contributor",
    "contributor_email",
]


def export_gold(
    spark: SparkSession,
    gold_root: str,
    folder: str,
    tables: Sequence[GoldTable] = GOLD_TABLES,
) -> None:
    """Export each stored table in full, in display order, to a subfolder named after it.

    Each task sorts and writes one range partition, so the files must be read in name order.
    A subfolder is swapped in only after its write completes. The export it replaces moves to
    `_previous`, where it stays until deleted manually.
    """
    run_concurrently(
        spark,
        (partial(_export_table, spark, table, gold_root, folder) for table in tables),
    )


def read_exported_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each exported line's 1-based `position` in its table, dimensions, label and total.

    Lines are numbered within each file split. Only per-split counts are shuffled to a single task.
    """
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    lines = materialize(
        reduce(union, (_read_table_export(spark, t, folder) for t in GOLD_TABLES)),
        "lines",
    )
    split_stats = lines.groupBy(*_FILE_SPLIT_KEYS).agg(
        F.count("*").alias("lines"), F.max("line").alias("last")
    )
    last_position = F.sum("lines").over(
        Window.partitionBy("gold_table").orderBy(*_FILE_SPLIT_KEYS[1:])
    )
    offsets = split_stats.select(
        *_FILE_SPLIT_KEYS, (last_position - F.col("last")).alias("shift")
    )
    position = (F.col("line") + F.col("shift")).alias("position")
    return lines.join(offsets, _FILE_SPLIT_KEYS).select(
        "gold_table", position, *_DIMENSION_COLUMNS, "label", "total"
    )


def _export_table(
    spark: SparkSession, table: GoldTable, gold_root: str, folder: str
) -> None:
    sorted_df = table.in_reading_order(table.open(spark, gold_root).read())
    target_dir = f"{folder}/{table.name}"
    with filesystem.temporary_folder(spark, folder, "_draft") as staging_dir:
        sorted_df.write.json(f"{staging_dir}/lines", ignoreNullFields=False)
        if filesystem.exists(spark, target_dir):
            filesystem.rename(
                spark, target_dir, f"{folder}/_previous/{table.name}-{uuid.uuid4().hex}"
            )
        filesystem.rename(spark, f"{staging_dir}/lines", target_dir)


def _read_table_export(spark: SparkSession, table: GoldTable, folder: str) -> DataFrame:
    """Read a table's export, adding `line` numbers that are consecutive within each file split."""
    df = spark.read.json(f"{folder}/{table.name}", table.layout.schema, mode="FAILFAST")
    return df.select(
        F.lit(table.name).alias("gold_table"),
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("line"),
        *(name for name in _DIMENSION_COLUMNS if name in df.columns),
        F.col(table.label).alias("label"),
        F.col(table.measure).alias("total"),
    )
