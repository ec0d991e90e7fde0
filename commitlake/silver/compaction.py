"""Compact the small files produced by hourly loads and late-arriving data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.sources.tables import Partition, Table

SMALL_FILE_BYTES = 4 * 2**20


def file_counts(table: Table, small_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Count the rows, files and files smaller than `small_bytes` in each partition."""
    block_end = F.input_file_block_start() + F.input_file_block_length()
    rows = table.read().withColumns(
        {"file_name": F.input_file_name(), "end": block_end}
    )
    file_stats = rows.groupBy(*table.layout.partition_by, "file_name").agg(
        F.count("*").alias("count"), F.max("end").alias("file_size")
    )
    return file_stats.groupBy(*table.layout.partition_by).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("files"),
        F.count_if(F.col("file_size") < small_bytes).alias("small_files"),
    )


def compact(table: Table, small_bytes: int = SMALL_FILE_BYTES) -> set[Partition]:
    """Rewrite the partitions that consist mostly of small files, and return them.

    Row contents and other partitions are unchanged. An interruption is safe for transactional
    tables and for path-based tables, where the next write completes the operation.
    """
    table.recover()
    small_files = F.col("small_files")
    counts = file_counts(table, small_bytes)
    fragmented = table.partitions_of(
        counts.filter((small_files > 1) & (small_files * 2 > F.col("files")))
    )
    if fragmented:
        table.revise(table.read_partitions(fragmented))
    return fragmented
