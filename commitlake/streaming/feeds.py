"""Streaming sources: file streams over the data lake and replays of stored tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from commitlake.schemas import SILVER_COMMIT_SCHEMA
from commitlake.sources.datasets import InputTable
from commitlake.sources.dumps import BronzeStore, parse_events
from commitlake.sources.files import file_key
from commitlake.sources.scratch import new_scratch_path

DEFAULT_NUM_BATCHES = 3
MAX_ROWS_PER_FILE = 50_000


def arriving_lines(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Stream raw lines from the dumps in the bronze layer."""
    return BronzeStore(spark, bronze_root).stream()


def arriving_events(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Stream parsed events from the dumps in the bronze layer."""
    return parse_events(arriving_lines(spark, bronze_root))


def arriving_commits(spark: SparkSession, silver_path: str) -> DataFrame:
    """Stream commits from a silver directory, with a `file` column identifying the source file.

    A file rewritten before it is read is skipped, since its rows arrive in the replacement file.
    """
    reader = spark.readStream.schema(SILVER_COMMIT_SCHEMA).option(
        "ignoreMissingFiles", True
    )
    return reader.parquet(silver_path).select("*", file_key(silver_path))


def replay_as_stream(
    spark: SparkSession,
    table: InputTable,
    data_dir: str,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches to backfill a job.

    The stream reads the table's files directly. A table with too few files is first split into
    smaller files in a scratch directory.
    """
    df = table(spark, data_dir)
    path = table.path(data_dir)
    files = df.inputFiles()
    min_files = 2 * num_batches
    if len(files) < min_files:
        path = new_scratch_path(spark, "feed")
        rows_per_file = min(max(df.count() // min_files, 1), MAX_ROWS_PER_FILE)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        files = spark.read.schema(table.schema).parquet(path).inputFiles()
    reader = spark.readStream.schema(table.schema)
    return reader.option(
        "maxFilesPerTrigger", math.ceil(len(files) / num_batches)
    ).parquet(path)
