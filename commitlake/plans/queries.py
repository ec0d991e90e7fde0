"""Preconfigured job runs, each against a new scratch lake."""

import datetime as dt
import uuid
from contextlib import suppress
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.bronze.queries import create_populated_bronze_store, open_source
from commitlake.gold.publishing import publish, summarize_gold_tables
from commitlake.plans.lake import Lake, append_and_publish, run_cycle
from commitlake.plans.migration import (
    LakeTables,
    compare_lakes,
    load_and_maintain,
    migrate,
)
from commitlake.plans.stages import InputNotReadyError, run_silver
from commitlake.session import run_concurrently
from commitlake.silver.heads import upsert_heads
from commitlake.silver.loading import open_silver
from commitlake.silver.queries import create_silver_with_history
from commitlake.sources import datasets
from commitlake.sources.scratch import new_scratch_path

SECOND_CYCLE_FROM = dt.datetime(2025, 2, 1, tzinfo=dt.UTC)


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job: clean raw hourly files into one row per push and commit.

    The job reads bronze files, so the dumps are ingested into bronze first.
    """
    bronze = create_populated_bronze_store(spark, data_dir)
    silver_location = new_scratch_path(spark, "silver")
    if bronze.has_files():
        run_silver(spark, bronze.root, silver_location)
    return open_silver(spark, silver_location).read_or_empty()


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold job: publish the three gold tables and return their summary."""
    gold_root = new_scratch_path(spark, "gold")
    publish(datasets.commits(spark, data_dir), gold_root)
    return summarize_gold_tables(spark, gold_root)


def bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append pending events to silver, publish the gold tables and return their summary.

    The append does not deduplicate against silver: existing commits are added and counted again.
    """
    silver = create_silver_with_history(spark, data_dir)
    lake = replace(Lake.under(new_scratch_path(spark, "lake")), silver=silver.location)
    append_and_publish(datasets.events(spark, data_dir), lake, load_id=data_dir)
    return summarize_gold_tables(spark, lake.gold)


def hourly_end_to_end(
    spark: SparkSession,
    data_dir: str,
    second_cycle_from: dt.datetime = SECOND_CYCLE_FROM,
) -> DataFrame:
    """Process the scheduled runs from source to gold in two cycles and return the gold summary.

    The two cycles share only persisted state.
    """
    lake = Lake.under(new_scratch_path(spark, "lake"))
    runs = datasets.runs(spark, data_dir)
    source = open_source(spark, data_dir)
    in_first_cycle = F.col("started_at") < second_cycle_from
    for run_filter in (in_first_cycle, ~in_first_cycle):
        # A cycle raises if bronze is still empty, but the next cycle must still run.
        with suppress(InputNotReadyError):
            run_cycle(runs.filter(run_filter), source, lake)
    return summarize_gold_tables(spark, lake.gold)


def catalog_migration(
    spark: SparkSession, data_dir: str, table_format: str = "parquet"
) -> DataFrame:
    """Migrate a path-based lake to a catalog, load pending events there and compare both lakes.

    Creates a uniquely named namespace in the session catalog, with its files in scratch space.
    """
    root = new_scratch_path(spark, "lake")
    history = datasets.commits(spark, data_dir)
    source_lake = LakeTables.in_folder(spark, root)
    run_concurrently(
        spark,
        [
            partial(source_lake.silver.append, history),
            partial(upsert_heads, source_lake.heads, history),
            partial(publish, history, source_lake.gold_root),
        ],
    )
    namespace = f"commitlake_{uuid.uuid4().hex}"
    spark.sql(
        "CREATE NAMESPACE IDENTIFIER(:name) LOCATION :folder",
        args={"name": namespace, "folder": new_scratch_path(spark, "catalog")},
    )
    target_lake = migrate(spark, root, namespace, table_format)
    load_and_maintain(target_lake, datasets.events(spark, data_dir))
    return compare_lakes(source_lake, target_lake)
