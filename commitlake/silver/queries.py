"""Predefined silver-layer queries. Queries that write tables use a new scratch location."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from commitlake.bronze.queries import create_populated_bronze_store
from commitlake.silver import audit, cleaning, compaction, heads, loading, repair
from commitlake.sources import datasets
from commitlake.sources.dumps import parse_events
from commitlake.sources.scratch import materialize, new_scratch_path
from commitlake.sources.tables import FolderTable

RELOADED_DAY = dt.date(2025, 1, 31)


def create_silver_with_history(spark: SparkSession, data_dir: str) -> FolderTable:
    """Create a silver table seeded with the historical commits."""
    silver = FolderTable(
        spark, new_scratch_path(spark, "silver"), loading.SILVER_LAYOUT
    )
    silver.create_or_replace(datasets.commits(spark, data_dir))
    return silver


def push_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning step 1: filter the pending events to push events."""
    pushes = cleaning.filter_pushes(datasets.events(spark, data_dir))
    return pushes.select("id", "type", "created_at", "dump_hour")


def flatten_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning step 2: explode pushes into one row per commit, keeping the raw values."""
    return cleaning.explode_commits(
        cleaning.filter_pushes(datasets.events(spark, data_dir))
    )


def clean_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning step 3: drop rows with null keys and fill other nulls with defaults."""
    return cleaning.fill_missing(flatten_commits(spark, data_dir))


def normalize_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning step 4: parse IDs and timestamps and normalize string columns."""
    return cleaning.normalize(clean_missing(spark, data_dir))


def derive_commit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning step 5: add the message length, repository owner and date partition columns."""
    return cleaning.with_derived_columns(normalize_commits(spark, data_dir))


def dedup_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning step 6: deduplicate by event and commit, producing rows ready to load."""
    return cleaning.clean_events(datasets.events(spark, data_dir))


def bronze_day_load(
    spark: SparkSession, data_dir: str, day: dt.date = RELOADED_DAY
) -> DataFrame:
    """Build silver rows from one day's bronze folders, regardless of event time."""
    return cleaning.clean_events(
        parse_events(create_populated_bronze_store(spark, data_dir).read_day(day))
    )


def silver_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the pending events to the silver table and report growth per partition."""
    silver = create_silver_with_history(spark, data_dir)
    row_counts_before = materialize(audit.partition_row_counts(silver.read()), "sizes")
    silver.append(cleaning.clean_events(datasets.events(spark, data_dir)))
    return audit.partition_growth(row_counts_before, silver.read())


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table after an insert-only merge of the pending commits."""
    silver = create_silver_with_history(spark, data_dir)
    loading.insert_missing(
        silver, cleaning.clean_events(datasets.events(spark, data_dir))
    )
    return silver.read()


def silver_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table after deduplicating by key and repartitioning by UTC date."""
    silver = create_silver_with_history(spark, data_dir)
    repair.repair(silver)
    return silver.read()


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table after an incremental load and small-file compaction."""
    silver = create_silver_with_history(spark, data_dir)
    loading.insert_missing(
        silver, cleaning.clean_events(datasets.events(spark, data_dir))
    )
    compaction.compact(silver)
    return silver.read()


def silver_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dumps with two additional columns and report their coverage per partition."""
    silver = create_silver_with_history(spark, data_dir)
    loading.append_with_push_details(silver, datasets.lines(spark, data_dir))
    return audit.push_detail_coverage(silver.read())


def silver_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations per partition of the silver table."""
    return audit.validate(datasets.commits(spark, data_dir))


def silver_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped, loaded and duplicate commits per dump hour."""
    return audit.reconcile_load(datasets.events(spark, data_dir))


def branch_heads_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert branch heads from the pending events and return every head with its change type."""
    table = heads.open_heads(spark, new_scratch_path(spark, "heads"))
    heads.upsert_heads(table, datasets.commits(spark, data_dir))
    changes = heads.upsert_heads(
        table, cleaning.clean_events(datasets.events(spark, data_dir))
    )
    joined = table.read().join(
        changes.select(*heads.BRANCH_KEY, "change"), heads.BRANCH_KEY, "left"
    )
    return joined.fillna({"change": "unchanged"})
