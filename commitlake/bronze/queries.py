"""Predefined bronze queries. Queries that write files use a new scratch directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.bronze import archive, ingest, quarantine, timeliness
from commitlake.sources import datasets
from commitlake.sources.dumps import BronzeStore, distinct_hours, parse_events
from commitlake.sources.publishers import TableSource
from commitlake.sources.scratch import new_scratch_path
from commitlake.sources.tables import FolderTable

FRESHNESS_CHECKED_AT = dt.datetime(2025, 1, 30, 0, 30, tzinfo=dt.UTC)


def open_source(spark: SparkSession, data_dir: str) -> TableSource:
    """Return a source backed by the listing and lines tables in `data_dir`."""
    return TableSource(
        datasets.listing(spark, data_dir), datasets.lines(spark, data_dir)
    )


def create_empty_bronze_store(spark: SparkSession) -> BronzeStore:
    """Create an empty bronze store in a scratch directory."""
    return BronzeStore(spark, f"{new_scratch_path(spark, 'lake')}/bronze")


def create_populated_bronze_store(spark: SparkSession, data_dir: str) -> BronzeStore:
    """Create a bronze store and load every dump into it."""
    store = create_empty_bronze_store(spark)
    store.land(datasets.lines(spark, data_dir))
    return store


def hourly_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the latest published dump for each scheduled run and report what each run stored."""
    runs = datasets.runs(spark, data_dir)
    return ingest.ingest(
        runs, open_source(spark, data_dir), create_empty_bronze_store(spark).root
    )


def missed_hours_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the scheduled runs, then backfill the published hours that they missed."""
    source = open_source(spark, data_dir)
    store = create_empty_bronze_store(spark)
    selected_hours = ingest.select_latest_published_hours(
        datasets.runs(spark, data_dir), source.listing
    )
    store.land(source.lines, distinct_hours(selected_hours))
    report = ingest.backfill(source, store.root)
    return report.join(
        selected_hours.groupBy("dump_hour").count(), "dump_hour", "left"
    ).select(
        "dump_hour", "status", F.zeroifnull("count").alias("run_count"), "line_count"
    )


def bronze_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw files with the declared schema, as one flattened row per event."""
    return parse_events(create_populated_bronze_store(spark, data_dir).read()).select(
        "dump_hour",
        "id",
        "type",
        F.col("actor.id").alias("actor_id"),
        F.col("actor.login").alias("actor_login"),
        F.col("repo.id").alias("repo_id"),
        F.col("repo.name").alias("repo_name"),
        F.col("repo.url").alias("repo_url"),
        F.col("payload.ref").alias("ref"),
        F.col("payload.head").alias("head_sha"),
        F.col("payload.before").alias("before_sha"),
        F.array_size("payload.commits").alias("commit_count"),
        "created_at",
    )


def land_events_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write parsed events partitioned by event hour and return the counts per partition."""
    root = new_scratch_path(spark, "events")
    archive.write_by_event_hour(datasets.events(spark, data_dir), root)
    return archive.compute_hourly_counts(archive.read_by_event_hour(spark, root))


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid and invalid lines separately and return the invalid ones with their reason."""
    validated_table = FolderTable(
        spark, new_scratch_path(spark, "screened"), quarantine.VALIDATED_LINES
    )
    quarantine.validate_and_store_lines(
        datasets.lines(spark, data_dir), validated_table
    )
    return quarantine.quarantined(validated_table)


def freshest_hour(
    spark: SparkSession, data_dir: str, now: dt.datetime = FRESHNESS_CHECKED_AT
) -> DataFrame:
    """Return the latest hour with data in the lookback window for each event type."""
    return timeliness.freshest_hour(datasets.events(spark, data_dir), now)


def event_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event and redelivery counts by delivery delay."""
    return timeliness.compute_event_lateness(datasets.events(spark, data_dir))
