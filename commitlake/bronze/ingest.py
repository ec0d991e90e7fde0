"""Select hourly dumps and ingest them into the bronze layer."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.functions.time import HOUR, date_parts, time_bucket, utc_date
from commitlake.sources.dumps import BronzeStore, distinct_hours
from commitlake.sources.publishers import Source


@dataclass(frozen=True)
class LookbackWindow:
    """Inclusive range of hours before the current hour in which a run searches for dumps.

    By default, the hour that just ended is skipped because its dump may still be incomplete.
    """

    farthest: int = 24
    nearest: int = 2

    def __post_init__(self):
        if not 0 <= self.nearest <= self.farthest:
            raise ValueError(
                f"cannot look back from {self.nearest} to {self.farthest} hours"
            )


DEFAULT_LOOKBACK = LookbackWindow()


def get_candidate_hours(
    runs: DataFrame, lookback: LookbackWindow = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return one row per run and `dump_hour` in its lookback window."""
    run_hour = time_bucket("started_at", HOUR)
    hours = F.explode(
        F.sequence(run_hour - lookback.farthest, run_hour - lookback.nearest)
    )
    hour_start = F.timestamp_seconds(F.col("hour") * HOUR)
    return (
        runs.withColumn("hour", hours).withColumn("dump_hour", hour_start).drop("hour")
    )


def select_latest_published_hours(
    runs: DataFrame, listing: DataFrame, lookback: LookbackWindow = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return each run's latest candidate `dump_hour` published by its start time, or null."""
    published_hour = F.when(
        F.col("published_at") <= F.col("started_at"), F.col("dump_hour")
    )
    return (
        get_candidate_hours(runs, lookback)
        .join(listing, "dump_hour", "left")
        .groupBy("run_id")
        .agg(F.max(published_hour).alias("dump_hour"))
    )


def ingest(
    runs: DataFrame,
    source: Source,
    bronze_root: str,
    lookback: LookbackWindow = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Ingest the dump selected for each run and report its status, partition path and stored size.

    A run with no available dump is reported as `no_data` and does not block the others.
    """
    store = BronzeStore(runs.sparkSession, bronze_root)
    selected_dumps = select_latest_published_hours(runs, source.listing, lookback)
    hours = distinct_hours(selected_dumps)
    store.land(source.fetch(hours), hours)
    is_ingested = F.col("dump_hour").isNotNull()
    return selected_dumps.join(
        _compute_dump_sizes(store.read_hours(hours)), "dump_hour", "left"
    ).select(
        "run_id",
        F.when(is_ingested, "landed").otherwise("no_data").alias("status"),
        "dump_hour",
        F.when(is_ingested, _build_partition_path(store, "dump_hour")).alias("folder"),
        F.when(is_ingested, F.zeroifnull("line_count")).alias("line_count"),
        F.when(is_ingested, F.zeroifnull("byte_count")).alias("byte_count"),
    )


def backfill(source: Source, bronze_root: str) -> DataFrame:
    """Ingest all published hours missing from bronze and report the status of each listed hour.

    Hours that are already `present` are left unchanged.
    """
    store = BronzeStore(source.listing.sparkSession, bronze_root)
    listed_hours = distinct_hours(source.listing)
    is_published = F.col("published_at").isNotNull()
    existing_hours = store.complete(listed_hours)
    missing_hours = distinct_hours(source.listing.filter(is_published)) - existing_hours
    store.land(source.fetch(missing_hours), missing_hours)
    status = (
        F.when(F.col("dump_hour").isin(sorted(existing_hours)), "present")
        .when(is_published, "backfilled")
        .otherwise("unpublished")
    )
    return source.listing.join(
        _compute_dump_sizes(store.read_hours(listed_hours)), "dump_hour", "left"
    ).select(
        "dump_hour",
        status.alias("status"),
        F.zeroifnull("line_count").alias("line_count"),
    )


def _compute_dump_sizes(lines: DataFrame) -> DataFrame:
    return lines.groupBy("dump_hour").agg(
        F.count("*").alias("line_count"),
        F.sum(F.octet_length("line")).alias("byte_count"),
    )


def _build_partition_path(store: BronzeStore, hour_col: str) -> Column:
    """Build an hour's partition path, relative to the parent of the bronze root."""
    root_name = F.lit(store.root.rpartition("/")[2])
    date_cols = date_parts(utc_date(hour_col)).values()
    hour_of_day = F.pmod(time_bucket(hour_col, HOUR), F.lit(24))
    return F.format_string("%s/%04d/%02d/%02d/%02d", root_name, *date_cols, hour_of_day)
