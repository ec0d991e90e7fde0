"""Resumable pipelines that process data through multiple layers of the lake."""

import datetime as dt
import hashlib
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.bronze.ingest import (
    DEFAULT_LOOKBACK,
    LookbackWindow,
    select_latest_published_hours,
)
from commitlake.gold.publishing import Touched, refresh, refresh_from_activity
from commitlake.plans.digest import SilverFileIndex
from commitlake.plans.stages import (
    RETRY_ONCE,
    RetryPolicy,
    require_bronze,
    require_silver,
    run_gold,
)
from commitlake.silver.cleaning import clean_events
from commitlake.silver.loading import append_idempotently, insert_missing, open_silver
from commitlake.sources.dumps import BronzeStore, distinct_hours, parse_pushes
from commitlake.sources.ledger import Ledger
from commitlake.sources.publishers import Source
from commitlake.sources.scratch import materialize, scratch_scope
from commitlake.sources.tables import FolderTable, child_location

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Lake:
    """Locations of the three layers and of the `state` that tracks pipeline progress."""

    bronze: str
    silver: str
    gold: str
    state: str

    @classmethod
    def under(cls, root: str) -> "Lake":
        """Return a lake whose layers and state are subdirectories of `root`."""
        return cls(f"{root}/bronze", f"{root}/silver", f"{root}/gold", f"{root}/state")


def append_and_publish(
    events: DataFrame, lake: Lake, load_id: str, retry: RetryPolicy = RETRY_ONCE
) -> None:
    """Append a batch of events to silver, then publish gold if the append succeeds.

    The load is recorded under `load_id` before and after the append. Rerunning with the same ID
    adds only the rows an interrupted attempt missed, provided no other load ran in between.
    """
    spark = events.sparkSession
    finished_loads = Ledger(spark, child_location(lake.state, "finished_loads"))
    if load_id not in finished_loads:
        intent_path = child_location(
            lake.state, f"load_{hashlib.sha256(load_id.encode()).hexdigest()}"
        )
        with scratch_scope(spark):
            append_idempotently(
                open_silver(spark, lake.silver), clean_events(events), intent_path
            )
        finished_loads.record([load_id])
    retry.run("gold", lambda: run_gold(spark, lake.silver, lake.gold))


def run_cycle(
    runs: DataFrame,
    source: Source,
    lake: Lake,
    look_back: LookbackWindow = DEFAULT_LOOKBACK,
    retry: RetryPolicy = RETRY_ONCE,
) -> None:
    """Ingest the hours selected by `runs`, load silver and refresh gold incrementally.

    The result is equivalent to cleaning all of bronze, inserting the missing keys into silver and
    republishing gold in full. Only hours whose current files have not reached gold, and the dates
    they affect, are processed. Hours are marked as published last and every stage is idempotent,
    so the next cycle completes the work of an interrupted one.
    """
    spark = runs.sparkSession
    store = BronzeStore(spark, lake.bronze)
    ledger = Ledger(spark, child_location(lake.state, "published_dumps"))
    with scratch_scope(spark):
        retry.run("ingest", lambda: _land_new_hours(runs, source, store, look_back))
        versions, batch = retry.run(
            "silver", lambda: _load_new_hours(spark, lake, ledger)
        )
        retry.run("gold", lambda: _update_gold(lake, batch, is_first=ledger.is_empty()))
    ledger.record(versions)
    log.info("published %d new hours", len(versions))


def _land_new_hours(
    runs: DataFrame, source: Source, store: BronzeStore, look_back: LookbackWindow
) -> None:
    selected_hours = distinct_hours(
        select_latest_published_hours(runs, source.listing, look_back)
    )
    missing_hours = selected_hours - store.complete(selected_hours)
    store.land(source.fetch(missing_hours), missing_hours)


def _load_new_hours(
    spark: SparkSession, lake: Lake, ledger: Ledger
) -> tuple[list[str], DataFrame]:
    """Load hours whose version is not in the ledger, and return those versions and all their rows.

    Rows already in silver are included, since an interrupted cycle may not have published them.
    """
    store = require_bronze(spark, lake.bronze)
    hour_epoch = F.unix_seconds("dump_hour")
    version = F.format_string("%d %x", hour_epoch, "version").alias("entry")
    unpublished = ledger.unrecorded(
        store.versions().select(version, hour_epoch)
    ).collect()
    pending = {
        dt.datetime.fromtimestamp(epoch, dt.UTC): entry for entry, epoch in unpublished
    }
    hours = store.complete(pending)
    batch = materialize(clean_events(parse_pushes(store.read_hours(hours))), "batch")
    file_index = _digest(spark, lake)
    insert_missing(
        open_silver(spark, lake.silver), batch, file_index and file_index.candidates
    )
    return [pending[hour] for hour in hours], batch


def _update_gold(lake: Lake, batch: DataFrame, is_first: bool) -> None:
    """Refresh gold for new silver data. This may be a full refresh until a cycle has completed."""
    spark = batch.sparkSession
    commits = require_silver(spark, lake.silver)
    if file_index := _digest(spark, lake):
        with file_index.catching_up() as (new_activity, activity):
            refresh_from_activity(activity, lake.gold, Touched.by(new_activity))
    elif is_first:
        run_gold(spark, lake.silver, lake.gold)
    else:
        refresh(commits, lake.gold, Touched.by(batch))


def _digest(spark: SparkSession, lake: Lake) -> SilverFileIndex | None:
    """Return the file index for a path-based silver table, or None for a catalog table.

    Catalog tables use their own statistics for file skipping.
    """
    silver = open_silver(spark, lake.silver)
    return (
        SilverFileIndex(silver, lake.state) if isinstance(silver, FolderTable) else None
    )
