"""Silver and gold pipeline stages, their input checks and the stage retry policy."""

import datetime as dt
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from commitlake.gold.publishing import GOLD_TABLES, GoldTable, publish
from commitlake.silver.cleaning import clean_events
from commitlake.silver.loading import insert_missing, open_silver
from commitlake.sources.dumps import BronzeStore, parse_pushes
from commitlake.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

Result = TypeVar("Result")


class InputNotReadyError(RuntimeError):
    """Raised when a stage starts before its input layer exists."""


@dataclass(frozen=True)
class RetryPolicy:
    """The number of retries for a failed stage and the delay between attempts."""

    retries: int = 1
    pause_seconds: float = 0

    def run(self, name: str, stage: Callable[[], Result]) -> Result:
        """Run an idempotent stage with retries, raising the last error if all attempts fail."""
        for _ in range(self.retries):
            try:
                return stage()
            except Exception:
                log.warning(
                    "stage %s failed and will be tried again", name, exc_info=True
                )
                time.sleep(self.pause_seconds)
        return stage()


RETRY_ONCE = RetryPolicy()


def require_bronze(spark: SparkSession, bronze_root: str) -> BronzeStore:
    """Return the bronze store, or raise `InputNotReadyError` if it has no files."""
    store = BronzeStore(spark, bronze_root)
    if not store.has_files():
        raise InputNotReadyError(f"no bronze files under {bronze_root}")
    return store


def require_silver(spark: SparkSession, silver_location: str) -> DataFrame:
    """Read the silver table, or raise `InputNotReadyError` if it does not exist."""
    silver = open_silver(spark, silver_location)
    if not silver.exists():
        raise InputNotReadyError(f"no silver table at {silver_location}")
    return silver.read()


def run_silver(
    spark: SparkSession,
    bronze_root: str,
    silver_location: str,
    day: dt.date | None = None,
    only_missing: bool = False,
) -> None:
    """Clean all bronze files, or one day's, and load them into silver, creating it if needed.

    By default every row is appended, so a rerun creates duplicates. With `only_missing`, keys
    already in the table are skipped.
    """
    store = require_bronze(spark, bronze_root)
    silver = open_silver(spark, silver_location)
    commits = clean_events(parse_pushes(store.read_day(day) if day else store.read()))
    if only_missing:
        with scratch_scope(spark):
            insert_missing(silver, commits)
    else:
        silver.append(commits)


def run_gold(
    spark: SparkSession,
    silver_location: str,
    gold_root: str,
    tables: Sequence[GoldTable] = GOLD_TABLES,
) -> None:
    """Publish the gold tables from the whole silver table."""
    publish(require_silver(spark, silver_location), gold_root, tables)
