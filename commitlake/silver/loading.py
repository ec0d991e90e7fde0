"""Load cleaned rows into the silver table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.operators.joins import null_safe_anti_join
from commitlake.schemas import (
    DAY_PARTITION_COLUMNS,
    COMMIT_KEY,
    LONG,
    SILVER_COMMIT_SCHEMA,
    STRING,
    event_schema,
    record,
)
from commitlake.silver.cleaning import clean_events
from commitlake.sources.dumps import parse_pushes
from commitlake.sources.scratch import materialize
from commitlake.sources.tables import TableLayout, Table, open_table

SILVER_LAYOUT = TableLayout(SILVER_COMMIT_SCHEMA, DAY_PARTITION_COLUMNS)
_INTENT_LAYOUT = TableLayout(
    record(event_id=LONG, commit_sha=STRING, count=LONG), partition_by=()
)

# At 8 bytes per key hash, this caps the broadcast at 32 MB plus hash table overhead.
MAX_BROADCAST_KEYS = 4_000_000


def open_silver(spark: SparkSession, location: str) -> Table:
    """Open the silver table at `location`."""
    return open_table(spark, location, SILVER_LAYOUT)


def insert_missing(
    silver: Table,
    batch: DataFrame,
    read_candidates: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Insert and return the rows of a cleaned batch whose keys are not yet in the table.

    Existing rows are never updated. Reloading a batch, even after an interruption, adds no
    duplicates. `read_candidates` can prune the table scan, but must return every existing row
    whose key is in the batch.
    """
    silver.recover()
    if silver.exists():
        batch = materialize(batch, "batch")
        batch = find_missing_rows(
            batch, read_candidates(batch) if read_candidates else silver.read()
        )
    silver.append(batch)
    return batch


def append_idempotently(silver: Table, batch: DataFrame, intent_location: str) -> None:
    """Append all rows of a cleaned batch. Safe to retry after an interruption.

    The first call records the table's row count for each batch key at `intent_location`.
    Retries append only the rows whose count is unchanged.
    """
    silver.recover()
    batch = materialize(batch, "batch")
    counts = _stored_counts(batch, silver.read_or_empty(), MAX_BROADCAST_KEYS)
    intent_log = open_table(silver.spark, intent_location, _INTENT_LAYOUT)
    if intent_log.exists():
        written_keys = materialize(counts.subtract(intent_log.read()), "arrived-keys")
        batch = null_safe_anti_join(batch, written_keys, COMMIT_KEY)
    else:
        intent_log.append(counts)
    silver.append(batch)


def find_missing_rows(
    batch: DataFrame, existing: DataFrame, max_broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return the batch rows whose keys are not in any partition of `existing`.

    An existing duplicate may have a different timestamp, so date partition pruning is unsafe.
    Event IDs increase over time, so filtering on the batch's ID range skips most row groups.
    For batches of up to `max_broadcast_keys` rows, a broadcast semi join also filters the existing
    keys to avoid shuffling the history. The result is unaffected by later changes to the table.
    """
    batch = materialize(batch, "batch")
    existing_keys = materialize(
        _stored_counts(batch, existing, max_broadcast_keys), "known-keys"
    )
    return null_safe_anti_join(batch, existing_keys, COMMIT_KEY)


def _stored_counts(
    batch: DataFrame, existing: DataFrame, max_broadcast_keys: int
) -> DataFrame:
    """Count the existing rows for each batch key. The result may also include other keys."""
    batch_size, min_id, max_id = batch.agg(
        F.count("*"), F.min("event_id"), F.max("event_id")
    ).first()
    event_id = F.col("event_id")
    candidates = existing.filter(event_id.between(min_id, max_id) | event_id.isNull())
    if batch_size <= max_broadcast_keys:
        key_hash = F.xxhash64(*COMMIT_KEY)
        batch_hashes = F.broadcast(batch.select(key_hash.alias("key_hash")))
        candidates = candidates.join(
            batch_hashes, key_hash == F.col("key_hash"), "left_semi"
        )
    return candidates.groupBy(*COMMIT_KEY).count()


def append_with_push_details(silver: Table, lines: DataFrame) -> None:
    """Load raw lines with two additional columns, `push_id` and `push_size`.

    The schema evolves in place: existing files are not rewritten and return null for both columns.
    """
    events = parse_pushes(lines, event_schema(push_id=LONG, size=LONG))
    commits = clean_events(
        events, {"push_id": "payload.push_id", "push_size": "payload.size"}
    )
    silver.add_columns(record(push_id=LONG, push_size=LONG))
    silver.append(commits)
