"""Transform raw events into silver rows. All steps are lazy, and only deduplication shuffles."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.functions.events import (
    UNKNOWN,
    is_push,
    parse_event_id,
    strip_branch_prefix,
)
from commitlake.functions.time import date_parts, parse_event_time, utc_date
from commitlake.operators.dedup import deduplicate_by_key
from commitlake.schemas import COMMIT_KEY, SILVER_COMMIT_SCHEMA

# Maps silver columns to their source event fields; `commit` is an element of `payload.commits`.
SOURCE_FIELDS = {
    "event_id": "id",
    "created_at": "created_at",
    "actor_id": "actor.id",
    "actor_login": "actor.login",
    "repo_name": "repo.name",
    "ref": "payload.ref",
    "head_sha": "payload.head",
    "before_sha": "payload.before",
    "commit_sha": "commit.sha",
    "author_email": "commit.author.email",
    "author_name": "commit.author.name",
    "commit_message": "commit.message",
    "commit_url": "commit.url",
}

# A commit is dropped if any of these columns is null in the source.
REQUIRED_COLUMNS = ("event_id", "created_at", "commit_sha")

# Default values for columns that are null in the source.
FILL_DEFAULTS = {
    "ref": UNKNOWN,
    "head_sha": UNKNOWN,
    "before_sha": UNKNOWN,
    "author_email": UNKNOWN,
    "author_name": UNKNOWN,
    "commit_message": "No message",
    "commit_url": "No URL",
}

TRIMMED_COLUMNS = (
    "actor_login",
    "repo_name",
    "author_email",
    "author_name",
    "commit_message",
)


def clean_events(
    events: DataFrame, extra_fields: Mapping[str, str] | None = None
) -> DataFrame:
    """Transform events into deduplicated silver rows, one per push and commit.

    `extra_fields` maps additional column names to their source event fields.
    """
    return deduplicate(build_commit_rows(events, extra_fields))


def build_commit_rows(
    events: DataFrame, extra_fields: Mapping[str, str] | None = None
) -> DataFrame:
    """Apply the same transformations as `clean_events`, without deduplication."""
    rows = explode_commits(filter_pushes(events), extra_fields)
    rows = (
        rows.transform(fill_missing)
        .transform(normalize)
        .transform(with_derived_columns)
    )
    return rows.select(*SILVER_COMMIT_SCHEMA.names, *(extra_fields or ()))


def filter_pushes(events: DataFrame) -> DataFrame:
    """Return only the push events."""
    return events.filter(is_push())


def explode_commits(
    pushes: DataFrame, extra_fields: Mapping[str, str] | None = None
) -> DataFrame:
    """Explode each push into one flat row per commit, keeping the raw source values."""
    fields = {**SOURCE_FIELDS, **(extra_fields or {})}
    exploded = pushes.select("*", F.explode("payload.commits").alias("commit"))
    return exploded.select(
        *(F.col(field).alias(name) for name, field in fields.items())
    )


def fill_missing(rows: DataFrame) -> DataFrame:
    """Drop rows with a null in any required column and fill other nulls from `FILL_DEFAULTS`."""
    return rows.dropna(subset=REQUIRED_COLUMNS).fillna(FILL_DEFAULTS)


def normalize(rows: DataFrame) -> DataFrame:
    """Parse IDs and timestamps and normalize strings. Unparseable values become null."""
    trimmed = rows.withColumns({name: F.trim(name) for name in TRIMMED_COLUMNS})
    return trimmed.withColumns(
        {
            "event_id": parse_event_id("event_id"),
            "created_at": parse_event_time("created_at"),
            "ref": strip_branch_prefix("ref"),
            "author_email": F.lower("author_email"),
        }
    )


def with_derived_columns(rows: DataFrame) -> DataFrame:
    """Add the message length, repository owner and UTC date partition columns."""
    return rows.withColumns(
        {
            "commit_message_length": F.char_length("commit_message"),
            "repo_owner": F.substring_index("repo_name", "/", 1),
            **date_parts(utc_date()),
        }
    )


def deduplicate(rows: DataFrame) -> DataFrame:
    """Deduplicate by event and commit, keeping the row that sorts first in column order."""
    return deduplicate_by_key(rows, COMMIT_KEY)
