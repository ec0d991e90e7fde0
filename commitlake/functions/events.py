"""Constants and column expressions for event types, event IDs and Git refs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PUSH = "PushEvent"
CREATE = "CreateEvent"
DELETE = "DeleteEvent"

# Placeholder in silver for a missing name, email, ref or hash.
UNKNOWN = "unknown"

BRANCH_PREFIX = "refs/heads/"
TAG_PREFIX = "refs/tags/"
TRUNK_NAMES = ("main", "master")


def is_push() -> Column:
    """Return whether an event is a push."""
    return F.col("type") == PUSH


def parse_event_id(column: str = "id") -> Column:
    """Cast an event ID to long, returning null if it is not a valid 64-bit integer."""
    return F.col(column).try_cast("long")


def strip_branch_prefix(column: str) -> Column:
    """Remove the branch prefix from a full ref. Tags and other refs are left unchanged."""
    return F.coalesce(extract_after_prefix(column, BRANCH_PREFIX), F.col(column))


def extract_after_prefix(column: str, prefix: str) -> Column:
    """Return the substring after `prefix`, or null if the value does not start with it."""
    return F.when(
        F.col(column).startswith(prefix), F.substr(column, F.lit(len(prefix) + 1))
    )


def extract_event_branch() -> Column:
    """Return the branch of a push, create or delete event; null for tag pushes and other events."""
    return F.when(is_push(), extract_after_prefix("payload.ref", BRANCH_PREFIX)).when(
        F.col("type").isin(CREATE, DELETE), F.col("payload.ref")
    )


def on_branch() -> Column:
    """Return whether a silver row was pushed to a known branch rather than a tag."""
    return (F.col("ref") != UNKNOWN) & ~F.col("ref").startswith(TAG_PREFIX)


def is_on_trunk() -> Column:
    """Return whether a silver row was pushed to `main` or `master`."""
    return F.col("ref").isin(*TRUNK_NAMES)
