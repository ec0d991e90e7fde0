"""Test data builders. All names, addresses, hashes and messages are synthetic."""

import datetime as dt
import itertools
import json

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from commitlake.schemas import (
    DUMP_LINE_SCHEMA,
    LONG,
    SILVER_COMMIT_SCHEMA,
    STRING,
    record,
)

EDGE_SCHEMA = record(actor_id=LONG, repo_name=STRING)

_id_counter = itertools.count(1)


def at(text: str) -> dt.datetime:
    """Parse a string such as `2025-01-31 09:30` as a UTC timestamp."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC)


def make_arrow_table(rows, schema: StructType) -> pa.Table:
    """Build an Arrow table from dicts or tuples."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows, schema: StructType = SILVER_COMMIT_SCHEMA
) -> DataFrame:
    """Build a DataFrame from dicts or tuples, using the silver commit schema by default."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def commit(
    timestamp: str | dt.datetime | None = "2025-01-10 12:00", **overrides
) -> dict:
    """Build a valid silver row with a unique key, then apply the overrides."""
    event_id = next(_id_counter)
    created_at = at(timestamp) if isinstance(timestamp, str) else timestamp
    return {
        "event_id": event_id,
        "created_at": created_at,
        "actor_id": 1,
        "actor_login": "ann",
        "repo_name": "acme/app",
        "ref": "main",
        "head_sha": f"{event_id:040x}",
        "before_sha": "0" * 40,
        "commit_sha": f"{event_id:040x}",
        "author_email": "ann@mail.example",
        "author_name": "Ann",
        "commit_message": "fix",
        "commit_url": "No URL",
        "commit_message_length": 3,
        "repo_owner": "acme",
        **{
            part: created_at and getattr(created_at, part)
            for part in ("year", "month", "day")
        },
        **overrides,
    }


def make_payload_commit(
    sha: str | None = "a1", name="Ann", email="ann@mail.example", **overrides
) -> dict:
    """Build an element of a push payload's `commits` array."""
    author = {"name": name, "email": email}
    return {
        "sha": sha,
        "author": author,
        "message": "fix",
        "url": "https://x.example",
        **overrides,
    }


def push(
    ref: str | None = "refs/heads/main", repo_name: str | None = "acme/app", **overrides
) -> dict:
    """Build a valid push event with a unique ID. Pass `commits` to override its commit list."""
    commits = overrides.pop("commits", [make_payload_commit()])
    return {
        "id": str(next(_id_counter)),
        "type": "PushEvent",
        "actor": {"id": 1, "login": "ann"},
        "repo": {"id": "7", "name": repo_name, "url": None},
        "payload": {"ref": ref, "head": "h1", "before": "h0", "commits": commits},
        "created_at": "2025-01-31T09:30:00Z",
        **overrides,
    }


def dump_lines(
    spark: SparkSession, lines_by_hour: dict[str, list[str | dict]]
) -> DataFrame:
    """Build a DataFrame of dump lines from raw strings or event dicts, keyed by dump hour."""
    rows = (
        (
            next(_id_counter),
            at(hour),
            line if isinstance(line, str) else json.dumps(line),
        )
        for hour, lines in lines_by_hour.items()
        for line in lines
    )
    return make_df(spark, rows, DUMP_LINE_SCHEMA)
