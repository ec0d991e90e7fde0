"""Schemas for raw events, the silver commit table and other inputs."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def record(**fields: DataType) -> StructType:
    """Build a `StructType` with nullable fields in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


def event_schema(**extra_payload: DataType) -> StructType:
    """Build the schema of the event JSON fields the lake reads, plus any extra payload fields."""
    commit = record(
        sha=STRING, author=record(name=STRING, email=STRING), message=STRING, url=STRING
    )
    return record(
        id=STRING,
        type=STRING,
        actor=record(id=LONG, login=STRING),
        repo=record(id=STRING, name=STRING, url=STRING),
        payload=record(
            ref=STRING,
            head=STRING,
            before=STRING,
            commits=ArrayType(commit),
            **extra_payload
        ),
        created_at=STRING,
    )


EVENT_SCHEMA = event_schema()
DELIVERED_EVENT_SCHEMA = StructType([*EVENT_SCHEMA, *record(dump_hour=TIMESTAMP)])
DUMP_LINE_SCHEMA = record(line_id=LONG, dump_hour=TIMESTAMP, line=STRING)
LISTING_SCHEMA = record(dump_hour=TIMESTAMP, published_at=TIMESTAMP)
RUN_SCHEMA = record(run_id=LONG, started_at=TIMESTAMP)
LABEL_SCHEMA = record(actor_id=LONG, is_automated=BOOLEAN, reviewed_on=DATE)

SILVER_COMMIT_SCHEMA = record(
    event_id=LONG,
    created_at=TIMESTAMP,
    actor_id=LONG,
    actor_login=STRING,
    repo_name=STRING,
    ref=STRING,
    head_sha=STRING,
    before_sha=STRING,
    commit_sha=STRING,
    author_email=STRING,
    author_name=STRING,
    commit_message=STRING,
    commit_url=STRING,
    commit_message_length=INT,
    repo_owner=STRING,
    year=INT,
    month=INT,
    day=INT,
)

COMMIT_KEY = ("event_id", "commit_sha")
DAY_PARTITION_COLUMNS = ("year", "month", "day")
MONTH_PARTITION_COLUMNS = ("year", "month")
