"""Archive of parsed events, partitioned by event hour rather than delivery hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from commitlake.functions.events import is_push
from commitlake.functions.time import (
    HOUR,
    date_parts,
    parse_event_time,
    time_bucket,
    utc_date,
)
from commitlake.schemas import EVENT_SCHEMA, INT, STRING, record
from commitlake.sources.tables import JsonFolderTable, TableLayout

_PARTITION_SCHEMA = record(year=INT, month=INT, day=INT, hour=INT)
_LAYOUT = TableLayout(
    StructType([*EVENT_SCHEMA, *record(delivery=STRING), *_PARTITION_SCHEMA]),
    tuple(_PARTITION_SCHEMA.names),
)


def write_by_event_hour(
    events: DataFrame, root: str, load_id: str | None = None
) -> None:
    """Write events as gzipped JSON Lines, partitioned by `year=/month=/day=/hour=`.

    Events without a valid timestamp go to the partition where all four values are null. Each event
    is tagged with a `delivery` ID, and only rows not yet stored for that delivery are appended.
    Reruns are therefore idempotent, but a redelivered event is stored again. The ID defaults to
    the event's `dump_hour`, which suits batches of complete dumps. Pass `load_id` for other batches.
    """
    delivery_id = (
        F.unix_seconds("dump_hour").cast(STRING) if load_id is None else F.lit(load_id)
    )
    event_time = F.col("happened_at")
    hour = F.pmod(time_bucket(event_time, HOUR), F.lit(24)).cast("int")
    new_rows = (
        events.withColumn("happened_at", parse_event_time())
        .withColumns(
            {**date_parts(utc_date(event_time)), "hour": hour, "delivery": delivery_id}
        )
        .select(*_LAYOUT.schema.names)
    )
    table = JsonFolderTable(events.sparkSession, root, _LAYOUT)
    if table.exists():
        new_rows = new_rows.exceptAll(
            table.read_partitions(table.partitions_of(new_rows))
        )
    table.append(new_rows)


def read_by_event_hour(spark: SparkSession, root: str) -> DataFrame:
    """Read archived events with their partition columns and an `event_hour` derived from them."""
    events = JsonFolderTable(spark, root, _LAYOUT).read()
    event_hour = F.make_timestamp(
        *_PARTITION_SCHEMA.names, F.lit(0), F.lit(0), F.lit("UTC")
    )
    return events.withColumn("event_hour", event_hour)


def compute_hourly_counts(events: DataFrame) -> DataFrame:
    """Count events, pushes and payload commits per `event_hour`."""
    return events.groupBy("event_hour").agg(
        F.count("*").alias("event_count"),
        F.count_if(is_push()).alias("push_count"),
        F.sum(F.zeroifnull(F.array_size("payload.commits"))).alias("commit_count"),
    )
