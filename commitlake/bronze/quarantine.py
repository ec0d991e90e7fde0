"""Quarantine raw lines that the silver job would silently drop or corrupt."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.functions.events import PUSH, parse_event_id
from commitlake.functions.json_lines import is_blank, parse_object
from commitlake.functions.time import HOUR, parse_event_time, time_bucket
from commitlake.schemas import EVENT_SCHEMA, LONG, STRING, TIMESTAMP, record
from commitlake.sources.tables import TableLayout, Table

ACCEPTED = "accepted"
QUARANTINED = "quarantined"

VALIDATED_LINES = TableLayout(
    record(
        line_id=LONG,
        dump_hour=TIMESTAMP,
        reason=STRING,
        line=STRING,
        verdict=STRING,
        epoch_hour=LONG,
    ),
    partition_by=("verdict", "epoch_hour"),
)


def add_quarantine_reason(lines: DataFrame) -> DataFrame:
    """Add a `reason` column with the first failed validation check, or null for a valid line.

    `blank`, `bad_json` and `no_type` apply to all lines. The other reasons apply only to push
    events, whose commits silver would drop or store without an ID or a timestamp.
    """
    commits = F.col("event.payload.commits")
    reason = (
        F.when(is_blank("line"), "blank")
        .when(F.col("event").isNull(), "bad_json")
        .when(F.col("event.type").isNull(), "no_type")
        .when(F.col("event.type") != PUSH, None)
        .when(parse_event_id("event.id").isNull(), "bad_id")
        .when(parse_event_time("event.created_at").isNull(), "bad_time")
        .when(commits.isNull(), "no_commits")
        .when(F.exists(commits, lambda commit: commit["sha"].isNull()), "bad_commit")
    )
    parsed = lines.select("*", parse_object("line", EVENT_SCHEMA).alias("event"))
    return parsed.withColumn("reason", reason).drop("event")


def validate_and_store_lines(lines: DataFrame, validated_table: Table) -> None:
    """Validate the lines of complete dumps and store each, unchanged, as accepted or quarantined.

    The two verdicts are separate top-level partitions, written in one pass. Reprocessing the same
    dump does not create duplicates.
    """
    partition_columns = {
        "verdict": F.when(F.col("reason").isNull(), ACCEPTED).otherwise(QUARANTINED),
        "epoch_hour": time_bucket("dump_hour", HOUR),
    }
    validated_table.replace_partitions(
        add_quarantine_reason(lines).withColumns(partition_columns)
    )


def quarantined(validated_table: Table) -> DataFrame:
    """Return the invalid lines with their quarantine reason."""
    invalid_lines = validated_table.read().filter(F.col("verdict") == QUARANTINED)
    return invalid_lines.select("line_id", "dump_hour", "reason", "line")


def accepted(validated_table: Table) -> DataFrame:
    """Return the lines that passed validation."""
    valid_lines = validated_table.read().filter(F.col("verdict") == ACCEPTED)
    return valid_lines.select("line_id", "dump_hour", "line")
