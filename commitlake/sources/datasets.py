"""Input tables for the predefined queries, each a Parquet file or folder under `data_dir`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from commitlake import schemas


@dataclass(frozen=True)
class InputTable:
    """A table at `<data_dir>/<name>.parquet`. Call it with a session and `data_dir` to read it."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`."""
        return f"{data_dir}/{self.name}.parquet"

    def only(self, *columns: str, **pruned_structs: StructType) -> "InputTable":
        """Project the table to `columns` plus struct columns with the given pruned schemas."""
        fields = [
            *(self.schema[name] for name in columns),
            *schemas.record(**pruned_structs),
        ]
        return InputTable(self.name, StructType(fields))

    def __call__(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


commits = InputTable("silver_commits", schemas.SILVER_COMMIT_SCHEMA)
"""Historical silver data, with one row per push and commit."""

events = InputTable("bronze_events", schemas.DELIVERED_EVENT_SCHEMA)
"""Parsed events of all types that have yet to be loaded."""

lines = InputTable("dump_lines", schemas.DUMP_LINE_SCHEMA)
"""Raw text lines from the source's hourly dumps."""

listing = InputTable("source_hours", schemas.LISTING_SCHEMA)
"""Publication time of each source dump."""

runs = InputTable("ingest_runs", schemas.RUN_SCHEMA)
"""Start times of the hourly ingestion job runs."""

account_labels = InputTable("account_labels", schemas.LABEL_SCHEMA)
"""Accounts manually labelled as automated or not."""
