"""Streaming ingestion into the silver table."""

from pyspark.sql import DataFrame

from commitlake.schemas import SILVER_COMMIT_SCHEMA
from commitlake.silver.cleaning import build_commit_rows, deduplicate
from commitlake.silver.loading import insert_missing, open_silver
from commitlake.sources.dumps import parse_pushes
from commitlake.streaming.feeds import arriving_lines
from commitlake.streaming.job import StreamJob


class SilverLoad(StreamJob):
    """Parse incoming dump lines into silver rows, deduplicated by key.

    The silver table itself serves as the deduplication state, so duplicates are dropped no matter
    how late they arrive. The record from the earliest dump is kept, including within a micro-batch.
    """

    feed = staticmethod(arriving_lines)

    def select(self, df: DataFrame) -> DataFrame:
        commits = build_commit_rows(parse_pushes(df), {"dump_hour": "dump_hour"})
        return commits.select("dump_hour", *SILVER_COMMIT_SCHEMA.names)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        insert_missing(
            open_silver(self.spark, self.location),
            deduplicate(batch_df).drop("dump_hour"),
        )

    def result(self) -> DataFrame:
        return open_silver(self.spark, self.location).read_or_empty()
