"""Streaming job that maintains monthly consistency metrics for each contributor."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from commitlake.functions.time import date_parts, day_bit
from commitlake.gold.activity import filter_human_activity
from commitlake.gold.consistency import (
    AUTHOR_TO_CONTRIBUTOR_COLUMNS,
    CONTRIBUTOR_CONSISTENCY,
    consistency_level,
)
from commitlake.schemas import MONTH_PARTITION_COLUMNS, INT, record
from commitlake.sources.changelog import ChangeLog
from commitlake.sources.scratch import materialize
from commitlake.sources.tables import TableLayout
from commitlake.streaming.feeds import arriving_commits
from commitlake.streaming.job import StreamJob

_KEY_COLUMNS = [
    "repo_name",
    "contributor",
    "contributor_email",
    *MONTH_PARTITION_COLUMNS,
]
_LAYOUT = TableLayout(
    StructType([*CONTRIBUTOR_CONSISTENCY.schema, *record(days=INT)]),
    MONTH_PARTITION_COLUMNS,
)


class ContributorConsistency(StreamJob):
    """Active days and consistency level per contributor, repository and month, from silver rows.

    Each entry holds a bitmask of active days, and a batch appends entries only for its own
    contributors. Bitwise OR is idempotent, so replayed rows, files and batches need no tracking.
    """

    feed = staticmethod(arriving_commits)

    @cached_property
    def log(self) -> ChangeLog:
        return ChangeLog(self.spark, self.location, _LAYOUT, _merge_entries)

    def select(self, df: DataFrame) -> DataFrame:
        activity_df = filter_human_activity(df, "repo_name", "created_at").withColumns(
            date_parts()
        )
        contributors_df = activity_df.withColumnsRenamed(AUTHOR_TO_CONTRIBUTOR_COLUMNS)
        return contributors_df.select(*_KEY_COLUMNS, day_bit().alias("days"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(_merge_entries(batch_df), "days")
        self.log.add(updates_df, self.log.table.partitions_of(updates_df))

    def result(self) -> DataFrame:
        return self.log.read().drop("days")


def _merge_entries(entries: DataFrame) -> DataFrame:
    day_mask = F.bit_or("days")
    active_days = F.bit_count(day_mask).cast("long")
    return entries.groupBy(*_KEY_COLUMNS).agg(
        active_days.alias("active_days"),
        consistency_level(active_days).alias("consistency_level"),
        day_mask.alias("days"),
    )
