"""A per-file index that lets the hourly job avoid rereading silver files.

Files are immutable, so index entries stay valid. Each operation starts from the current file
listing, reads files that are not yet indexed and ignores entries for deleted files. Other jobs can
therefore append to, compact or repair silver without updating the index.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from commitlake.gold.activity import (
    GOLD_GRAIN,
    filter_human_activity,
    aggregate_activity,
)
from commitlake.schemas import DATE, LONG, SILVER_COMMIT_SCHEMA, record
from commitlake.sources.changelog import ChangeLog
from commitlake.sources.files import file_key, list_files
from commitlake.sources.scratch import materialize
from commitlake.sources.tables import (
    FolderTable,
    TableLayout,
    child_location,
    create_empty_df,
)

# Store one min/max range per file and id block, so outlier ids do not make a file match every batch.
_BLOCK_BITS = 16

_ROW_SCHEMA = StructType([*SILVER_COMMIT_SCHEMA, *record(file=LONG)])
_RANGES_LAYOUT = TableLayout(
    record(file=LONG, block=LONG, low=LONG, high=LONG), partition_by=()
)
_ACTIVITY_LAYOUT = TableLayout(
    StructType(
        [
            *record(file=LONG, date=DATE, commits=LONG),
            *(field for field in SILVER_COMMIT_SCHEMA if field.name in GOLD_GRAIN),
        ]
    ),
    partition_by=("month", "date"),
)


class SilverFileIndex:
    """An index of the id ranges and aggregated human activity in each file of a silver table."""

    def __init__(self, silver: FolderTable, state: str):
        self._silver = silver
        self._ranges = ChangeLog(
            silver.spark, child_location(state, "id_ranges"), _RANGES_LAYOUT
        )
        self._activity = ChangeLog(
            silver.spark, child_location(state, "activity"), _ACTIVITY_LAYOUT
        )

    def candidates(self, batch: DataFrame) -> DataFrame:
        """Read the files that may contain any of the batch's keys, across all partitions."""
        files = self._files()
        ranges = self._ranges.entries()
        lookup_keys = _with_lookup_key(batch).select(
            F.col("block").alias("wanted"), "mark"
        )
        in_range = [
            F.col("block") == F.col("wanted"),
            F.col("mark").between(ranges.low, ranges.high),
        ]
        matching_files = files.join(
            ranges.join(lookup_keys, in_range, "left_semi"), "file", "left_semi"
        )
        return self._read(matching_files.union(files.join(ranges, "file", "left_anti")))

    @contextmanager
    def catching_up(self) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield the activity in unindexed files and the activity in all current files.

        Files are marked as indexed only if the `with` block succeeds.
        """
        files = self._files()
        new_commits = self._read(
            files.join(self._ranges.entries(), "file", "left_anti")
        )
        new_activity = materialize(
            aggregate_activity(filter_human_activity(new_commits), "file", *GOLD_GRAIN),
            "activity",
        )
        self._activity.add(
            new_activity, self._activity.table.partitions_of(new_activity)
        )
        yield new_activity, self._activity.entries().join(
            files, "file", "left_semi"
        ).distinct()

        bounds = F.min("mark").alias("low"), F.max("mark").alias("high")
        self._ranges.add(
            _with_lookup_key(new_commits).groupBy("file", "block").agg(*bounds)
        )

    def _files(self) -> DataFrame:
        return list_files(self._silver.spark, self._silver.location)

    def _read(self, files: DataFrame) -> DataFrame:
        """Read the given files, tagging each row with its source `file` key."""
        paths = [row.path for row in files.select("path").collect()]
        if not paths:
            return create_empty_df(self._silver.spark, _ROW_SCHEMA)
        return self._silver.read_paths(paths, file_key(self._silver.location))


def _with_lookup_key(commits: DataFrame) -> DataFrame:
    """Add the lookup key `mark` (`event_id`, or a hash of `commit_sha` if null) and its `block`."""
    lookup_key = F.coalesce("event_id", F.xxhash64("commit_sha"))
    return commits.withColumns(
        {"mark": lookup_key, "block": F.shiftright(lookup_key, _BLOCK_BITS)}
    )
