"""Streaming jobs that journal their input by date and recompute only the keys in each batch."""

from abc import abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.operators.joins import null_safe_semi_join
from commitlake.schemas import DATE, LONG, record
from commitlake.sources.changelog import ChangeLog
from commitlake.sources.files import list_files, get_file_key_root
from commitlake.sources.scratch import materialize
from commitlake.sources.tables import TableLayout, Partition
from commitlake.streaming.job import StreamJob

_FILES_LAYOUT = TableLayout(record(file=LONG, date=DATE), partition_by=())


class JournaledJob(StreamJob):
    """A job whose aggregates per date and key are monotonic and depend only on that key's input.

    Updated aggregates are appended, and the maximum is the current value. Each batch therefore
    writes only its own keys, and replaying a batch is idempotent.
    """

    layout: TableLayout
    """The layout of the aggregates table, which is partitioned by `date`."""

    key: tuple[str, ...]
    """The journal columns that, together with `date`, identify the aggregates an entry affects."""

    days_apart = 0
    """The maximum number of days between two entries that affect the same aggregate."""

    @cached_property
    def figures(self) -> ChangeLog:
        return ChangeLog(self.spark, self.location, self.layout, self.merge)

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a micro-batch to journal entries, each with a `date`."""
        return batch_df.distinct()

    @abstractmethod
    def derive(self, entries_df: DataFrame) -> DataFrame:
        """Compute aggregates from all entries for a set of keys. Entries may be duplicated."""

    @abstractmethod
    def merge(self, aggregates_df: DataFrame) -> DataFrame:
        """Merge aggregates computed at different times into their current values."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        entries_df = materialize(self.reduce(batch_df), "entries")
        day_offsets = F.explode(
            F.lit(list(range(-self.days_apart, self.days_apart + 1)))
        )
        keys_df = entries_df.withColumn("shift", day_offsets).withColumn(
            "date", F.date_add("date", "shift")
        )
        journal = self.journal(entries_df.schema)
        dates = journal.table.partitions_of(keys_df)
        with self._journaling(batch_df, entries_df, journal):
            journal.add(entries_df, dates)
        affected_df = null_safe_semi_join(
            journal.entries(dates), keys_df, ["date", *self.key]
        )
        self._add(self.derive(affected_df), dates)

    @contextmanager
    def _journaling(
        self, batch_df: DataFrame, entries_df: DataFrame, journal: ChangeLog
    ) -> Iterator:
        """Hook for subclasses to run logic before and after entries are added to the journal."""
        yield

    def _add(self, aggregates_df: DataFrame, dates: set[Partition]) -> None:
        self.figures.add(aggregates_df, dates)


class CountingJob(JournaledJob):
    """A job that counts duplicate rows and so must distinguish them from reprocessed rows.

    Journal entries are counts per source `file`. When files are rewritten, such as by compaction,
    repair or re-ingestion, their rows are read again. Entries for deleted files are then retracted
    and their dates recomputed. If the stream has no `file` column, the batch ID is used instead.
    """

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if "file" not in batch_df.columns:
            batch_df = batch_df.withColumn("file", F.lit(batch_id).cast(LONG))
        super().apply(batch_df, batch_id)

    @contextmanager
    def _journaling(
        self, batch_df: DataFrame, entries_df: DataFrame, journal: ChangeLog
    ) -> Iterator:
        """Register files first and deregister them last, so a failure cannot orphan entries."""
        if not (source_root := get_file_key_root(batch_df)):
            yield
            return
        file_log = ChangeLog(self.spark, f"{self.state}/files", _FILES_LAYOUT)
        file_log.add(entries_df.select("file", "date").distinct())
        yield
        deleted_files_df = file_log.entries().join(
            list_files(self.spark, source_root), "file", "left_anti"
        )
        deleted_files_df = materialize(deleted_files_df, "gone-files")
        if dates := journal.table.partitions_of(deleted_files_df):
            journal.replace(
                journal.read(dates).join(deleted_files_df, "file", "left_anti"), dates
            )
            self._replace(self.derive(journal.entries(dates)), dates)
            file_log.replace(
                file_log.read().join(deleted_files_df, "file", "left_anti")
            )

    def _replace(self, aggregates_df: DataFrame, dates: set[Partition]) -> None:
        self.figures.replace(aggregates_df, dates)


def get_file_column_if_present(df: DataFrame) -> list[str]:
    """Return `["file"]` if `df` has that column, else `[]`. A `CountingJob` must select it."""
    return [name for name in df.columns if name == "file"]
