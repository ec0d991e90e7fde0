"""Merge-on-read tables that append changes, so write cost depends only on the new rows."""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from commitlake.schemas import INT, record
from commitlake.sources.tables import FolderTable, TableLayout, Partition, open_table

# Compact a partition after FOLD_AFTER_WRITES writes only if its size has doubled, to limit write
# amplification. Always compact after MAX_WRITES writes, to bound the file count.
FOLD_AFTER_WRITES = 16
MAX_WRITES = 256

# Spark can only overwrite partitions, so an unpartitioned log gets a constant partition column.
_WHOLE = "whole"


class ChangeLog:
    """A table whose current state is `merge` applied to all appended entries.

    `merge` must operate within each partition, and its result must be unaffected by duplicate or
    previously merged entries. Examples are distinct rows or the maximum per key. This makes
    appends idempotent, so entries can safely be replayed after a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        layout: TableLayout,
        merge: Callable[[DataFrame], DataFrame] = lambda entries: entries.distinct(),
        table_format: str | None = None,
    ):
        if not layout.partition_by:
            schema = StructType([*layout.schema, *record(**{_WHOLE: INT})])
            layout = replace(layout, schema=schema, partition_by=(_WHOLE,))
        self.location = location
        self.table = open_table(spark, location, layout, table_format)
        self.merge = merge

    def entries(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Run recovery and read unmerged entries from `partitions` (default: all). Writer only."""
        self.table.recover()
        return self._stored(partitions)

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Return the merged state of `partitions` (default: all)."""
        return self.merge(self._stored(partitions))

    def add(
        self, entries: DataFrame, partitions: Collection[Partition] | None = None
    ) -> None:
        """Append entries, compacting if needed. Pass their `partitions` to avoid a full listing."""
        self.table.append(self._placed(entries))
        if partitions_to_compact := self._crowded(partitions):
            self.replace(self.read(partitions_to_compact), partitions_to_compact)

    def replace(
        self, entries: DataFrame, partitions: Collection[Partition] = ((0,),)
    ) -> None:
        """Overwrite `partitions` with `entries`. The default covers an unpartitioned log."""
        self.table.revise(self._placed(entries), partitions)

    def _stored(self, partitions: Collection[Partition] | None) -> DataFrame:
        if partitions is None:
            return self.table.read_or_empty().drop(_WHOLE)
        return self.table.read_partitions(partitions).drop(_WHOLE)

    def _placed(self, entries: DataFrame) -> DataFrame:
        is_unpartitioned = self.table.layout.partition_by == (_WHOLE,)
        return entries.withColumn(_WHOLE, F.lit(0)) if is_unpartitioned else entries

    def _crowded(self, partitions: Collection[Partition] | None) -> list[Partition]:
        """Return partitions due for compaction. Catalog tables handle their own maintenance."""
        if not isinstance(self.table, FolderTable):
            return []
        write_sizes = defaultdict(Counter)
        for partition, file_name, size in self.table.files(partitions):
            write_sizes[partition][re.sub(r"^part-\d+|\..*", "", file_name)] += size
        return [
            partition
            for partition, sizes in write_sizes.items()
            if len(sizes) >= MAX_WRITES
            or (
                len(sizes) >= FOLD_AFTER_WRITES
                and sizes.total() >= 2 * max(sizes.values())
            )
        ]
