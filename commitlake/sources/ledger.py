"""Track completed work so that a restarted job can resume where it left off."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.schemas import STRING, record
from commitlake.sources.changelog import ChangeLog
from commitlake.sources.tables import TableLayout


class Ledger:
    """An append-only set of IDs, one per completed unit of work, such as a dump or a load."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._log = ChangeLog(
            spark, location, TableLayout(record(entry=STRING), partition_by=())
        )

    def __contains__(self, entry: str) -> bool:
        return not (
            self.is_empty()
            or self._log.entries().filter(F.col("entry") == entry).isEmpty()
        )

    def is_empty(self) -> bool:
        """Return whether the ledger has no entries."""
        return not self._log.table.exists()

    def unrecorded(self, work_items: DataFrame) -> DataFrame:
        """Return the rows whose `entry` is not in the ledger."""
        return work_items.join(self._log.entries(), "entry", "left_anti")

    def record(self, entries: Collection[str]) -> None:
        """Append entries to the ledger."""
        if entries:
            entry_col = F.explode(F.lit(sorted(entries))).alias("entry")
            self._log.add(self._spark.range(1, numPartitions=1).select(entry_col))
