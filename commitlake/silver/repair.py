"""Repair duplicates from repeated appends and rows partitioned by local date instead of UTC."""

from pyspark.sql import DataFrame

from commitlake.functions.time import date_parts, utc_date
from commitlake.silver.cleaning import deduplicate
from commitlake.sources.tables import Table


def repair_commits(commits: DataFrame) -> DataFrame:
    """Deduplicate by event and commit across partitions and recompute partition columns in UTC."""
    return deduplicate(commits).withColumns(date_parts(utc_date()))


def repair(silver: Table, in_place: bool = False) -> None:
    """Overwrite the table with repaired rows, retaining the old data until the write completes.

    A folder table keeps its old data alongside as a backup, unless `in_place` is set.
    """
    silver.recover()
    existing = silver.read()
    if in_place:
        silver.revise(repair_commits(existing), silver.partitions_of(existing))
    else:
        silver.create_or_replace(repair_commits(existing))
