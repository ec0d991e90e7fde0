"""Publish gold tables in full or refresh them incrementally from silver changes."""

import datetime as dt
import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.functions.time import day_number, date_range, is_on_dates, utc_date
from commitlake.gold import branches, consistency, health
from commitlake.gold.activity import filter_human_activity, materialize_human_activity
from commitlake.schemas import DAY_PARTITION_COLUMNS, MONTH_PARTITION_COLUMNS
from commitlake.session import run_concurrently
from commitlake.sources.scratch import materialize, scratch_scope
from commitlake.sources.tables import (
    TableLayout,
    Partition,
    Table,
    child_location,
    open_table,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GoldTable:
    """Defines how a gold table is built from human activity, stored, summarized and sorted."""

    name: str
    layout: TableLayout
    build: Callable[[DataFrame], DataFrame]
    label: str
    measure: str
    ascending: Mapping[str, bool]
    table_format: str | None = None

    def with_options(self, **options: int) -> "GoldTable":
        """Return a copy with different build options, such as `top_n`."""
        return replace(self, build=partial(self.build, **options))

    def open(self, spark: SparkSession, gold_root: str) -> Table:
        """Open the stored table under a folder or namespace."""
        location = child_location(gold_root, self.name)
        return open_table(spark, location, self.layout, self.table_format)

    def in_reading_order(self, df: DataFrame) -> DataFrame:
        """Sort rows for display or export. Stored tables are unordered."""
        return df.orderBy(list(self.ascending), ascending=list(self.ascending.values()))


HEALTH = GoldTable(
    "repo_health",
    health.REPO_HEALTH,
    health.repo_health,
    label="health_flag",
    measure="commit_count",
    ascending={"date": True, "rank": True},
)
BRANCHES = GoldTable(
    "branch_activity",
    branches.BRANCH_ACTIVITY,
    branches.branch_activity,
    label="activity_flag",
    measure="commit_count",
    ascending={"date": True, "repo_name": True, "commit_count": False, "branch": True},
)
CONSISTENCY = GoldTable(
    "contributor_consistency",
    consistency.CONTRIBUTOR_CONSISTENCY,
    consistency.contributor_consistency,
    label="consistency_level",
    measure="active_days",
    ascending=dict.fromkeys(
        ("month", "year", "repo_name", "contributor", "contributor_email"), True
    ),
)
GOLD_TABLES = (HEALTH, BRANCHES, CONSISTENCY)


@dataclass(frozen=True)
class Touched:
    """The days (as `day_number`s) and stored (year, month) partitions affected by silver rows."""

    days: frozenset[int]
    months: frozenset[Partition]

    @classmethod
    def by(cls, df: DataFrame) -> "Touched":
        """Collect the days and months of silver or activity rows. The date range bounds the size."""
        date = F.col("date") if "date" in df.columns else utc_date()
        periods = (
            df.select(F.unix_date(date), *MONTH_PARTITION_COLUMNS).distinct().collect()
        )
        return cls(
            frozenset(row[0] for row in periods if row[0] is not None),
            frozenset(row[1:] for row in periods if row.month is not None),
        )

    @classmethod
    def on(cls, days: Collection[dt.date]) -> "Touched":
        """Create an instance covering the given days and their months."""
        months = frozenset((day.year, day.month) for day in days)
        return cls(frozenset(map(day_number, days)), months)

    def activity_rows(self, table: GoldTable) -> Column:
        """Return a predicate for the activity needed to recompute a table's affected partitions.

        The monthly table ranks across years, so it needs the same month from every year.
        """
        if table.layout.partition_by == MONTH_PARTITION_COLUMNS:
            return F.col("month").isin(sorted({month for _, month in self.months}))
        return F.unix_date("date").isin(sorted(self.days))

    def silver_rows(self, table: GoldTable) -> Column:
        """Like `activity_rows`, but for silver. Days match on timestamp, regardless of partition."""
        if table.layout.partition_by == MONTH_PARTITION_COLUMNS:
            return self.activity_rows(table)
        return is_on_dates("created_at", self.days)


def publish(
    commits: DataFrame, gold_root: str, tables: Sequence[GoldTable] = GOLD_TABLES
) -> None:
    """Build and write gold tables from a single scan of silver.

    Missing tables are created; otherwise the partitions in each result are overwritten. The
    operation is idempotent, and rerunning it completes an interrupted run.
    """
    spark = commits.sparkSession
    with scratch_scope(spark):
        activity = (
            materialize_human_activity(commits)
            if len(tables) > 1
            else filter_human_activity(commits)
        )
        run_concurrently(
            spark,
            (partial(_write_table, table, activity, gold_root) for table in tables),
        )


def refresh(
    commits: DataFrame,
    gold_root: str,
    affected: Touched,
    tables: Sequence[GoldTable] = GOLD_TABLES,
) -> None:
    """Incrementally refresh gold tables to match `publish`, reading only the affected periods.

    A table that does not exist yet is built in full.
    """
    spark = commits.sparkSession

    def refresh_table(table: GoldTable) -> None:
        source_df = commits
        if table.open(spark, gold_root).exists():
            source_df = commits.filter(affected.silver_rows(table))
        _write_table(table, filter_human_activity(source_df), gold_root)

    with scratch_scope(spark):
        run_concurrently(spark, (partial(refresh_table, table) for table in tables))


def refresh_from_activity(
    activity: DataFrame, gold_root: str, affected: Touched
) -> None:
    """Like `refresh` for all tables, but read a summary of all human activity instead of silver."""
    spark = activity.sparkSession
    predicates = [
        (
            affected.activity_rows(table)
            if table.open(spark, gold_root).exists()
            else F.lit(True)
        )
        for table in GOLD_TABLES
    ]
    with scratch_scope(spark):
        source_df = materialize(activity.filter(reduce(or_, predicates)), "activity")
        table_inputs = zip(GOLD_TABLES, map(source_df.where, predicates))
        run_concurrently(
            spark,
            (partial(_write_table, table, df, gold_root) for table, df in table_inputs),
        )


def refresh_affected_months(
    commits: DataFrame, gold_root: str, affected: Touched
) -> set[Partition]:
    """Overwrite only the affected months of the consistency table and return those replaced.

    Unlike `refresh`, this leaves the same month in other years unchanged.
    """
    target = CONSISTENCY.open(commits.sparkSession, gold_root)
    with scratch_scope(commits.sparkSession):
        df = CONSISTENCY.build(
            filter_human_activity(commits.filter(affected.silver_rows(CONSISTENCY)))
        )
        return _replace(
            target,
            df.filter(is_in_partitions(MONTH_PARTITION_COLUMNS, affected.months)),
        )


def backfill_deduplicated(
    commits: DataFrame,
    gold_root: str,
    table: GoldTable,
    start_date: dt.date,
    end_date: dt.date,
) -> set[Partition]:
    """Backfill a date range of a daily table after dropping exact duplicate silver rows.

    Returns the overwritten partitions. A date whose new result is empty keeps its existing rows.
    """
    if table.layout.partition_by != DAY_PARTITION_COLUMNS:
        raise ValueError(f"{table.name} is not a daily table")
    commits_in_range = commits.filter(
        is_on_dates("created_at", date_range(start_date, end_date))
    )
    with scratch_scope(commits.sparkSession):
        df = table.build(filter_human_activity(commits_in_range.distinct()))
        return _replace(table.open(commits.sparkSession, gold_root), df)


def is_in_partitions(
    columns: Sequence[str], partitions: Collection[Partition]
) -> Column:
    """Return a predicate matching rows in the given integer-valued partitions."""
    partition_keys = sorted("/".join(map(str, partition)) for partition in partitions)
    return F.concat_ws("/", *columns).isin(partition_keys)


def summarize_gold_tables(spark: SparkSession, gold_root: str) -> DataFrame:
    """Return row counts, repository counts and totals per stored gold table, partition and label."""

    def read_summary_columns(table: GoldTable) -> DataFrame:
        stored_df = table.open(spark, gold_root).read_or_empty()
        return stored_df.select(
            F.lit(table.name).alias("gold_table"),
            *table.layout.partition_by,
            F.col(table.label).alias("label"),
            "repo_name",
            F.col(table.measure).alias("measure"),
        )

    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    return (
        reduce(union, map(read_summary_columns, GOLD_TABLES))
        .groupBy("gold_table", *DAY_PARTITION_COLUMNS, "label")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("repo_name").alias("repo_count"),
            F.sum("measure").alias("total"),
        )
    )


def _write_table(table: GoldTable, activity: DataFrame, gold_root: str) -> None:
    table.open(activity.sparkSession, gold_root).replace_partitions(
        table.build(activity)
    )
    log.info("published %s under %s", table.name, gold_root)


def _replace(target: Table, df: DataFrame) -> set[Partition]:
    df = materialize(df, "replacement")
    target.replace_partitions(df)
    return target.partitions_of(df)
