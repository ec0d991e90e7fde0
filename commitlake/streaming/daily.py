"""Streaming aggregations in which each date partition depends only on that date's input."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.functions.events import UNKNOWN
from commitlake.functions.time import (
    DAY,
    HOUR,
    parse_event_time,
    single_bit_mask,
    time_bucket,
    utc_date,
    utc_hour,
)
from commitlake.gold.activity import (
    filter_human_activity,
    repo_days,
    aggregate_activity,
)
from commitlake.gold.health import REPO_HEALTH, TOP_REPOS, compute_health_from_counts
from commitlake.operators.filters import filter_not_null
from commitlake.operators.ranking import top_n_per_group
from commitlake.schemas import DATE, LONG, STRING, TIMESTAMP, record
from commitlake.silver.cleaning import build_commit_rows
from commitlake.sources.changelog import ChangeLog
from commitlake.sources.tables import TableLayout, Partition, Table, open_table
from commitlake.streaming.feeds import arriving_commits
from commitlake.streaming.journaled import (
    CountingJob,
    JournaledJob,
    get_file_column_if_present,
)


class RepoHealth(CountingJob):
    """Maintain the gold health table from silver rows. A late row rewrites its date partition.

    The stored aggregates cover only each date's leaders: repositories that are top-ranked or hold
    a maximum. Others cannot become leaders without new rows, so the leaders and the current batch
    are enough to compute the table.
    """

    feed = staticmethod(arriving_commits)
    layout = TableLayout(
        record(date=DATE, repo_name=STRING, commit_count=LONG, contributor_count=LONG),
        partition_by=("date",),
        small_partitions=True,
    )
    key = ("repo_name",)
    _GRAIN = ("date", "repo_name", "author_name")

    @cached_property
    def figures(self) -> ChangeLog:
        return ChangeLog(self.spark, f"{self.state}/leaders", self.layout, self.merge)

    @cached_property
    def gold(self) -> Table:
        return open_table(self.spark, self.location, REPO_HEALTH)

    def select(self, df: DataFrame) -> DataFrame:
        activity_df = filter_human_activity(df, "created_at")
        return activity_df.select(
            *self._GRAIN, "commits", *get_file_column_if_present(df)
        )

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return aggregate_activity(batch_df, *self._GRAIN, "file")

    def derive(self, entries_df: DataFrame) -> DataFrame:
        return self.merge(repo_days(entries_df.distinct()))

    def merge(self, aggregates_df: DataFrame) -> DataFrame:
        counts_df = _max_per_key(aggregates_df, "date", "repo_name")
        flagged_df = counts_df.withColumn("is_shared", F.col("contributor_count") > 1)
        order_by = [F.desc("commit_count"), "repo_name"]
        top_by_commits_df = top_n_per_group(
            flagged_df, ["date", "is_shared"], order_by, TOP_REPOS
        )
        top_by_contributors_df = top_n_per_group(
            flagged_df, ["date"], [F.desc("contributor_count"), "repo_name"], 1
        )
        return top_by_commits_df.union(top_by_contributors_df).select(
            *counts_df.columns
        )

    def result(self) -> DataFrame:
        return self.gold.read_or_empty()

    def _add(self, aggregates_df: DataFrame, dates: set[Partition]) -> None:
        super()._add(aggregates_df, dates)
        self.gold.replace_partitions(self._health(dates))

    def _replace(self, aggregates_df: DataFrame, dates: set[Partition]) -> None:
        super()._replace(aggregates_df, dates)
        self.gold.recover()
        day_partitions = [tuple(map(int, date.rsplit("-", 2))) for (date,) in dates]
        self.gold.revise(self._health(dates), day_partitions)

    def _health(self, dates: set[Partition]) -> DataFrame:
        return compute_health_from_counts(
            _max_per_key(self.figures.entries(dates), "date", "repo_name")
        )


class BranchCounts(JournaledJob):
    """Count distinct human commits and pushes per branch and date from a stream of raw events.

    The journal stores commit keys, so redelivered events are deduplicated.
    """

    layout = TableLayout(
        record(
            repo_name=STRING,
            branch=STRING,
            date=DATE,
            commit_count=LONG,
            push_count=LONG,
            last_push_at=TIMESTAMP,
        ),
        partition_by=("date",),
    )
    key = ("repo_name", "ref")

    def select(self, df: DataFrame) -> DataFrame:
        commits_df = filter_human_activity(
            build_commit_rows(df), "event_id", "repo_name", "created_at"
        )
        return commits_df.select(
            "repo_name", "ref", "date", "event_id", "commit_sha", "created_at"
        )

    def derive(self, entries_df: DataFrame) -> DataFrame:
        pushes_df = entries_df.groupBy("repo_name", "ref", "date", "event_id").agg(
            F.count_distinct("commit_sha").alias("commits"),
            F.max("created_at").alias("at"),
        )
        return pushes_df.groupBy("repo_name", F.col("ref").alias("branch"), "date").agg(
            F.sum("commits").alias("commit_count"),
            F.count("*").alias("push_count"),
            F.max("at").alias("last_push_at"),
        )

    def merge(self, aggregates_df: DataFrame) -> DataFrame:
        return _max_per_key(aggregates_df, "repo_name", "branch", "date")

    def result(self) -> DataFrame:
        return self.figures.read()


class EventVolume(CountingJob):
    """Count deliveries, distinct events and late deliveries per hour and type from raw events.

    A delivery is late if its `dump_hour` is after its `event_hour`.
    """

    layout = TableLayout(
        record(
            event_hour=TIMESTAMP,
            type=STRING,
            deliveries=LONG,
            events=LONG,
            late_deliveries=LONG,
            date=DATE,
        ),
        partition_by=("date",),
    )
    key = ("event_hour", "type")
    _GROUP = ("date", *key)

    def select(self, df: DataFrame) -> DataFrame:
        events_df = df.withColumn("event_hour", utc_hour(parse_event_time()))
        return filter_not_null(events_df, "event_hour").select(
            utc_date("event_hour").alias("date"),
            "event_hour",
            F.coalesce("type", F.lit(UNKNOWN)).alias("type"),
            "id",
            (F.col("dump_hour") > F.col("event_hour")).alias("is_late"),
            *get_file_column_if_present(df),
        )

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*self._GROUP, "id", "file").agg(
            F.count("*").alias("deliveries"),
            F.count_if("is_late").alias("late_deliveries"),
        )

    def derive(self, entries_df: DataFrame) -> DataFrame:
        grouped = entries_df.distinct().groupBy(*self._GROUP)
        return grouped.agg(
            F.sum("deliveries").alias("deliveries"),
            F.count_distinct("id").alias("events"),
            F.sum("late_deliveries").alias("late_deliveries"),
        )

    def merge(self, aggregates_df: DataFrame) -> DataFrame:
        return _max_per_key(aggregates_df, *self._GROUP)

    def result(self) -> DataFrame:
        return self.figures.read().drop("date")


class TrendingRepos(JournaledJob):
    """Rank the top repositories by distinct accounts over a sliding window with a one-hour slide.

    Each entry holds a bitmask of the 24 windows that start on its date, so overlapping windows
    do not multiply the rows in the journal or in any shuffle.
    """

    layout = TableLayout(
        record(window_start=TIMESTAMP, repo_name=STRING, account_count=LONG, date=DATE),
        partition_by=("date",),
        small_partitions=True,
    )
    key = ("repo_name",)
    window_hours = 6
    top_n = 10

    def select(self, df: DataFrame) -> DataFrame:
        activity_df = df.select(
            F.col("actor.id").alias("actor_id"),
            F.nullif(F.trim("repo.name"), F.lit("")).alias("repo_name"),
            time_bucket(parse_event_time(), HOUR).alias("hour"),
        ).dropna()
        window_starts = F.explode(
            F.sequence(F.col("hour") - self.window_hours + 1, "hour")
        )
        return activity_df.withColumn("first", window_starts).select(
            utc_date(F.timestamp_seconds(F.col("first") * HOUR)).alias("date"),
            "repo_name",
            "actor_id",
            single_bit_mask(F.pmod("first", F.lit(24))).alias("windows"),
        )

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        grouped = batch_df.groupBy("date", "repo_name", "actor_id")
        return grouped.agg(F.bit_or("windows").alias("windows"))

    def derive(self, entries_df: DataFrame) -> DataFrame:
        accounts_per_window = F.array(
            *(F.sum(F.bit_get("windows", F.lit(hour))) for hour in range(24))
        )
        start_seconds = F.unix_date("date").cast("long") * DAY + F.col("hour") * HOUR
        counts_df = (
            self.reduce(entries_df)
            .groupBy("date", "repo_name")
            .agg(accounts_per_window.alias("accounts"))
            .select(
                "date",
                "repo_name",
                F.posexplode("accounts").alias("hour", "account_count"),
            )
            .filter(F.col("account_count") > 0)
            .withColumn("window_start", F.timestamp_seconds(start_seconds))
            .drop("hour")
        )
        return self._ranked(counts_df).drop("rank")

    def merge(self, aggregates_df: DataFrame) -> DataFrame:
        return self._ranked(
            _max_per_key(aggregates_df, "date", "window_start", "repo_name")
        ).drop("rank")

    def result(self) -> DataFrame:
        ranked_df = self._ranked(self.figures.read())
        return ranked_df.select("window_start", "rank", "repo_name", "account_count")

    def _ranked(self, counts_df: DataFrame) -> DataFrame:
        order_by = [F.desc("account_count"), "repo_name"]
        return top_n_per_group(counts_df, ["window_start"], order_by, self.top_n)


def _max_per_key(df: DataFrame, *key_cols: str) -> DataFrame:
    """Group by `key_cols` and return the maximum of every other column."""
    value_cols = df.drop(*key_cols).columns
    return df.groupBy(*key_cols).agg(*(F.max(name).alias(name) for name in value_cols))
