"""Sessionize push events per account using an inactivity gap."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.functions.events import is_push
from commitlake.functions.time import MINUTE, parse_event_time, utc_date
from commitlake.operators.spans import merge_spans, build_spans
from commitlake.schemas import DATE, LONG, TIMESTAMP, record
from commitlake.sources.scratch import materialize
from commitlake.sources.tables import TableLayout, Table, open_table
from commitlake.streaming.job import StreamJob

_LAYOUT = TableLayout(
    record(
        actor_id=LONG,
        session_start=TIMESTAMP,
        session_end=TIMESTAMP,
        push_count=LONG,
        repo_count=LONG,
        date=DATE,
    ),
    partition_by=("date",),
)


class PushSessions(StreamJob):
    """Maintain per-account sessions from a stream of raw events, partitioned by start date.

    A micro-batch may create, extend or merge sessions. Only the affected sessions are recomputed,
    from the journal entries for the dates they span, and only their partitions are rewritten.
    """

    gap_seconds = 30 * MINUTE

    @cached_property
    def table(self) -> Table:
        return open_table(self.spark, self.location, _LAYOUT)

    def select(self, df: DataFrame) -> DataFrame:
        pushes = df.filter(is_push()).select(
            F.col("actor.id").alias("actor_id"),
            "id",
            F.trim("repo.name").alias("repo_name"),
            parse_event_time().alias("at"),
        )
        return pushes.dropna(subset=["actor_id", "id", "at"]).withColumn(
            "date", utc_date("at")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        pushes = materialize(batch_df, "pushes")
        self.table.recover()
        span_dates = F.explode(F.sequence(utc_date("start"), utc_date("end")))
        changed_ranges = materialize(
            self._extents_with(pushes).withColumn("date", span_dates), "extents"
        )
        is_start_date = F.bool_or(F.array_contains("start_dates", F.col("date")))
        date_rows = (
            changed_ranges.groupBy(F.col("date").cast("string"))
            .agg(is_start_date)
            .collect()
        )
        affected_dates = {(date,): has_start for date, has_start in date_rows}

        journal = self.journal(pushes.schema)
        journal.add(pushes, affected_dates)
        updated_sessions = (
            _join_time_ranges(
                journal.entries(affected_dates), "at", changed_ranges, "inner"
            )
            .groupBy("actor_id", "start", "end")
            .agg(
                F.count_distinct("id"), F.count_distinct("repo_name"), utc_date("start")
            )
            .toDF(*_LAYOUT.schema.names)
        )
        partitions = [date for date, has_start in affected_dates.items() if has_start]
        existing_sessions = self.table.read_partitions(partitions)
        unchanged_sessions = _join_time_ranges(
            existing_sessions, "session_start", changed_ranges, "left_anti"
        )
        self.table.revise(unchanged_sessions.unionByName(updated_sessions), partitions)

    def result(self) -> DataFrame:
        return self.table.read_or_empty().drop("date")

    def _extents_with(self, pushes: DataFrame) -> DataFrame:
        """Return the updated `start` and `end` of every session containing one of the pushes.

        `start_dates` lists the start dates of the existing and new spans merged into the session.
        """
        gap = self.gap_seconds
        nearby_sessions = self._sessions_near(pushes)
        existing_spans = nearby_sessions.select(
            "actor_id", "session_start", "session_end", F.lit(False)
        )
        new_spans = build_spans(pushes, ["actor_id"], "at", gap).withColumn(
            "is_new", F.lit(True)
        )
        merged_spans = merge_spans(
            new_spans.union(existing_spans),
            ["actor_id"],
            gap,
            F.bool_or("is_new").alias("is_new"),
            F.collect_set(utc_date("start")).alias("start_dates"),
        )
        return merged_spans.filter("is_new").drop("is_new")

    def _sessions_near(self, pushes: DataFrame) -> DataFrame:
        """Return stored sessions that overlap their account's push time range, padded by the gap.

        Bounds are per account, so a very late push pulls in old sessions for that account only.
        """
        epoch_seconds = F.unix_seconds("at")
        gap = self.gap_seconds
        bounds = pushes.groupBy(F.col("actor_id").alias("pusher")).agg(
            F.timestamp_seconds(F.min(epoch_seconds) - gap).alias("earliest"),
            F.timestamp_seconds(F.max(epoch_seconds) + gap).alias("latest"),
        )
        bounds = materialize(bounds, "reach")
        min_epoch_seconds = bounds.agg(F.unix_seconds(F.min("earliest"))).first()[0]
        is_recent = F.col("session_end") >= F.timestamp_seconds(
            F.lit(min_epoch_seconds)
        )
        join_condition = [
            F.col("actor_id") == F.col("pusher"),
            F.col("session_end") >= F.col("earliest"),
            F.col("session_start") <= F.col("latest"),
        ]
        return (
            self.table.read_or_empty()
            .filter(is_recent)
            .join(bounds, join_condition, "left_semi")
        )


def _join_time_ranges(
    df: DataFrame, timestamp_col: str, ranges: DataFrame, how: str
) -> DataFrame:
    """Join rows to the time range containing them. An account has only a few ranges per date."""
    renamed_ranges = ranges.withColumnsRenamed(
        {"actor_id": "extent_actor", "date": "extent_date"}
    )
    join_condition = [
        F.col("actor_id") == F.col("extent_actor"),
        F.col("date") == F.col("extent_date"),
        F.col(timestamp_col).between(F.col("start"), F.col("end")),
    ]
    return df.join(renamed_ranges, join_condition, how)
