"""Inactivity alerts for repositories with no human commits over an extended period."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from commitlake.functions.time import DAY, MICROS_PER_SECOND
from commitlake.gold.activity import filter_human_activity
from commitlake.operators.ranking import top_n_per_group
from commitlake.operators.spans import merge_spans, build_spans
from commitlake.schemas import BOOLEAN, LONG, STRING, TIMESTAMP, record
from commitlake.sources.changelog import ChangeLog
from commitlake.sources.scratch import materialize
from commitlake.sources.tables import TableLayout
from commitlake.streaming.feeds import arriving_commits
from commitlake.streaming.job import StreamJob

_ACTIVITY_INTERVAL_SCHEMA = record(
    active_from=TIMESTAMP,
    silent_since=TIMESTAMP,
    resumed_at=TIMESTAMP,
    is_alert=BOOLEAN,
)
_LAYOUT = TableLayout(
    record(
        repo_name=STRING,
        stretches=ArrayType(_ACTIVITY_INTERVAL_SCHEMA),
        last_seen=TIMESTAMP,
        is_overdue=BOOLEAN,
        batch_id=LONG,
    ),
    partition_by=(),
)


class RepoSilence(StreamJob):
    """Track open and closed inactivity alerts from a stream of silver rows, using event time only.

    Each repository's entry lists its activity intervals (at most one per week), each with the
    inactivity gap that follows it. A micro-batch appends entries only for repositories whose state
    changes. The candidates are those in the batch and those that become overdue because of it.
    """

    feed = staticmethod(arriving_commits)
    silence_seconds = 7 * DAY

    @cached_property
    def log(self) -> ChangeLog:
        return ChangeLog(self.spark, self.location, _LAYOUT, _get_latest_entries)

    def select(self, df: DataFrame) -> DataFrame:
        return filter_human_activity(df, "repo_name", "created_at").select(
            "repo_name", "created_at"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_spans = build_spans(
            batch_df, ["repo_name"], "created_at", self.silence_seconds
        )
        new_spans = materialize(new_spans, "stretches")
        entries = self.log.entries()
        event_times = new_spans.select("end").union(entries.select("last_seen"))
        max_event_micros = event_times.agg(F.unix_micros(F.max("end"))).first()[0]
        if max_event_micros is None:
            return
        cutoff = F.timestamp_micros(
            F.lit(max_event_micros - self.silence_seconds * MICROS_PER_SECOND)
        )
        overdue_candidates = entries.filter(
            ~F.col("is_overdue") & (F.col("last_seen") < cutoff)
        )
        affected_repos = (
            new_spans.select("repo_name")
            .union(overdue_candidates.select("repo_name"))
            .distinct()
        )
        current_entries = _get_latest_entries(
            entries.join(materialize(affected_repos, "repos"), "repo_name", "left_semi")
        )

        existing_spans = current_entries.select(
            "repo_name", F.inline("stretches")
        ).drop("resumed_at", "is_alert")
        recomputed_entries = self._entries(new_spans.union(existing_spans), cutoff)
        changed_entries = recomputed_entries.join(
            current_entries, ["repo_name", "stretches"], "left_anti"
        )
        self.log.add(changed_entries.withColumn("batch_id", F.lit(batch_id)))

    def result(self) -> DataFrame:
        alerts = (
            self.log.read()
            .select("repo_name", F.inline("stretches"))
            .filter("is_alert")
        )
        return alerts.select("repo_name", "silent_since", "resumed_at")

    def _entries(self, spans: DataFrame, cutoff: Column) -> DataFrame:
        resumed_at = F.lead("start").over(
            Window.partitionBy("repo_name").orderBy("start")
        )
        return (
            merge_spans(spans, ["repo_name"], self.silence_seconds)
            .withColumns({"resumed_at": resumed_at, "is_alert": F.col("end") < cutoff})
            .withColumnsRenamed({"start": "active_from", "end": "silent_since"})
            .groupBy("repo_name")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct(*_ACTIVITY_INTERVAL_SCHEMA.names))
                ).alias("stretches"),
                F.max("silent_since").alias("last_seen"),
                F.bool_and("is_alert").alias("is_overdue"),
            )
        )


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    return top_n_per_group(entries, ["repo_name"], [F.desc("batch_id")], 1).drop("rank")
