"""Branch lifecycles and repository name history."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.functions.events import (
    CREATE,
    DELETE,
    PUSH,
    extract_event_branch,
    is_push,
)
from commitlake.functions.time import parse_event_time
from commitlake.operators.sequence import (
    PrecedingLast,
    Ordering,
    PrecedingSum,
    with_preceding_aggregates,
)
from commitlake.sources.scratch import materialize


def compute_branch_lifecycle(events: DataFrame, stale_before: dt.datetime) -> DataFrame:
    """Summarize each branch's creation, pushes, deletion and state (`open`, `stale` or `deleted`).

    A branch is deleted if no event follows its last deletion, so a recreated branch does not count
    as deleted. Any other branch is stale if its latest event is before `stale_before`.
    """
    branch_events = events.select(
        "id",
        "type",
        F.trim("repo.name").alias("repo_name"),
        extract_event_branch().alias("branch"),
        parse_event_time().alias("at"),
    ).dropna()

    def event_time_for(event_type: str) -> Column:
        return F.when(F.col("type") == event_type, F.col("at"))

    state = (
        F.when(F.max(event_time_for(DELETE)) == F.max("at"), "deleted")
        .when(F.max("at") < stale_before, "stale")
        .otherwise("open")
    )
    return branch_events.groupBy("repo_name", "branch").agg(
        F.min(event_time_for(CREATE)).alias("opened_at"),
        F.max(event_time_for(PUSH)).alias("last_push_at"),
        F.max(event_time_for(DELETE)).alias("deleted_at"),
        F.count_distinct(F.when(is_push(), F.col("id"))).alias("push_count"),
        state.alias("state"),
    )


def build_repo_name_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 name history for each repository ID, without gaps or overlaps.

    A validity interval starts at the first event with a new name, and the current interval has a
    null `valid_to`. Reverting to an earlier name creates a new `version`.
    """
    observed_names = (
        events.select(
            F.col("repo.id").alias("repo_id"),
            F.nullif(F.trim("repo.name"), F.lit("")).alias("repo_name"),
            parse_event_time().alias("valid_from"),
        )
        .dropna()
        .groupBy("repo_id", "valid_from")
        .agg(F.min("repo_name").alias("repo_name"))
    )
    by_time = Ordering(["repo_id"], ["valid_from"])
    changes = (
        with_preceding_aggregates(
            observed_names, by_time, old_name=PrecedingLast(F.col("repo_name"))
        )
        .filter(~F.col("repo_name").eqNullSafe(F.col("old_name")))
        .drop("old_name")
    )
    versions = materialize(
        with_preceding_aggregates(changes, by_time, earlier=PrecedingSum(F.lit(1))),
        "names",
    )
    end_times = versions.select(
        "repo_id",
        F.col("earlier").alias("version"),
        F.col("valid_from").alias("valid_to"),
    )
    return (
        versions.withColumn("version", F.col("earlier") + 1)
        .join(end_times, ["repo_id", "version"], "left")
        .select(
            "repo_id",
            F.col("version").cast("int"),
            "repo_name",
            "valid_from",
            "valid_to",
        )
    )
