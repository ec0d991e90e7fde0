"""Data quality checks and load reconciliation for the silver table."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.functions.events import is_push, parse_event_id
from commitlake.functions.time import date_parts, utc_date
from commitlake.schemas import DAY_PARTITION_COLUMNS, COMMIT_KEY
from commitlake.silver.cleaning import REQUIRED_COLUMNS, explode_commits, filter_pushes


def validate(commits: DataFrame) -> DataFrame:
    """Count the violations of each rule per stored partition, and flag partitions that pass.

    A row may violate several rules. It is `misplaced` if its partition does not match its UTC date,
    e.g. after a load in local time. `surplus_rows` counts rows beyond the first for each key, e.g.
    after a repeated append. `repair` fixes both.
    """
    date_matches = (
        F.col(name).eqNullSafe(part) for name, part in date_parts(utc_date()).items()
    )
    violations = {
        "null_keys": F.col("event_id").isNull() | F.col("created_at").isNull(),
        "bad_repo": ~F.coalesce("repo_name", F.lit("")).rlike(r"^[^/]+/[^/]+\z"),
        "bad_sha": ~F.col("commit_sha").rlike(r"^[0-9a-f]{40}\z"),
        "bad_email": ~F.col("author_email").contains("@"),
        "misplaced": ~reduce(and_, date_matches),
    }
    report = commits.groupBy(*DAY_PARTITION_COLUMNS).agg(
        F.count("*").alias("row_count"),
        *(F.count_if(condition).alias(rule) for rule, condition in violations.items()),
        (F.count("*") - _count_distinct_keys()).alias("surplus_rows"),
    )
    return report.withColumn("passed", F.greatest(*violations, "surplus_rows") == 0)


def reconcile_load(events: DataFrame) -> DataFrame:
    """Count the `dropped`, `loaded` and `repeated` commits per dump hour.

    A key counts as loaded in the earliest hour it appears in.
    """
    commits = F.when(is_push(), F.col("payload.commits"))
    commit_count = F.zeroifnull(F.array_size(commits))
    has_keys = F.col("id").isNotNull() & F.col("created_at").isNotNull()
    valid_count = F.zeroifnull(
        F.when(has_keys, F.array_size(F.array_compact(commits["sha"])))
    )
    source_counts = events.groupBy("dump_hour").agg(
        F.count("*").alias("events"),
        F.count_if(is_push()).alias("pushes"),
        F.count_if(is_push() & (commit_count == 0)).alias("empty_pushes"),
        F.sum(commit_count).alias("elements"),
        F.sum(commit_count - valid_count).alias("dropped"),
    )
    first_seen = (
        explode_commits(filter_pushes(events), {"dump_hour": "dump_hour"})
        .dropna(subset=REQUIRED_COLUMNS)
        .groupBy(parse_event_id("event_id"), "commit_sha")
        .agg(F.min("dump_hour").alias("dump_hour"))
    )
    loaded_counts = first_seen.groupBy("dump_hour").agg(F.count("*").alias("loaded"))
    return (
        source_counts.join(loaded_counts, "dump_hour", "left")
        .fillna({"loaded": 0})
        .withColumn("repeated", F.col("elements") - F.col("dropped") - F.col("loaded"))
    )


def partition_row_counts(commits: DataFrame) -> DataFrame:
    """Count the rows in each stored partition."""
    return commits.groupBy(*DAY_PARTITION_COLUMNS).agg(F.count("*").alias("row_count"))


def partition_growth(counts_before: DataFrame, commits: DataFrame) -> DataFrame:
    """Return per-partition metrics after an append, with the earlier `partition_row_counts`."""
    after = commits.groupBy(*DAY_PARTITION_COLUMNS).agg(
        F.count("*").alias("rows_after"),
        _count_distinct_keys().alias("distinct_keys"),
        F.sum("commit_message_length").alias("message_chars"),
    )
    before = counts_before.withColumnRenamed("row_count", "rows_before")
    combined = before.unionByName(after, allowMissingColumns=True)
    metrics = (name for name in combined.columns if name not in DAY_PARTITION_COLUMNS)
    return combined.groupBy(*DAY_PARTITION_COLUMNS).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in metrics)
    )


def push_detail_coverage(commits: DataFrame) -> DataFrame:
    """Report `push_id` and `push_size` coverage per partition after schema evolution."""
    return commits.groupBy(*DAY_PARTITION_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.count("push_id").alias("extended_rows"),
        F.count_distinct("push_id").alias("push_count"),
        F.max("push_size").alias("max_push_size"),
    )


def _count_distinct_keys() -> Column:
    """Count distinct commit keys. The struct ensures keys with a null event ID are counted."""
    return F.count_distinct(F.struct(*COMMIT_KEY))
