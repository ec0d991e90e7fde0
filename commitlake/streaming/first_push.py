"""Match branch creation events to subsequent pushes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitlake.functions.events import CREATE, PUSH, extract_event_branch, is_push
from commitlake.functions.time import HOUR, parse_event_time, time_bucket, utc_date
from commitlake.schemas import DATE, LONG, STRING, TIMESTAMP, record
from commitlake.sources.scratch import materialize
from commitlake.sources.tables import TableLayout
from commitlake.streaming.journaled import JournaledJob


class BranchFirstPush(JournaledJob):
    """Track pushes in the hour after each branch creation. Events may arrive out of order."""

    layout = TableLayout(
        record(
            repo_id=STRING,
            branch=STRING,
            opened_at=TIMESTAMP,
            push_count=LONG,
            first_push_at=TIMESTAMP,
            date=DATE,
        ),
        partition_by=("date",),
    )
    key = ("repo_id", "branch")
    days_apart = 1

    def select(self, df: DataFrame) -> DataFrame:
        events_df = df.filter(F.col("type").isin(CREATE, PUSH)).select(
            "id",
            "type",
            F.col("repo.id").alias("repo_id"),
            extract_event_branch().alias("branch"),
            parse_event_time().alias("at"),
        )
        return events_df.dropna().withColumn("date", utc_date("at"))

    def derive(self, entries_df: DataFrame) -> DataFrame:
        return count_pushes_after_creation(entries_df).withColumn(
            "date", utc_date("opened_at")
        )

    def merge(self, aggregates_df: DataFrame) -> DataFrame:
        return aggregates_df.groupBy("date", *self.key, "opened_at").agg(
            F.max("push_count").alias("push_count"),
            F.min("first_push_at").alias("first_push_at"),
        )

    def result(self) -> DataFrame:
        return self.figures.read().drop("date")


def count_pushes_after_creation(
    events_df: DataFrame, window_seconds: int = HOUR
) -> DataFrame:
    """Count distinct pushes up to `window_seconds` after each branch creation and find the first.

    A range join would produce every creation-push pair on a high-traffic branch, so this uses a
    sweep line: each push increments a running count over the creation times it would match. The
    count is computed per time bucket of creations, with at most one row per second.
    """
    key_cols = ["repo_id", "branch", "slot"]
    second = F.col("second")
    bucket = time_bucket("at", window_seconds)
    timestamped_df = events_df.withColumn("second", F.unix_seconds("at"))
    creations_df = (
        timestamped_df.filter(~is_push())
        .withColumn("slot", bucket)
        .select(*key_cols, "second")
    )
    creation_buckets_df = materialize(
        creations_df.select(*key_cols).distinct(), "slots"
    )

    # A push redelivered with different timestamps must count once, so keep its intervals disjoint.
    previous_second = F.lag(second).over(
        Window.partitionBy(*key_cols, "id").orderBy(second)
    )
    pushes_df = (
        timestamped_df.filter(is_push())
        .withColumn("slot", F.explode(F.array(bucket - 1, bucket)))
        .join(creation_buckets_df, key_cols, "left_semi")
        .select(*key_cols, "id", "second")
        .distinct()
        .withColumn(
            "seen_from", F.greatest(second - window_seconds, previous_second + 1)
        )
    )
    deltas = F.array(
        _make_count_delta(F.col("seen_from"), 1),
        _make_count_delta(second, 0),
        _make_count_delta(second + 1, -1),
    )
    timeline_df = (
        pushes_df.select(*key_cols, F.inline(deltas))
        .unionByName(creations_df, allowMissingColumns=True)
        .groupBy(*key_cols, "second")
        .agg(
            F.bool_or(F.col("change").isNull()).alias("is_creation"),
            F.min(F.when(F.col("change") == 0, second)).alias("push"),
            F.sum("change").alias("change"),
        )
    )
    bucket_window = Window.partitionBy(*key_cols)
    running_counts_df = timeline_df.withColumns(
        {
            "push_count": F.zeroifnull(
                F.sum("change").over(bucket_window.orderBy(second))
            ),
            "next_push": F.min("push").over(bucket_window.orderBy(second.desc())),
        }
    )
    return running_counts_df.filter("is_creation").select(
        "repo_id",
        "branch",
        F.timestamp_seconds(second).alias("opened_at"),
        "push_count",
        F.when(F.col("push_count") > 0, F.timestamp_seconds("next_push")).alias(
            "first_push_at"
        ),
    )


def _make_count_delta(second: Column, delta: int) -> Column:
    """Build a delta struct for the running count. A delta of 0 marks the push event itself."""
    return F.struct(second.alias("second"), F.lit(delta).alias("change"))
