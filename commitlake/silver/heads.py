"""Maintain a table of each branch's current head by upserting batches of silver rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.functions.events import UNKNOWN
from commitlake.schemas import LONG, STRING, TIMESTAMP, record
from commitlake.sources.changelog import ChangeLog
from commitlake.sources.scratch import materialize
from commitlake.sources.tables import TableLayout

BRANCH_KEY = ["repo_name", "ref"]
HEAD = ["created_at", "event_id", "head_sha"]

_LAYOUT = TableLayout(
    record(
        repo_name=STRING,
        ref=STRING,
        created_at=TIMESTAMP,
        event_id=LONG,
        head_sha=STRING,
    ),
    partition_by=(),
)


def open_heads(
    spark: SparkSession, location: str, table_format: str | None = None
) -> ChangeLog:
    """Open the branch heads table at `location`."""
    return ChangeLog(spark, location, _LAYOUT, branch_heads, table_format)


def branch_heads(commits: DataFrame) -> DataFrame:
    """Return the latest push with a known head SHA for each branch or tag."""
    valid = commits.dropna(subset=[*BRANCH_KEY, *HEAD]).filter(
        F.col("head_sha") != UNKNOWN
    )
    latest = valid.groupBy(*BRANCH_KEY).agg(F.max(F.struct(*HEAD)).alias("head"))
    return latest.select(*BRANCH_KEY, "head.*")


def upsert_heads(heads: ChangeLog, commits: DataFrame) -> DataFrame:
    """Upsert a batch into the table and return the heads that were `inserted` or `updated`.

    A head is only replaced by a newer one, so late and duplicate events have no effect. Only
    changed heads are written, and a small batch does not shuffle the heads of other branches.
    """
    incoming = materialize(branch_heads(commits), "offered-heads")
    current = branch_heads(heads.entries().join(incoming, BRANCH_KEY, "left_semi"))
    is_new = F.col("current").isNull()
    changes = materialize(
        incoming.join(
            current.select(*BRANCH_KEY, F.struct(*HEAD).alias("current")),
            BRANCH_KEY,
            "left",
        )
        .filter(is_new | (F.struct(*HEAD) > F.col("current")))
        .select(
            *BRANCH_KEY,
            *HEAD,
            F.when(is_new, "inserted").otherwise("updated").alias("change")
        ),
        "head-changes",
    )
    heads.add(changes.drop("change"))
    return changes
