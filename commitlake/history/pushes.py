"""Per-branch push sequences, chain break detection and push ancestry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.functions.events import UNKNOWN
from commitlake.operators.dedup import deduplicate_by_key
from commitlake.operators.filters import filter_not_null
from commitlake.operators.forest import resolve_root_paths
from commitlake.operators.sequence import (
    PrecedingLast,
    Ordering,
    PrecedingSum,
    as_of_join,
    with_preceding_aggregates,
)
from commitlake.sources.scratch import materialize

BRANCH_KEYS = ["repo_name", "ref"]


def build_push_sequence(commits: DataFrame) -> DataFrame:
    """Return one row per push, with its `position` and the `previous` push on the same branch."""
    push_records = filter_not_null(
        commits, "event_id", "created_at", "repo_name"
    ).select("event_id", "created_at", *BRANCH_KEYS, "before_sha", "head_sha")
    pushes = deduplicate_by_key(push_records, ["event_id"])
    ordered = with_preceding_aggregates(
        pushes,
        Ordering(BRANCH_KEYS, ["created_at", "event_id"]),
        position=PrecedingSum(F.lit(1)),
        previous=PrecedingLast(F.struct("event_id", "head_sha")),
    )
    return materialize(ordered, "pushes")


def find_chain_breaks(pushes: DataFrame) -> DataFrame:
    """Find the pushes from `build_push_sequence` that do not start at their branch's previous head.

    A break is a `rewind` if the branch has been at that commit before, and a `gap` otherwise.
    """
    before_sha = F.col("before_sha")
    previous_head = F.col("previous.head_sha")
    both_known = (before_sha != UNKNOWN) & (previous_head != UNKNOWN)
    is_break = both_known & (before_sha != previous_head)
    first_seen = materialize(
        pushes.withColumn("sha", F.explode(F.array(before_sha, "head_sha")))
        .groupBy(*BRANCH_KEYS, "sha")
        .agg(
            F.min("position").alias("first_seen"),
            F.bool_or(is_break & (F.col("sha") == before_sha)).alias("starts_a_break"),
        )
        .filter("starts_a_break")
        .select(*BRANCH_KEYS, F.col("sha").alias("before_sha"), "first_seen"),
        "first-seen",
    )
    breaks = pushes.filter(is_break).join(first_seen, [*BRANCH_KEYS, "before_sha"])
    return breaks.select(
        "event_id",
        *BRANCH_KEYS,
        "created_at",
        "before_sha",
        F.col("previous.event_id").alias("previous_event_id"),
        previous_head.alias("previous_head"),
        F.when(F.col("first_seen") < F.col("position"), "rewind")
        .otherwise("gap")
        .alias("kind"),
    )


def compute_push_ancestry(pushes: DataFrame) -> DataFrame:
    """Compute the parent, root and depth of each push from `build_push_sequence`.

    A push's parent is the latest earlier push on its branch whose `head_sha` matches its
    `before_sha`. This is almost always the preceding push, so a branch splits into a few contiguous
    runs in which depth is a difference of positions. Only the edges between runs need traversal.
    """
    pushes_with_runs = materialize(_assign_runs(pushes), "runs")
    run_parents = materialize(_find_run_parents(pushes_with_runs), "run-links")
    run_edges = run_parents.select(
        F.col("run").alias("node"),
        F.col("parent.run").alias("target"),
        (F.col("parent.offset") + 1).alias("distance"),
    )
    run_roots = run_parents.join(
        resolve_root_paths(run_edges).withColumnRenamed("node", "run"), "run"
    )
    parent = F.when(F.col("offset") > 0, F.col("previous_id")).otherwise(
        F.col("parent.event_id")
    )
    return pushes_with_runs.join(
        materialize(run_roots, "run-roots"), "run", "left"
    ).select(
        "event_id",
        *BRANCH_KEYS,
        parent.alias("parent_event_id"),
        F.coalesce("target", "run").alias("root_event_id"),
        (F.zeroifnull("distance") + F.col("offset")).alias("depth"),
    )


def _assign_runs(pushes: DataFrame) -> DataFrame:
    """Assign each push a `run` (the event ID of the run's first push) and an `offset` within it."""
    before_sha = F.col("before_sha")
    is_run_start = (before_sha == UNKNOWN) | ~before_sha.eqNullSafe(
        F.col("previous.head_sha")
    )
    start_marker = F.when(is_run_start, F.struct("event_id", "position"))
    run_start = F.coalesce(start_marker, "earlier_start")
    by_position = Ordering(BRANCH_KEYS, ["position"])
    return with_preceding_aggregates(
        pushes, by_position, earlier_start=PrecedingLast(start_marker)
    ).select(
        "event_id",
        *BRANCH_KEYS,
        "position",
        "before_sha",
        "head_sha",
        F.col("previous.event_id").alias("previous_id"),
        run_start["event_id"].alias("run"),
        (F.col("position") - run_start["position"]).alias("offset"),
    )


def _find_run_parents(pushes_with_runs: DataFrame) -> DataFrame:
    """Return the `parent` push of each run that branches off an earlier push."""
    join_keys = [*BRANCH_KEYS, "sha"]
    may_have_parent = (F.col("position") > 0) & (F.col("before_sha") != UNKNOWN)
    run_starts = pushes_with_runs.filter(
        (F.col("offset") == 0) & may_have_parent
    ).select(*BRANCH_KEYS, F.col("before_sha").alias("sha"), "position", "run")
    heads = pushes_with_runs.select(
        *BRANCH_KEYS,
        F.col("head_sha").alias("sha"),
        "position",
        F.struct("event_id", "run", "offset").alias("parent"),
    )
    candidate_parents = heads.join(
        materialize(run_starts.select(*join_keys).distinct(), "starts"),
        join_keys,
        "left_semi",
    )
    matched = as_of_join(
        run_starts,
        candidate_parents,
        Ordering(join_keys, ["position"]),
        "parent",
        inclusive=False,
    )
    return filter_not_null(matched, "parent").select("run", "parent")
