"""DuckDB SQL reference implementations of the silver queries, used by the tests."""

from commitlake.bronze.sql import PARSED_EVENTS
from commitlake.functions.sql import EVENT_ID, EVENT_TIME
from commitlake.schemas import SILVER_COMMIT_SCHEMA


def _flatten_sql(events: str, extra_columns: str = "") -> str:
    return f"""
    SELECT
        id AS event_id, created_at, actor.id AS actor_id, actor.login AS actor_login,
        repo.name AS repo_name, payload.ref AS ref, payload.head AS head_sha,
        payload.before AS before_sha, c.sha AS commit_sha, c.author.email AS author_email,
        c.author.name AS author_name, c.message AS commit_message, c.url AS commit_url, {extra_columns}
    FROM (SELECT *, unnest(payload.commits) AS c FROM {events} WHERE type = 'PushEvent')
    """


def _fill_missing_sql(subquery: str) -> str:
    return f"""
    SELECT * REPLACE (
        coalesce(ref, 'unknown') AS ref,
        coalesce(head_sha, 'unknown') AS head_sha,
        coalesce(before_sha, 'unknown') AS before_sha,
        coalesce(author_email, 'unknown') AS author_email,
        coalesce(author_name, 'unknown') AS author_name,
        coalesce(commit_message, 'No message') AS commit_message,
        coalesce(commit_url, 'No URL') AS commit_url
    )
    FROM ({subquery})
    WHERE event_id IS NOT NULL AND created_at IS NOT NULL AND commit_sha IS NOT NULL
    """


def _normalize_sql(subquery: str) -> str:
    return f"""
    SELECT * EXCLUDE (id) REPLACE (
        {EVENT_ID} AS event_id,
        {EVENT_TIME} AS created_at,
        trim(actor_login, ' ') AS actor_login,
        trim(repo_name, ' ') AS repo_name,
        regexp_replace(ref, '^refs/heads/', '') AS ref,
        lower(trim(author_email, ' ')) AS author_email,
        trim(author_name, ' ') AS author_name,
        trim(commit_message, ' ') AS commit_message
    )
    FROM (SELECT *, event_id AS id FROM ({subquery}))
    """


_UTC_PARTITION = """
    year(created_at)::INT AS year, month(created_at)::INT AS month, day(created_at)::INT AS day
"""


def commit_rows_sql(events: str, extra_columns: str = "") -> str:
    """Build SQL for the events' commit rows before deduplication, plus any `extra_columns`."""
    return f"""
    SELECT *, length(commit_message)::INT AS commit_message_length,
        regexp_extract(repo_name, '^[^/]*') AS repo_owner, {_UTC_PARTITION}
    FROM ({_normalize_sql(_fill_missing_sql(_flatten_sql(events, extra_columns)))})
    """


def deduplicate_sql(
    subquery: str, order_by: list[str] = SILVER_COMMIT_SCHEMA.names
) -> str:
    """Build SQL that keeps the first row per event and commit, sorted by `order_by`."""
    ordering = ", ".join(f"{column} NULLS FIRST" for column in order_by)
    return f"""
    FROM ({subquery})
    QUALIFY row_number() OVER (PARTITION BY event_id, commit_sha ORDER BY {ordering}) = 1
    """


def clean_events_sql(events: str) -> str:
    """Build SQL that transforms events into deduplicated silver rows."""
    return deduplicate_sql(commit_rows_sql(events))


def merge_sql(target: str, batch: str) -> str:
    """Build SQL for an insert-only merge: all target rows plus batch rows with new keys."""
    return f"""
    FROM {target} UNION ALL BY NAME
    SELECT * FROM ({batch}) b WHERE NOT EXISTS (
        FROM {target} s
        WHERE s.event_id IS NOT DISTINCT FROM b.event_id AND s.commit_sha = b.commit_sha
    )
    """


PUSH_FILTER = (
    "SELECT id, type, created_at, dump_hour FROM bronze_events WHERE type = 'PushEvent'"
)

FLATTEN_COMMITS = _flatten_sql("bronze_events")

CLEAN_MISSING = _fill_missing_sql(FLATTEN_COMMITS)

NORMALIZE_COMMITS = _normalize_sql(CLEAN_MISSING)

DERIVE_COMMIT_COLUMNS = commit_rows_sql("bronze_events")

DEDUP_COMMITS = clean_events_sql("bronze_events")

APPENDED_SILVER = f"FROM silver_commits UNION ALL BY NAME ({DEDUP_COMMITS})"

BRONZE_DAY_LOAD = clean_events_sql(
    f"(FROM {PARSED_EVENTS} WHERE dump_hour::DATE = DATE '2025-01-31')"
)

SILVER_APPEND = f"""
SELECT year, month, day,
    count(was_stored) AS rows_before,
    count(*) AS rows_after,
    count(DISTINCT (event_id, commit_sha)) AS distinct_keys,
    sum(commit_message_length)::BIGINT AS message_chars
FROM (SELECT *, true AS was_stored FROM silver_commits UNION ALL BY NAME ({DEDUP_COMMITS}))
GROUP BY ALL
"""

SILVER_INCREMENTAL_MERGE = merge_sql("silver_commits", DEDUP_COMMITS)

SILVER_COMPACTION = SILVER_INCREMENTAL_MERGE

SILVER_REPAIR = f"SELECT * REPLACE ({_UTC_PARTITION}) FROM ({deduplicate_sql('FROM silver_commits')})"

_WIDE_ROWS = deduplicate_sql(
    commit_rows_sql(
        PARSED_EVENTS, "payload.push_id AS push_id, payload.size AS push_size"
    ),
    [*SILVER_COMMIT_SCHEMA.names, "push_id", "push_size"],
)

SILVER_SCHEMA_EVOLUTION = f"""
SELECT year, month, day, count(*) AS row_count, count(push_id) AS extended_rows,
    count(DISTINCT push_id) AS push_count, max(push_size) AS max_push_size
FROM (FROM silver_commits UNION ALL BY NAME ({_WIDE_ROWS}))
GROUP BY ALL
"""

SILVER_VALIDATION = """
SELECT *, null_keys + bad_repo + bad_sha + bad_email + misplaced + surplus_rows = 0 AS passed
FROM (
    SELECT year, month, day,
        count(*) AS row_count,
        count(*) FILTER (event_id IS NULL OR created_at IS NULL) AS null_keys,
        count(*) FILTER (regexp_full_match(repo_name, '[^/]+/[^/]+') IS NOT TRUE) AS bad_repo,
        count(*) FILTER (NOT regexp_full_match(commit_sha, '[0-9a-f]{40}')) AS bad_sha,
        count(*) FILTER (author_email NOT LIKE '%@%') AS bad_email,
        count(*) FILTER (
            year IS DISTINCT FROM year(created_at) OR month IS DISTINCT FROM month(created_at)
            OR day IS DISTINCT FROM day(created_at)
        ) AS misplaced,
        count(*) - count(DISTINCT (event_id, commit_sha)) AS surplus_rows
    FROM silver_commits
    GROUP BY ALL
)
"""

SILVER_LOAD_AUDIT = f"""
WITH elements AS (
    SELECT dump_hour, {EVENT_ID} AS event_id, c.sha,
        c.sha IS NULL OR id IS NULL OR created_at IS NULL AS is_dropped
    FROM (SELECT *, unnest(payload.commits) AS c FROM bronze_events WHERE type = 'PushEvent')
), fates AS (
    SELECT dump_hour, count(*) AS elements,
        count(*) FILTER (is_dropped) AS dropped,
        count(*) FILTER (NOT is_dropped AND copy = 1) AS loaded,
        count(*) FILTER (NOT is_dropped AND copy > 1) AS repeated
    FROM (
        SELECT *,
            row_number() OVER (PARTITION BY is_dropped, event_id, sha ORDER BY dump_hour) AS copy
        FROM elements
    )
    GROUP BY ALL
), hours AS (
    SELECT dump_hour, count(*) AS events, count(*) FILTER (type = 'PushEvent') AS pushes,
        count(*) FILTER (type = 'PushEvent' AND coalesce(len(payload.commits), 0) = 0)
            AS empty_pushes
    FROM bronze_events
    GROUP BY ALL
)
SELECT hours.*, coalesce(elements, 0) AS elements, coalesce(dropped, 0) AS dropped,
    coalesce(loaded, 0) AS loaded, coalesce(repeated, 0) AS repeated
FROM hours LEFT JOIN fates USING (dump_hour)
"""

BRANCH_HEADS_UPSERT = f"""
SELECT repo_name, ref, created_at, event_id, head_sha,
    CASE WHEN was_stored THEN 'unchanged'
        WHEN bool_or(was_stored) OVER (PARTITION BY repo_name, ref) THEN 'updated'
        ELSE 'inserted' END AS change
FROM (SELECT *, true AS was_stored FROM silver_commits UNION ALL BY NAME ({DEDUP_COMMITS}))
WHERE repo_name IS NOT NULL AND created_at IS NOT NULL AND event_id IS NOT NULL
  AND head_sha <> 'unknown'
QUALIFY row_number() OVER (
    PARTITION BY repo_name, ref
    ORDER BY created_at DESC, event_id DESC, head_sha DESC, was_stored NULLS LAST
) = 1
"""
