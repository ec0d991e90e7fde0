"""DuckDB reference queries used in tests to verify the final output of the streaming jobs."""

from commitlake.bronze.sql import PARSED_EVENTS
from commitlake.functions.sql import DATED_REPO_ROWS, TIMED_EVENTS, build_human_rows_sql
from commitlake.gold.sql import CONSISTENCY_LEVEL, REPO_HEALTH
from commitlake.schemas import SILVER_COMMIT_SCHEMA
from commitlake.silver.sql import commit_rows_sql, deduplicate_sql

_DEDUPLICATED_COMMITS = deduplicate_sql(
    commit_rows_sql(PARSED_EVENTS, "dump_hour"),
    ["dump_hour", *SILVER_COMMIT_SCHEMA.names],
)

SILVER_STREAM = f"SELECT * EXCLUDE (dump_hour) FROM ({_DEDUPLICATED_COMMITS})"

REPO_HEALTH_STREAM = REPO_HEALTH

CONTRIBUTOR_CONSISTENCY_STREAM = f"""
SELECT repo_name, author_name AS contributor, author_email AS contributor_email,
    year(date)::INT AS year, month(date)::INT AS month, count(DISTINCT date) AS active_days,
    {CONSISTENCY_LEVEL} AS consistency_level
FROM {DATED_REPO_ROWS} GROUP BY 1, 2, 3, 4, 5
"""

REPO_SILENCE_STREAM = f"""
SELECT repo_name, created_at AS silent_since,
    lead(created_at) OVER (PARTITION BY repo_name ORDER BY created_at) AS resumed_at
FROM (SELECT DISTINCT repo_name, created_at FROM {DATED_REPO_ROWS})
QUALIFY coalesce(resumed_at, max(created_at) OVER ()) > created_at + INTERVAL 168 HOURS
"""

BRANCH_COUNTS_STREAM = f"""
WITH delivered AS ({commit_rows_sql("bronze_events")})
SELECT repo_name, ref AS branch, date, count(DISTINCT (event_id, commit_sha)) AS commit_count,
    count(DISTINCT event_id) AS push_count, max(created_at) AS last_push_at
FROM {build_human_rows_sql("delivered")}
WHERE event_id IS NOT NULL AND repo_name IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
"""

EVENT_VOLUME_STREAM = f"""
SELECT date_trunc('hour', happened_at) AS event_hour, coalesce(type, 'unknown') AS type,
    count(*) AS deliveries, count(DISTINCT id) AS events,
    count(*) FILTER (dump_hour > date_trunc('hour', happened_at)) AS late_deliveries
FROM {TIMED_EVENTS} WHERE happened_at IS NOT NULL GROUP BY 1, 2
"""

TRENDING_REPOS_STREAM = f"""
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY account_count DESC, repo_name)::INT
        AS rank,
    repo_name, account_count
FROM (
    SELECT date_trunc('hour', happened_at) - to_hours(back) AS window_start,
        trim(repo.name, ' ') AS repo_name, count(DISTINCT actor.id) AS account_count
    FROM (SELECT *, unnest(range(6)) AS back FROM {TIMED_EVENTS})
    WHERE actor.id IS NOT NULL AND repo_name <> '' AND happened_at IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank <= 10
"""

PUSH_SESSIONS_STREAM = f"""
WITH pushes AS (
    SELECT actor.id AS actor_id, id, trim(repo.name, ' ') AS repo_name, happened_at,
        happened_at > INTERVAL 30 MINUTES
            + lag(happened_at) OVER (PARTITION BY actor.id ORDER BY happened_at) AS opens
    FROM {TIMED_EVENTS}
    WHERE type = 'PushEvent' AND id IS NOT NULL AND actor.id IS NOT NULL AND happened_at IS NOT NULL
)
SELECT actor_id, min(happened_at) AS session_start, max(happened_at) AS session_end,
    count(DISTINCT id) AS push_count, count(DISTINCT repo_name) AS repo_count
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY actor_id ORDER BY happened_at) AS session
    FROM pushes
)
GROUP BY actor_id, session
"""

BRANCH_FIRST_PUSH_STREAM = f"""
WITH used AS (
    SELECT id, type, repo.id AS repo_id, payload.ref AS ref, happened_at FROM {TIMED_EVENTS}
    WHERE id IS NOT NULL AND repo_id IS NOT NULL AND ref IS NOT NULL AND happened_at IS NOT NULL
)
SELECT c.repo_id, c.ref AS branch, c.happened_at AS opened_at,
    count(DISTINCT p.id) AS push_count, min(p.happened_at) AS first_push_at
FROM used c LEFT JOIN used p
    ON p.type = 'PushEvent' AND p.repo_id = c.repo_id AND p.ref = 'refs/heads/' || c.ref
    AND p.happened_at BETWEEN c.happened_at AND c.happened_at + INTERVAL 1 HOUR
WHERE c.type = 'CreateEvent'
GROUP BY ALL
"""
