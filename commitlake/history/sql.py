"""DuckDB SQL reference implementations of the history queries, used by the tests."""

from commitlake.functions.sql import TIMED_EVENTS

_DATED_ROWS = (
    "(FROM silver_commits WHERE repo_name IS NOT NULL AND created_at IS NOT NULL)"
)

_PUSHES = f"""
SELECT *, row_number() OVER on_branch AS place,
    lag(event_id) OVER on_branch AS previous_event_id, lag(head_sha) OVER on_branch AS previous_head
FROM (
    SELECT event_id, created_at, repo_name, ref, before_sha, head_sha
    FROM {_DATED_ROWS} WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY created_at, repo_name, ref, before_sha, head_sha
    ) = 1
)
WINDOW on_branch AS (PARTITION BY repo_name, ref ORDER BY created_at, event_id)
"""

PUSH_CHAIN_BREAKS = f"""
WITH pushes AS ({_PUSHES}), hashes AS (
    SELECT repo_name, ref, place, unnest([before_sha, head_sha]) AS sha FROM pushes
)
SELECT event_id, repo_name, ref, created_at, before_sha, previous_event_id, previous_head,
    if(EXISTS (
        FROM hashes h
        WHERE h.repo_name = p.repo_name AND h.ref = p.ref AND h.sha = p.before_sha
          AND h.place < p.place
    ), 'rewind', 'gap') AS kind
FROM pushes p
WHERE before_sha <> previous_head AND 'unknown' NOT IN (before_sha, previous_head)
"""

PUSH_ANCESTRY = f"""
WITH RECURSIVE pushes AS ({_PUSHES}), parented AS (
    SELECT p.event_id, p.repo_name, p.ref, arg_max(e.event_id, e.place) AS parent_event_id
    FROM pushes p LEFT JOIN pushes e
        ON e.repo_name = p.repo_name AND e.ref = p.ref AND e.place < p.place
        AND e.head_sha = p.before_sha AND e.head_sha <> 'unknown'
    GROUP BY ALL
), descent AS (
    SELECT *, event_id AS root_event_id, 0::BIGINT AS depth
    FROM parented WHERE parent_event_id IS NULL
    UNION ALL
    SELECT child.*, root_event_id, depth + 1
    FROM parented child JOIN descent ON child.parent_event_id = descent.event_id
)
FROM descent
"""

MERGE_LEAD_TIME = f"""
WITH sightings AS (
    SELECT repo_name,
        min(created_at) FILTER (ref IN ('main', 'master')) AS trunk,
        min(created_at) FILTER (
            ref NOT IN ('main', 'master', 'unknown') AND ref NOT LIKE 'refs/tags/%'
        ) AS side,
        date_sub('second', side, trunk) AS seconds
    FROM {_DATED_ROWS} GROUP BY repo_name, commit_sha
)
SELECT repo_name, count(*) AS side_commits, count(trunk) AS merged_commits,
    list(seconds ORDER BY seconds NULLS LAST)[(count(trunk) + 1) // 2] AS median_lead_seconds,
    max(seconds) AS max_lead_seconds
FROM sightings
WHERE side IS NOT NULL AND (trunk IS NULL OR trunk >= side)
GROUP BY repo_name
"""

RELEASE_LEAD_TIME = f"""
WITH landings AS (
    SELECT repo_name, commit_sha, min(created_at) AS landed_at
    FROM {_DATED_ROWS} WHERE ref IN ('main', 'master') GROUP BY ALL
), releases AS (
    SELECT repo_name, ref[11:] AS tag, min(created_at) AS released_at
    FROM {_DATED_ROWS} WHERE ref LIKE 'refs/tags/%' GROUP BY repo_name, ref
    QUALIFY tag = min(tag) OVER (PARTITION BY repo_name, released_at)
)
SELECT l.*, tag, released_at, date_sub('second', landed_at, released_at) AS lead_seconds
FROM landings l ASOF LEFT JOIN releases r ON l.repo_name = r.repo_name AND landed_at <= released_at
"""

COMMIT_PROPAGATION = f"""
WITH arrivals AS (
    SELECT repo_name AS copy_repo, first(repo_name) OVER by_arrival AS origin_repo,
        date_sub('second', first(min(created_at)) OVER by_arrival, min(created_at)) AS seconds
    FROM {_DATED_ROWS} WHERE repo_name <> ''
    GROUP BY commit_sha, repo_name
    WINDOW by_arrival AS (PARTITION BY commit_sha ORDER BY min(created_at), repo_name)
)
SELECT origin_repo, copy_repo, count(*) AS shared_commits, min(seconds) AS min_lag_seconds,
    avg(seconds) AS mean_lag_seconds
FROM arrivals WHERE origin_repo <> copy_repo GROUP BY ALL
"""

BRANCH_LIFECYCLE = f"""
SELECT trim(repo.name, ' ') AS repo_name,
    if(type = 'PushEvent', payload.ref[12:], payload.ref) AS branch,
    min(happened_at) FILTER (type = 'CreateEvent') AS opened_at,
    max(happened_at) FILTER (type = 'PushEvent') AS last_push_at,
    max(happened_at) FILTER (type = 'DeleteEvent') AS deleted_at,
    count(DISTINCT id) FILTER (type = 'PushEvent') AS push_count,
    CASE WHEN deleted_at >= max(happened_at) THEN 'deleted'
        WHEN max(happened_at) < TIMESTAMPTZ '2025-01-25 00:00:00+00' THEN 'stale'
        ELSE 'open' END AS state
FROM {TIMED_EVENTS}
WHERE id IS NOT NULL AND repo.name IS NOT NULL AND payload.ref IS NOT NULL
  AND happened_at IS NOT NULL
  AND (type IN ('CreateEvent', 'DeleteEvent')
       OR type = 'PushEvent' AND payload.ref LIKE 'refs/heads/%')
GROUP BY 1, 2
"""

REPO_NAME_HISTORY = f"""
WITH changes AS (
    SELECT repo.id AS repo_id, happened_at AS valid_from, min(trim(repo.name, ' ')) AS repo_name
    FROM {TIMED_EVENTS}
    WHERE repo.id IS NOT NULL AND trim(repo.name, ' ') <> '' AND happened_at IS NOT NULL
    GROUP BY 1, 2
    QUALIFY repo_name
        IS DISTINCT FROM lag(repo_name) OVER (PARTITION BY repo_id ORDER BY valid_from)
)
SELECT repo_id, (row_number() OVER by_time)::INT AS version, repo_name, valid_from,
    lead(valid_from) OVER by_time AS valid_to
FROM changes
WINDOW by_time AS (PARTITION BY repo_id ORDER BY valid_from)
"""
