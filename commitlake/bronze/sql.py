"""DuckDB SQL reference implementations of the bronze queries, used by the tests."""

from commitlake.functions.sql import EVENT_ID, EVENT_TIME, TIMED_EVENTS

_DOCUMENTS = """(
    SELECT *, CASE WHEN json_type(try_cast(line AS JSON)) = 'OBJECT' THEN line::JSON END AS doc
    FROM dump_lines
)"""


def _extract_integer_sql(path: str) -> str:
    return f"""CASE WHEN json_type(doc, '{path}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc->>'{path}' AS BIGINT) END"""


_PARSED_LINES = rf"""(
    SELECT
        line_id, dump_hour, line, doc,
        NOT regexp_matches(line, '\S') AS blank,
        doc->>'$.id' AS id,
        doc->>'$.type' AS type,
        struct_pack(id := {_extract_integer_sql("$.actor.id")}, login := doc->>'$.actor.login') AS actor,
        struct_pack(
            id := doc->>'$.repo.id', name := doc->>'$.repo.name', url := doc->>'$.repo.url'
        ) AS repo,
        struct_pack(
            ref := doc->>'$.payload.ref',
            head := doc->>'$.payload.head',
            before := doc->>'$.payload.before',
            push_id := {_extract_integer_sql("$.payload.push_id")},
            size := {_extract_integer_sql("$.payload.size")},
            commits := CASE WHEN json_type(doc, '$.payload.commits') = 'ARRAY' THEN [
                struct_pack(
                    sha := c->>'$.sha',
                    author := struct_pack(
                        name := c->>'$.author.name', email := c->>'$.author.email'
                    ),
                    message := c->>'$.message',
                    url := c->>'$.url'
                ) FOR c IN json_extract(doc, '$.payload.commits[*]')
            ] END
        ) AS payload,
        doc->>'$.created_at' AS created_at
    FROM {_DOCUMENTS}
)"""

PARSED_EVENTS = f"(FROM {_PARSED_LINES} WHERE NOT blank)"

SELECTED_HOURS = """(
    SELECT run_id, started_at, (
        SELECT max(dump_hour) FROM source_hours
        WHERE published_at <= started_at
          AND date_diff('hour', dump_hour, date_trunc('hour', started_at)) BETWEEN 2 AND 24
    ) AS dump_hour
    FROM ingest_runs
)"""

HOURLY_INGEST = f"""
SELECT
    run_id,
    if(dump_hour IS NULL, 'no_data', 'landed') AS status,
    dump_hour,
    strftime(dump_hour, 'bronze/%Y/%m/%d/%H') AS folder,
    if(dump_hour IS NULL, NULL, count(line)) AS line_count,
    if(dump_hour IS NULL, NULL, coalesce(sum(strlen(line)), 0))::BIGINT AS byte_count
FROM {SELECTED_HOURS} LEFT JOIN dump_lines USING (dump_hour)
GROUP BY run_id, dump_hour
"""

MISSED_HOURS_BACKFILL = f"""
SELECT
    dump_hour,
    CASE WHEN run_count > 0 THEN 'present' WHEN published_at IS NULL THEN 'unpublished'
        ELSE 'backfilled' END AS status,
    run_count,
    if(published_at IS NULL, 0, lines) AS line_count
FROM (
    SELECT *,
        (SELECT count(*) FROM {SELECTED_HOURS} p WHERE p.dump_hour = s.dump_hour) AS run_count,
        (SELECT count(*) FROM dump_lines d WHERE d.dump_hour = s.dump_hour) AS lines
    FROM source_hours s
)
"""

BRONZE_READ = f"""
SELECT
    dump_hour, id, type, actor.id AS actor_id, actor.login AS actor_login, repo.id AS repo_id,
    repo.name AS repo_name, repo.url AS repo_url, payload.ref AS ref, payload.head AS head_sha,
    payload.before AS before_sha, len(payload.commits)::INT AS commit_count, created_at
FROM {PARSED_EVENTS}
"""

LAND_EVENTS_BY_HOUR = f"""
SELECT
    date_trunc('hour', happened_at) AS event_hour,
    count(*) AS event_count,
    count(*) FILTER (type = 'PushEvent') AS push_count,
    coalesce(sum(len(payload.commits)), 0)::BIGINT AS commit_count
FROM {TIMED_EVENTS}
GROUP BY ALL
"""

BRONZE_QUARANTINE = f"""
SELECT line_id, dump_hour,
    CASE
        WHEN blank THEN 'blank'
        WHEN doc IS NULL THEN 'bad_json'
        WHEN type IS NULL THEN 'no_type'
        WHEN type <> 'PushEvent' THEN NULL
        WHEN {EVENT_ID} IS NULL THEN 'bad_id'
        WHEN {EVENT_TIME} IS NULL THEN 'bad_time'
        WHEN payload.commits IS NULL THEN 'no_commits'
        WHEN len([1 FOR c IN payload.commits IF c.sha IS NULL]) > 0 THEN 'bad_commit'
    END AS reason,
    line
FROM {_PARSED_LINES}
WHERE reason IS NOT NULL
"""

BRONZE_SCHEMA_DRIFT = f"""
WITH top_level AS (
    SELECT line_id, dump_hour, e.key AS path, e.type, e.value
    FROM {_DOCUMENTS}, json_each(doc) e
    QUALIFY e.id = max(e.id) OVER (PARTITION BY line_id, e.key)
), nested AS (
    SELECT dump_hour, t.path || '.' || e.key AS path, e.type
    FROM (FROM top_level WHERE type = 'OBJECT') t, json_each(t.value) e
    QUALIFY e.id = max(e.id) OVER (PARTITION BY line_id, t.path, e.key)
)
SELECT
    path,
    CASE WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type) END AS json_type,
    count(*) AS line_count,
    min(dump_hour) AS first_hour,
    max(dump_hour) AS last_hour,
    path IN (
        'id', 'type', 'created_at', 'actor', 'actor.id', 'actor.login', 'repo', 'repo.id',
        'repo.name', 'repo.url', 'payload', 'payload.ref', 'payload.head', 'payload.before',
        'payload.commits'
    ) AS declared
FROM (SELECT dump_hour, path, type FROM top_level UNION ALL FROM nested)
GROUP BY ALL
"""

FRESHEST_HOUR = f"""
WITH hourly AS (
    SELECT type, date_trunc('hour', happened_at) AS fresh_hour, count(*) AS event_count
    FROM {TIMED_EVENTS}
    WHERE happened_at >= TIMESTAMPTZ '2025-01-29 00:00:00+00'
      AND happened_at < TIMESTAMPTZ '2025-01-29 23:00:00+00'
    GROUP BY 1, 2
    QUALIFY fresh_hour = max(fresh_hour) OVER (PARTITION BY type)
)
SELECT type, fresh_hour, coalesce(event_count, 0) AS event_count,
    if(fresh_hour IS NULL, 'no_data', 'fresh') AS status
FROM (SELECT DISTINCT type FROM bronze_events WHERE type IS NOT NULL) LEFT JOIN hourly USING (type)
"""

EVENT_LATENESS = f"""
SELECT delay_hours, count(*) AS events, count(*) FILTER (deliveries > 1) AS redelivered,
    sum(count(*)) OVER (ORDER BY delay_hours) / sum(count(*)) OVER () AS covered_share
FROM (
    SELECT date_diff('hour', date_trunc('hour', min(happened_at)), min(dump_hour)) AS delay_hours,
        count(*) AS deliveries
    FROM {TIMED_EVENTS}
    WHERE id IS NOT NULL AND happened_at IS NOT NULL
    GROUP BY id
)
GROUP BY delay_hours
"""
