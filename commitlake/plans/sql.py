"""DuckDB reference queries that compute the expected job results for tests."""

from collections.abc import Callable

from commitlake.bronze.sql import PARSED_EVENTS, SELECTED_HOURS
from commitlake.gold.sql import (
    branch_activity,
    contributor_consistency,
    build_partition_overwrite_sql,
    repo_health,
)
from commitlake.silver.sql import (
    APPENDED_SILVER,
    BRANCH_HEADS_UPSERT,
    SILVER_INCREMENTAL_MERGE,
    clean_events_sql,
    merge_sql,
)


def _gold_summary_sql(health_sql: str, activity_sql: str, consistency_sql: str) -> str:
    return f"""
    SELECT gold_table, year, month, day, label, count(*) AS row_count,
        count(DISTINCT repo_name) AS repo_count, sum(measure)::BIGINT AS total
    FROM (
        SELECT 'repo_health' AS gold_table, year, month, day, health_flag AS label, repo_name,
            commit_count AS measure
        FROM ({health_sql})
        UNION ALL
        SELECT 'branch_activity', year, month, day, activity_flag, repo_name, commit_count
        FROM ({activity_sql})
        UNION ALL
        SELECT 'contributor_consistency', year, month, NULL, consistency_level, repo_name,
            active_days
        FROM ({consistency_sql})
    )
    GROUP BY ALL
    """


def _publish_once_sql(commits: str) -> str:
    return _gold_summary_sql(
        repo_health(commits), branch_activity(commits), contributor_consistency(commits)
    )


def _publish_twice_sql(build_sql: Callable[[str], str], partition_by: str) -> str:
    return build_partition_overwrite_sql(
        build_sql("after_first"), build_sql("after_second"), partition_by, "replaced"
    )


def _landed_commits_sql(run_filter: str) -> str:
    hours_sql = f"SELECT dump_hour FROM {SELECTED_HOURS} WHERE {run_filter}"
    return clean_events_sql(f"(FROM {PARSED_EVENTS} WHERE dump_hour IN ({hours_sql}))")


def _migration_diff_sql(
    name: str, old_sql: str, new_sql: str, partition_by: str = "year, month, day"
) -> str:
    """Build SQL that counts old rows, new rows and rows found only in `new_sql`, per partition."""
    return f"""(
    WITH old AS ({old_sql}), new AS ({new_sql}), sides AS (
        SELECT *, 1 AS was, 0 AS now FROM old UNION ALL BY NAME
        SELECT *, 0 AS was, 1 AS now FROM new
    )
    SELECT '{name}' AS table_name, {partition_by},
        sum(was)::BIGINT AS folder_rows, sum(now)::BIGINT AS catalog_rows,
        sum(if(was = 0, now, 0))::BIGINT AS changed_rows
    FROM (SELECT * EXCLUDE (was, now), sum(was) AS was, sum(now) AS now FROM sides GROUP BY ALL)
    GROUP BY ALL
    )"""


def _republish_diff_sql(
    build_sql: Callable[[str], str], partition_by: str = "year, month, day"
) -> str:
    new_sql = f"""
    WITH fresh AS ({build_sql("loaded")})
    FROM fresh UNION ALL
    FROM old WHERE [{partition_by}]::VARCHAR NOT IN (SELECT [{partition_by}]::VARCHAR FROM fresh)
    """
    return _migration_diff_sql(
        build_sql.__name__, build_sql("silver_commits"), new_sql, partition_by
    )


BRONZE_TO_SILVER = clean_events_sql(PARSED_EVENTS)

SILVER_TO_GOLD = _publish_once_sql("silver_commits")

BRONZE_TO_GOLD = f"WITH appended AS ({APPENDED_SILVER}) {_publish_once_sql('appended')}"

HOURLY_END_TO_END = f"""
WITH after_first AS ({_landed_commits_sql("started_at < TIMESTAMPTZ '2025-02-01 00:00:00+00'")}),
    after_second AS ({merge_sql("after_first", _landed_commits_sql("true"))})
""" + _gold_summary_sql(
    _publish_twice_sql(repo_health, "date"),
    _publish_twice_sql(branch_activity, "date"),
    _publish_twice_sql(contributor_consistency, "year, month"),
)

CATALOG_MIGRATION = f"""
WITH loaded AS ({SILVER_INCREMENTAL_MERGE})
{_migration_diff_sql("silver", "FROM silver_commits", "FROM loaded")}
UNION ALL {_republish_diff_sql(repo_health)}
UNION ALL {_republish_diff_sql(branch_activity)}
UNION ALL {_republish_diff_sql(contributor_consistency, "year, month, NULL::INT")}
UNION ALL
SELECT 'branch_heads', NULL, NULL, NULL, count(*) FILTER (change <> 'inserted'), count(*),
    count(*) FILTER (change <> 'unchanged')
FROM ({BRANCH_HEADS_UPSERT})
HAVING count(*) > 0
"""
