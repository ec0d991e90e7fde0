"""DuckDB SQL reference implementations of the gold queries, used by the tests."""

from collections.abc import Callable

from commitlake.functions.sql import HUMAN_ROWS, build_human_rows_sql
from commitlake.silver.sql import SILVER_INCREMENTAL_MERGE

_DATE_PARTS = (
    "year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day"
)

CONSISTENCY_LEVEL = """
CASE WHEN active_days >= 15 THEN 'high' WHEN active_days >= 7 THEN 'moderate' ELSE 'low' END
"""


def _round_half_up_sql(value: str) -> str:
    """Build SQL to round the decimal representation half up, which `round` on a double does not."""
    return f"round({value}::VARCHAR::DECIMAL(38, 24), 2)::DECIMAL(9, 2)::DOUBLE"


def build_health_score_sql(counts_sql: str) -> str:
    """Build SQL for ranks, unrounded scores and flags from daily repository counts."""
    return f"""
    SELECT *,
        commit_part * 0.6 + contributor_part * 0.4 AS score,
        row_number() OVER (
            PARTITION BY date ORDER BY commit_count DESC, repo_name NULLS FIRST
        )::INT AS rank,
        CASE WHEN contributor_count <= 2 THEN 'risky'
            WHEN score > 75 AND contributor_count > 5 THEN 'healthy'
            ELSE 'moderate' END AS health_flag
    FROM (
        SELECT *,
            max(commit_count) OVER same_date AS max_commits,
            commit_count / max_commits * 100 AS commit_part,
            contributor_count / max(contributor_count) OVER same_date * 100 AS contributor_part
        FROM ({counts_sql})
        WINDOW same_date AS (PARTITION BY date)
    )
    WHERE contributor_count > 1
    QUALIFY rank <= 50
    """


def repo_health(commits: str) -> str:
    """Build SQL for the repository health table from a silver relation."""
    counts_sql = f"""
    SELECT repo_name, date, count(*) AS commit_count,
        count(DISTINCT author_name) AS contributor_count
    FROM {build_human_rows_sql(commits)} WHERE date IS NOT NULL GROUP BY ALL
    """
    return f"""
    SELECT repo_name, date, rank, max_commits, commit_count, contributor_count,
        {_round_half_up_sql("commit_part")} AS normalized_commit_count,
        {_round_half_up_sql("contributor_part")} AS normalized_contributor_count,
        {_round_half_up_sql("score")} AS health_score, health_flag, {_DATE_PARTS}
    FROM ({build_health_score_sql(counts_sql)})
    """


def branch_activity(commits: str, join: str = "JOIN") -> str:
    """Build SQL for the branch table from a silver relation. `SEMI JOIN` counts each commit once."""
    return f"""
    WITH places AS (
        SELECT repo_name, date FROM {build_human_rows_sql(commits)}
        GROUP BY repo_name, ref, date
        QUALIFY row_number() OVER (
            PARTITION BY date ORDER BY count(*) DESC, repo_name NULLS FIRST, ref NULLS FIRST
        ) <= 100
    )
    SELECT repo_name, ref AS branch, date, count(*) AS commit_count,
        ntile(100) OVER (
            PARTITION BY date ORDER BY count(*), repo_name, ref NULLS FIRST
        )::INT AS percentile,
        CASE WHEN percentile > 75 THEN 'active' WHEN percentile >= 25 THEN 'moderate'
            ELSE 'inactive' END AS activity_flag,
        {_DATE_PARTS}
    FROM {build_human_rows_sql(commits)} {join} places USING (repo_name, date)
    GROUP BY repo_name, ref, date
    HAVING count(*) >= 5
    """


def _build_consistency_sql(commits: str, period_columns: str) -> str:
    return f"""
    WITH busiest AS (
        SELECT repo_name, {period_columns}, count(*) AS repo_commit_count,
            row_number() OVER (
                PARTITION BY {period_columns} ORDER BY count(*) DESC, repo_name NULLS FIRST
            )::INT AS repo_rank
        FROM {build_human_rows_sql(commits)}
        GROUP BY repo_name, {period_columns}
        QUALIFY repo_rank <= 20
    )
    SELECT repo_name, author_name AS contributor, author_email AS contributor_email, year, month,
        count(DISTINCT date) AS active_days, {CONSISTENCY_LEVEL} AS consistency_level,
        repo_rank, repo_commit_count
    FROM {build_human_rows_sql(commits)} JOIN busiest USING (repo_name, {period_columns})
    GROUP BY repo_name, author_name, author_email, year, month, repo_rank, repo_commit_count
    HAVING active_days >= 1
    """


def contributor_consistency(commits: str) -> str:
    """Build SQL for the contributor consistency table from a silver relation."""
    consistency_sql = _build_consistency_sql(commits, "month")
    return f"SELECT * EXCLUDE (repo_rank, repo_commit_count) FROM ({consistency_sql})"


def build_partition_overwrite_sql(
    existing_sql: str, new_sql: str, partition_columns: str, flag_column: str
) -> str:
    """Build SQL for a table's rows after overwriting the partitions present in `new_sql`."""
    return f"""
    WITH replacement AS ({new_sql})
    SELECT *, true AS {flag_column} FROM replacement
    UNION ALL
    SELECT *, false FROM ({existing_sql}) ANTI JOIN replacement USING ({partition_columns})
    """


def _build_reconciliation_sql(
    build_sql: Callable[[str], str], day_expr: str = "day"
) -> str:
    """Build SQL that counts each partition's rows before a load, after it, and common to both."""
    return f"""(
    WITH stored AS ({build_sql("silver_commits")}), expected AS ({build_sql("loaded")})
    SELECT '{build_sql.__name__}' AS gold_table, year, month, {day_expr} AS day,
        count(*) FILTER (side = 'stored') AS stored_rows,
        count(*) FILTER (side = 'expected') AS expected_rows,
        count(*) FILTER (side = 'both') AS matching_rows
    FROM (
        SELECT *, 'stored' AS side FROM stored
        UNION ALL SELECT *, 'expected' FROM expected
        UNION ALL SELECT *, 'both' FROM (FROM stored INTERSECT ALL FROM expected)
    )
    GROUP BY ALL
    )"""


HUMAN_FILTER = f"""
SELECT event_id, commit_sha, repo_name, ref, author_name, author_email, date FROM {HUMAN_ROWS}
"""

REPO_DAY_COUNTS = f"""
SELECT date, repo_name, count(*) AS commit_count, count(DISTINCT author_name) AS contributor_count
FROM {HUMAN_ROWS} WHERE date IS NOT NULL GROUP BY ALL
"""

BRANCH_DAY_COUNTS = f"""
SELECT date, repo_name, ref AS branch, count(*) AS commit_count
FROM {HUMAN_ROWS} WHERE date IS NOT NULL GROUP BY ALL
"""

REPO_HEALTH = repo_health("silver_commits")

BRANCH_ACTIVITY = branch_activity("silver_commits")

CONTRIBUTOR_CONSISTENCY = contributor_consistency("silver_commits")

BRANCH_ACTIVITY_TRUE_COUNTS = f"""
SELECT * EXCLUDE (year, month, day) FROM ({branch_activity("silver_commits", "SEMI JOIN")})
"""

CONTRIBUTOR_CONSISTENCY_BY_YEAR = _build_consistency_sql(
    "(FROM silver_commits WHERE repo_name IS NOT NULL)", "year, month"
)

_AFTER_LOAD = f"""
WITH loaded AS ({SILVER_INCREMENTAL_MERGE}), inserted AS (FROM loaded EXCEPT FROM silver_commits)
"""

REPO_HEALTH_REFRESH = f"""
{_AFTER_LOAD}
SELECT *, EXISTS (FROM inserted WHERE created_at::DATE = date) AS refreshed
FROM ({repo_health("loaded")})
"""

_AFFECTED_MONTHS = f"""
FROM ({contributor_consistency("loaded")}) SEMI JOIN inserted USING (year, month)
"""

CONSISTENCY_MONTH_REFRESH = f"""
{_AFTER_LOAD}
FROM ({build_partition_overwrite_sql(CONTRIBUTOR_CONSISTENCY, _AFFECTED_MONTHS, "year, month", "refreshed")})
"""

_BACKFILLED_ROWS = """(
    SELECT DISTINCT * FROM silver_commits
    WHERE created_at::DATE BETWEEN DATE '2024-11-10' AND DATE '2024-11-30'
)"""

BRANCH_ACTIVITY_BACKFILL = build_partition_overwrite_sql(
    BRANCH_ACTIVITY, branch_activity(_BACKFILLED_ROWS), "date", "replaced"
)

GOLD_RECONCILIATION = f"""
{_AFTER_LOAD}
SELECT *,
    CASE WHEN stored_rows = 0 THEN 'missing' WHEN expected_rows = 0 THEN 'orphaned'
        WHEN stored_rows = matching_rows AND expected_rows = matching_rows THEN 'current'
        ELSE 'stale' END AS status
FROM (
    {_build_reconciliation_sql(repo_health)}
    UNION ALL {_build_reconciliation_sql(branch_activity)}
    UNION ALL {_build_reconciliation_sql(contributor_consistency, "NULL::INT")}
)
"""

GOLD_EXPORT = f"""
SELECT 'repo_health' AS gold_table, row_number() OVER (ORDER BY date, rank) AS position,
    year, month, day, repo_name, NULL::VARCHAR AS branch, NULL::VARCHAR AS contributor,
    NULL::VARCHAR AS contributor_email, health_flag AS label, commit_count AS total
FROM ({REPO_HEALTH})
UNION ALL
SELECT 'branch_activity',
    row_number() OVER (ORDER BY date, repo_name, commit_count DESC, branch NULLS FIRST),
    year, month, day, repo_name, branch, NULL, NULL, activity_flag, commit_count
FROM ({BRANCH_ACTIVITY})
UNION ALL
SELECT 'contributor_consistency',
    row_number() OVER (ORDER BY month, year NULLS FIRST, repo_name, contributor, contributor_email),
    year, month, NULL, repo_name, NULL, contributor, contributor_email, consistency_level,
    active_days
FROM ({CONTRIBUTOR_CONSISTENCY})
"""
