"""Fragments shared by the `sql` modules, which restate the queries in plain DuckDB SQL.

Those statements read the input tables by name and expect a connection whose time zone is UTC. The
tests compare each query with its statement; no job runs them.
"""

IS_HUMAN = """(
    lower(author_name) NOT LIKE '%bot%'
    AND lower(author_name) NOT LIKE '%github action%'
    AND lower(author_email) NOT LIKE '%action@github.com%'
    AND lower(author_email) NOT LIKE '%github-actions@github.com%'
)"""

EVENT_TIME = r"""
CASE WHEN regexp_full_match(created_at, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d(\d\d)?)')
    THEN try_strptime(replace(created_at, 'Z', '+00'), '%Y-%m-%dT%H:%M:%S%z') END
"""

EVENT_ID = (
    r"CASE WHEN regexp_full_match(id, '\s*[+-]?\d+\s*') THEN try_cast(id AS BIGINT) END"
)

TIMED_EVENTS = f"(SELECT *, {EVENT_TIME} AS happened_at FROM bronze_events)"


def build_human_rows_sql(commits: str = "silver_commits") -> str:
    """A subquery of the rows written by people, with their `date`."""
    return f"(SELECT *, created_at::DATE AS date FROM {commits} WHERE {IS_HUMAN})"


HUMAN_ROWS = build_human_rows_sql()

DATED_REPO_ROWS = (
    f"(FROM {HUMAN_ROWS} WHERE repo_name IS NOT NULL AND date IS NOT NULL)"
)

ROWS_WITH_EMAIL = f"""(
    FROM {HUMAN_ROWS} WHERE date IS NOT NULL AND author_email NOT IN ('unknown', '')
)"""
