"""DuckDB reference queries that the tests use to verify the exact (non-approximate) reports."""

from commitlake.functions.sql import (
    ROWS_WITH_EMAIL,
    DATED_REPO_ROWS,
    HUMAN_ROWS,
    IS_HUMAN,
)
from commitlake.gold.sql import (
    BRANCH_ACTIVITY,
    CONSISTENCY_LEVEL,
    CONTRIBUTOR_CONSISTENCY,
    REPO_HEALTH,
    build_health_score_sql,
)

_WEEK_COUNTS = f"""
SELECT ends.date, repo_name, count(*) AS commit_count,
    count(DISTINCT author_name) AS contributor_count
FROM (SELECT DISTINCT date FROM {DATED_REPO_ROWS}) ends
JOIN {DATED_REPO_ROWS} r ON r.date BETWEEN ends.date - 6 AND ends.date
GROUP BY ALL
"""

REPO_HEALTH_ROLLING_WEEK = f"""
SELECT date, rank, repo_name, commit_count, contributor_count, score AS health_score, health_flag
FROM ({build_health_score_sql(_WEEK_COUNTS)})
"""

HEALTH_RANK_MOVERS = f"""
WITH today AS (FROM ({REPO_HEALTH}) WHERE repo_name IS NOT NULL), yesterday AS (
    SELECT date + 1 AS date, repo_name, rank AS previous_rank, health_flag AS previous_flag
    FROM today
)
SELECT date, repo_name, rank, previous_rank, health_flag, previous_flag,
    CASE WHEN previous_rank IS NULL THEN 'entered' WHEN rank IS NULL THEN 'left'
        WHEN rank < previous_rank THEN 'up' WHEN rank > previous_rank THEN 'down'
        ELSE 'same' END AS movement
FROM today FULL JOIN yesterday USING (date, repo_name)
WHERE date IN (SELECT date FROM today INTERSECT SELECT date FROM yesterday)
"""

REPO_SCORECARD = f"""
WITH health AS (
    SELECT repo_name, year, month, count(*) AS ranked_days, min(rank) AS best_rank,
        avg(health_score) AS mean_health_score, count(*) FILTER (health_flag = 'risky') AS risky
    FROM ({REPO_HEALTH}) GROUP BY ALL
), branch_use AS (
    SELECT repo_name, year, month, count(DISTINCT branch) AS branches,
        count(*) FILTER (activity_flag = 'active') AS active
    FROM ({BRANCH_ACTIVITY}) GROUP BY ALL
), people AS (
    SELECT repo_name, year, month, count(*) AS contributors,
        count(*) FILTER (consistency_level = 'high') AS high
    FROM ({CONTRIBUTOR_CONSISTENCY}) GROUP BY ALL
)
SELECT repo_name, year, month, coalesce(ranked_days, 0) AS ranked_days, best_rank,
    mean_health_score, coalesce(risky, 0) AS risky_days, coalesce(branches, 0) AS branches,
    coalesce(active, 0) AS active_branch_days, coalesce(contributors, 0) AS contributors,
    coalesce(high, 0) AS high_contributors
FROM health
FULL JOIN branch_use USING (repo_name, year, month)
FULL JOIN people USING (repo_name, year, month)
WHERE repo_name IS NOT NULL AND year IS NOT NULL
"""

ACTIVITY_ROLLUP = f"""
SELECT CASE grouping(repo_owner, repo_name) WHEN 0 THEN 'repo' WHEN 1 THEN 'owner' ELSE 'all' END
        AS level,
    month_start, repo_owner, repo_name, count(*) AS commit_count,
    count(DISTINCT event_id) AS push_count, count(DISTINCT author_name) AS contributor_count,
    count(DISTINCT date) AS active_days
FROM (SELECT *, date_trunc('month', date)::DATE AS month_start FROM {DATED_REPO_ROWS})
WHERE repo_owner IS NOT NULL
GROUP BY month_start, ROLLUP (repo_owner, repo_name)
"""

ACTIVITY_SPIKES = f"""
WITH days AS (
    SELECT repo_name, date, count(*) AS commit_count, count(DISTINCT author_name) AS people
    FROM {DATED_REPO_ROWS} GROUP BY ALL
)
SELECT repo_name, date, commit_count, prior_commits,
    commit_count * 14 / nullif(prior_commits, 0) AS lift, people AS contributor_count
FROM (
    SELECT *, (
        SELECT coalesce(sum(p.commit_count), 0)::BIGINT FROM days p
        WHERE p.repo_name = d.repo_name AND p.date BETWEEN d.date - 14 AND d.date - 1
    ) AS prior_commits
    FROM days d
)
WHERE commit_count >= 10 AND commit_count * 14 >= 5 * prior_commits
"""

BUS_FACTOR = f"""
WITH people AS (
    SELECT repo_name, author_name, count(*) AS commits,
        row_number() OVER busiest_first AS place,
        sum(count(*)) OVER busiest_first AS so_far,
        sum(count(*)) OVER (PARTITION BY repo_name) AS total
    FROM {HUMAN_ROWS} WHERE repo_name IS NOT NULL
    GROUP BY repo_name, author_name
    WINDOW busiest_first AS (PARTITION BY repo_name ORDER BY count(*) DESC, author_name)
)
SELECT repo_name, sum(commits)::BIGINT AS commit_count, count(*) AS contributor_count,
    min(place) FILTER (2 * so_far > total) AS bus_factor,
    arg_min(author_name, place) AS top_contributor, max(commits) / sum(commits) AS top_share
FROM people GROUP BY ALL
"""

BRANCH_SPREAD = f"""
WITH used AS (
    SELECT *, date_trunc('month', date)::DATE AS month_start FROM {DATED_REPO_ROWS}
    WHERE ref <> 'unknown' AND ref NOT LIKE 'refs/tags/%'
), shares AS (
    SELECT repo_name, month_start, ref, count(*) AS commits,
        count(*) / sum(count(*)) OVER (PARTITION BY repo_name, month_start) AS share
    FROM used GROUP BY repo_name, month_start, ref
), roaming AS (
    SELECT repo_name, month_start FROM used
    GROUP BY repo_name, month_start, author_name HAVING count(DISTINCT ref) > 1
)
SELECT repo_name, month_start, sum(commits)::BIGINT AS commit_count, count(*) AS branch_count,
    first(ref ORDER BY commits DESC, ref) AS top_branch, max(share) AS top_share,
    1 / sum(share * share) AS effective_branches,
    (SELECT count(*) FROM roaming r
        WHERE r.repo_name = s.repo_name AND r.month_start = s.month_start)
        AS multi_branch_contributors
FROM shares s GROUP BY repo_name, month_start
"""

CONSISTENCY_TRANSITIONS = f"""
WITH now AS (
    SELECT repo_name, author_name, author_email, date_trunc('month', date)::DATE AS month_start,
        count(DISTINCT date) AS active_days, {CONSISTENCY_LEVEL} AS level
    FROM {DATED_REPO_ROWS} GROUP BY 1, 2, 3, 4
), earlier AS (
    SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM now
)
SELECT month_start, coalesce(earlier.level, 'absent') AS from_level,
    coalesce(now.level, 'absent') AS to_level, count(*) AS contributors
FROM now FULL JOIN earlier USING (repo_name, author_name, author_email, month_start)
WHERE month_start IN (SELECT month_start FROM now INTERSECT SELECT month_start FROM earlier)
GROUP BY ALL
"""

CONTRIBUTOR_STREAKS = f"""
WITH days AS (
    SELECT *, date - lag(date) OVER (PARTITION BY author_name, author_email ORDER BY date) - 1
        AS pause
    FROM (SELECT DISTINCT author_name, author_email, date FROM {HUMAN_ROWS} WHERE date IS NOT NULL)
), streaks AS (
    SELECT author_name, author_email, min(date) AS first_day, count(*) AS length,
        max(pause) AS pause
    FROM (
        SELECT *, count(*) FILTER (pause > 0)
            OVER (PARTITION BY author_name, author_email ORDER BY date) AS streak
        FROM days
    )
    GROUP BY author_name, author_email, streak
)
SELECT author_name AS contributor, author_email AS contributor_email,
    sum(length)::BIGINT AS active_days, count(*) AS streak_count, max(length) AS longest_streak,
    first(first_day ORDER BY length DESC, first_day) AS streak_start,
    coalesce(max(pause), 0) AS longest_pause
FROM streaks GROUP BY ALL
"""

CONTRIBUTOR_RETENTION = f"""
WITH weeks AS (
    SELECT DISTINCT author_email, date_trunc('week', date)::DATE AS week FROM {ROWS_WITH_EMAIL}
), members AS (
    SELECT author_email, cohort_week,
        unnest(generate_series(0, ((SELECT max(week) FROM weeks) - cohort_week) // 7))::INT
            AS week_offset
    FROM (SELECT author_email, min(week) AS cohort_week FROM weeks GROUP BY ALL)
)
SELECT cohort_week, week_offset, count(*) AS cohort_size, count(week) AS active,
    count(week) / count(*) AS retention
FROM members m
LEFT JOIN weeks w ON w.author_email = m.author_email AND week = cohort_week + 7 * week_offset
GROUP BY ALL
"""

CONTRIBUTOR_TURNOVER = f"""
WITH now AS (
    SELECT *, week_start = min(week_start) OVER (PARTITION BY repo_name, author_name) AS is_first
    FROM (
        SELECT DISTINCT repo_name, author_name, date_trunc('week', date)::DATE AS week_start
        FROM {DATED_REPO_ROWS}
    )
), earlier AS (
    SELECT repo_name, author_name, week_start + 7 AS week_start, true AS was_active FROM now
)
SELECT repo_name, week_start,
    count(*) FILTER (is_first) AS joined,
    count(*) FILTER (NOT is_first AND was_active) AS retained,
    count(*) FILTER (NOT is_first AND was_active IS NULL) AS returned,
    count(*) FILTER (is_first IS NULL) AS lost
FROM now FULL JOIN earlier USING (repo_name, author_name, week_start)
WHERE week_start <= (SELECT max(week_start) FROM now)
GROUP BY ALL
"""

AUTOMATION_SHARE = f"""
SELECT repo_name, date_trunc('month', date)::DATE AS month_start, count(*) AS commit_count,
    count(*) FILTER (NOT human) AS automated_count,
    automated_count / commit_count AS automated_share,
    count(DISTINCT author_name) FILTER (NOT human) AS automated_authors,
    count(DISTINCT date) - count(DISTINCT date) FILTER (human) AS automated_only_days
FROM (SELECT *, created_at::DATE AS date, {IS_HUMAN} AS human FROM silver_commits)
WHERE repo_name IS NOT NULL AND date IS NOT NULL
GROUP BY 1, 2
"""

BOT_FILTER_AUDIT = f"""
SELECT author_name, author_email,
    CASE WHEN NOT {IS_HUMAN} AND app_commits = 0 THEN 'dropped_without_app'
        WHEN {IS_HUMAN} AND app_commits > commit_count / 2 THEN 'kept_despite_app' END AS verdict,
    commit_count, app_commits, repo_count
FROM (
    SELECT author_name, author_email, count(*) AS commit_count,
        count(*) FILTER (ends_with(actor_login, '[bot]')) AS app_commits,
        count(DISTINCT repo_name) AS repo_count
    FROM silver_commits GROUP BY ALL
)
WHERE verdict IS NOT NULL
"""

COMMIT_MESSAGE_PROFILE = f"""
SELECT date, is_human, commit_count, commit_count - n AS missing_count,
    list_avg(lengths) AS mean_length, lengths[(n + 1) // 2] AS median_length,
    lengths[(95 * n + 99) // 100] AS p95_length, lengths[n] AS max_length
FROM (
    SELECT created_at::DATE AS date, {IS_HUMAN} AS is_human, count(*) AS commit_count,
        list(commit_message_length ORDER BY commit_message_length)
            FILTER (commit_message NOT IN ('No message', '')) AS lengths,
        coalesce(len(lengths), 0) AS n
    FROM silver_commits WHERE created_at IS NOT NULL GROUP BY 1, 2
)
"""
