"""DuckDB reference implementations of the graph queries expressible in SQL, used by the tests."""

ACCOUNT_REPO_EDGES = """
SELECT DISTINCT actor_id, repo_name FROM silver_commits
ANTI JOIN (FROM silver_commits WHERE ends_with(actor_login, '[bot]')) USING (actor_id)
WHERE actor_id IS NOT NULL AND repo_name IS NOT NULL
"""

RELATED_REPOS = f"""
WITH links AS (SELECT *, count(*) OVER (PARTITION BY repo_name) AS size FROM ({ACCOUNT_REPO_EDGES})),
pairs AS (
    SELECT a.repo_name, b.repo_name AS related_repo, count(*) AS shared_accounts,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM links a JOIN links b ON a.actor_id = b.actor_id AND a.repo_name <> b.repo_name
    GROUP BY a.repo_name, b.repo_name, a.size, b.size
    HAVING count(*) >= 2
)
SELECT repo_name,
    row_number() OVER (PARTITION BY repo_name ORDER BY similarity DESC, related_repo)::INT AS rank,
    related_repo, shared_accounts, similarity
FROM pairs QUALIFY rank <= 5
"""

_GRAPH_CTES = f"""
links AS (SELECT 'a' || actor_id AS a, 'r' || repo_name AS b FROM ({ACCOUNT_REPO_EDGES})),
arcs AS (FROM links UNION ALL SELECT b, a FROM links),
nodes AS (SELECT a AS node, count(*) AS degree, count(*) OVER () AS n FROM arcs GROUP BY a)
"""

REPO_INFLUENCE = f"""
WITH RECURSIVE {_GRAPH_CTES}, ranks AS (
    SELECT 0 AS step, node, degree, n, 1 / n AS influence FROM nodes
    UNION ALL
    SELECT step + 1, b, count(*), n, 0.15 / n + 0.85 * sum(influence / degree)
    FROM ranks JOIN arcs ON node = a WHERE step < 20 GROUP BY step, b, n
)
SELECT node[2:] AS repo_name, degree AS account_count, influence
FROM ranks WHERE step = 20 AND node LIKE 'r%'
"""

COLLABORATION_DISTANCE = f"""
WITH RECURSIVE {_GRAPH_CTES}, source AS (
    SELECT node FROM nodes WHERE node LIKE 'r%' ORDER BY degree DESC, node LIMIT 1
), reached(node, hops) USING KEY (node) AS (
    SELECT node, 0 FROM source
    UNION ALL
    SELECT DISTINCT b, hops + 1 FROM reached JOIN arcs ON node = a
    WHERE b NOT IN (SELECT node FROM recurring.reached)
)
SELECT node[2:] AS repo_name, (SELECT node[2:] FROM source) AS source_repo, hops // 2 AS distance
FROM nodes LEFT JOIN reached USING (node) WHERE node LIKE 'r%'
"""

_CONNECTED_COMPONENTS_CTE = """
labels(node, least) USING KEY (node) AS (
    SELECT DISTINCT node, node FROM holdings
    UNION ALL
    SELECT theirs.node, min(offers.least)
    FROM (
        SELECT value, min(least) AS least FROM labels JOIN holdings USING (node) GROUP BY ALL
    ) offers
    JOIN holdings theirs USING (value)
    JOIN recurring.labels known ON known.node = theirs.node AND offers.least < known.least
    GROUP BY ALL
)
"""

CONTRIBUTOR_IDENTITIES = f"""
WITH RECURSIVE aliases AS (
    SELECT author_name, author_email, count(*) AS commits,
        row_number() OVER (ORDER BY author_email, author_name) AS node
    FROM silver_commits GROUP BY author_name, author_email
), holdings AS (
    SELECT node, field || lower(text) AS value
    FROM (UNPIVOT aliases ON author_name, author_email INTO NAME field VALUE text)
    WHERE lower(text) NOT IN ('unknown', 'root', '')
), {_CONNECTED_COMPONENTS_CTE}
SELECT author_name, author_email,
    arg_min(author_name, node) OVER person AS identity_name,
    arg_min(author_email, node) OVER person AS identity_email,
    count(*) OVER person AS alias_count, (sum(commits) OVER person)::BIGINT AS identity_commits
FROM aliases LEFT JOIN labels USING (node)
WINDOW person AS (PARTITION BY coalesce(least, node))
"""

FORK_FAMILIES = f"""
WITH RECURSIVE holdings AS (
    SELECT DISTINCT repo_name AS node, commit_sha AS value FROM silver_commits WHERE repo_name <> ''
), {_CONNECTED_COMPONENTS_CTE}, families AS (
    SELECT least, count(DISTINCT node) AS family_size, count(DISTINCT value) AS family_commits
    FROM labels JOIN holdings USING (node) GROUP BY ALL
)
SELECT node AS repo_name, least AS family, family_size, family_commits
FROM labels JOIN families USING (least)
"""
