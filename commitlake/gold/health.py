"""Repository health: each day's top multi-contributor repositories, scored against daily maxima."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.functions.time import date_parts
from commitlake.gold.activity import repo_days
from commitlake.operators.ranking import top_n_per_group
from commitlake.schemas import (
    DAY_PARTITION_COLUMNS,
    DATE,
    DOUBLE,
    INT,
    LONG,
    STRING,
    record,
)
from commitlake.sources.tables import TableLayout

TOP_REPOS = 50

# Health score weights and health flag thresholds.
COMMIT_WEIGHT = 0.6
CONTRIBUTOR_WEIGHT = 0.4
RISKY_MAX_CONTRIBUTORS = 2
HEALTHY_CONTRIBUTOR_THRESHOLD = 5
HEALTHY_SCORE_THRESHOLD = 75

REPO_HEALTH = TableLayout(
    record(
        repo_name=STRING,
        date=DATE,
        rank=INT,
        max_commits=LONG,
        commit_count=LONG,
        contributor_count=LONG,
        normalized_commit_count=DOUBLE,
        normalized_contributor_count=DOUBLE,
        health_score=DOUBLE,
        health_flag=STRING,
        year=INT,
        month=INT,
        day=INT,
    ),
    DAY_PARTITION_COLUMNS,
    small_partitions=True,
)

_SCORE_COLUMNS = (
    "normalized_commit_count",
    "normalized_contributor_count",
    "health_score",
)


def repo_health(activity: DataFrame, top_n: int = TOP_REPOS) -> DataFrame:
    """Build the repository health table."""
    return compute_health_from_counts(repo_days(activity), top_n)


def compute_health_from_counts(counts: DataFrame, top_n: int = TOP_REPOS) -> DataFrame:
    """Build the health table from `repo_days`, rounding scores to two decimals after flagging."""
    ranked = rank_health(counts, top_n)
    rounded = ranked.withColumns(
        {**{name: F.round(name, 2) for name in _SCORE_COLUMNS}, **date_parts()}
    )
    return rounded.select(*REPO_HEALTH.schema.names)


def rank_health(counts: DataFrame, top_n: int = TOP_REPOS) -> DataFrame:
    """Rank, score and flag repositories per date from `commit_count` and `contributor_count`.

    Single-contributor repositories are not ranked but count towards the daily maxima. Ranking
    does not depend on the score, so it runs first and only the top rows are joined to the maxima.
    """
    daily_maxima = counts.groupBy("date").agg(
        F.max("commit_count").alias("max_commits"),
        F.max("contributor_count").alias("max_contributors"),
    )
    commit_pct = _percent("commit_count", "max_commits")
    contributor_pct = _percent("contributor_count", "max_contributors")
    score = commit_pct * COMMIT_WEIGHT + contributor_pct * CONTRIBUTOR_WEIGHT
    ranked = get_top_repos_per_date(
        counts.filter(F.col("contributor_count") > 1), top_n
    )
    return ranked.join(daily_maxima, "date").withColumns(
        {
            **dict(zip(_SCORE_COLUMNS, (commit_pct, contributor_pct, score))),
            "health_flag": _classify_health(score),
        }
    )


def get_top_repos_per_date(counts: DataFrame, top_n: int) -> DataFrame:
    """Return each date's top repositories by commit count with their `rank`, breaking ties by name."""
    return top_n_per_group(
        counts, ["date"], [F.desc("commit_count"), "repo_name"], top_n
    )


def _percent(numerator: str, denominator: str) -> Column:
    return F.col(numerator) / F.col(denominator) * 100


def _classify_health(score: Column) -> Column:
    contributor_count = F.col("contributor_count")
    is_healthy = (contributor_count > HEALTHY_CONTRIBUTOR_THRESHOLD) & (
        score > HEALTHY_SCORE_THRESHOLD
    )
    return (
        F.when(contributor_count <= RISKY_MAX_CONTRIBUTORS, "risky")
        .when(is_healthy, "healthy")
        .otherwise("moderate")
    )
