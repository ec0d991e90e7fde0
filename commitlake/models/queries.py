"""Entry points that run the models on the silver commit history."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from commitlake.functions.time import start_of_day
from commitlake.gold.activity import filter_human_activity
from commitlake.graph.network import Network
from commitlake.models import anomalies, automation, outlook, recommendations, segments
from commitlake.sources import datasets

# Data on or after these dates is held out for model evaluation.
TEST_LABELS_FROM = dt.date(2025, 2, 1)
CHURN_CUTOFF = dt.date(2024, 12, 30)
FORECAST_CUTOFF = dt.date(2025, 1, 13)
RECOMMENDATION_CUTOFF = dt.date(2024, 12, 30)


def automation_classifier(
    spark: SparkSession, data_dir: str, test_from: dt.date = TEST_LABELS_FROM
) -> DataFrame:
    """Estimate the probability that each account is automated, based on its behaviour.

    This detects bots with ordinary names, which the filter used for the gold tables misses.
    """
    labels = datasets.account_labels(spark, data_dir)
    return automation.classify_accounts(
        datasets.commits(spark, data_dir), labels, test_from
    )


def contributor_churn_model(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CHURN_CUTOFF
) -> DataFrame:
    """Estimate each recently active contributor's churn probability over the next three weeks."""
    return outlook.contributor_churn(
        filter_human_activity(datasets.commits(spark, data_dir)), cutoff
    )


def repo_activity_forecast(
    spark: SparkSession, data_dir: str, cutoff: dt.date = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast next week's human commits for each active repository."""
    return outlook.commit_forecast(
        filter_human_activity(datasets.commits(spark, data_dir)), cutoff
    )


def repo_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all repositories into five activity segments."""
    return segments.segment_repos(
        filter_human_activity(datasets.commits(spark, data_dir))
    )


def repo_recommendations(
    spark: SparkSession, data_dir: str, cutoff: dt.date = RECOMMENDATION_CUTOFF
) -> DataFrame:
    """Recommend ten repositories that each account is likely to contribute to next."""
    interactions = recommendations.get_known_interactions(
        datasets.commits(spark, data_dir), start_of_day(cutoff)
    )
    return recommendations.recommend(Network.of(interactions))


def activity_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each repository-day for activity spikes and commit farming that distort the ranking."""
    return anomalies.activity_anomalies(
        filter_human_activity(datasets.commits(spark, data_dir))
    )
