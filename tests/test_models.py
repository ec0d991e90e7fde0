"""Test that the models beat simple baselines on held-out data, without data leakage."""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from commitlake.functions.sql import ROWS_WITH_EMAIL, DATED_REPO_ROWS
from commitlake.functions.time import start_of_day
from commitlake.gold.activity import filter_human_activity
from commitlake.graph.network import Network
from commitlake.models import (
    anomalies,
    automation,
    outlook,
    queries,
    recommendations,
    segments,
)
from commitlake.schemas import LABEL_SCHEMA
from commitlake.sources import datasets
from tests.building import EDGE_SCHEMA, at, commit, make_df
from tests.comparing import assert_tables_equal, collect_sorted_rows, run_sql


def compute_roc_auc(labelled_scores: list[tuple[bool, float]]) -> float:
    positive, negative = (
        np.array([score for label, score in labelled_scores if label is target])
        for target in (True, False)
    )
    return float(np.mean(np.sign(positive[:, None] - negative) + 1) / 2)


def test_automation_classifier_has_high_auc_on_held_out_accounts(
    spark, large_sample_data
):
    scored_df = queries.automation_classifier(spark, large_sample_data)
    assert (
        compute_roc_auc(
            collect_sorted_rows(
                scored_df.filter("split = 'test'"), "is_automated", "score"
            )
        )
        > 0.85
    )
    expected_sql = """
    SELECT actor_id, count(*) AS commit_count,
        CASE WHEN reviewed_on IS NULL THEN 'unlabelled'
            WHEN reviewed_on < DATE '2025-02-01' THEN 'train' ELSE 'test' END AS split,
        is_automated
    FROM silver_commits LEFT JOIN account_labels USING (actor_id)
    WHERE actor_id IS NOT NULL GROUP BY ALL
    """
    assert_tables_equal(
        scored_df.drop("score"), run_sql(expected_sql, large_sample_data)
    )


def test_held_out_labels_do_not_leak_into_scores(spark, awkward_data):
    commits_df = datasets.commits(spark, awkward_data)
    cutoff = queries.TEST_LABELS_FROM
    labels_df = datasets.account_labels(spark, awkward_data)
    flipped_label = F.col("is_automated") != (F.col("reviewed_on") >= cutoff)
    original_scores, flipped_label_scores = (
        collect_sorted_rows(
            automation.classify_accounts(commits_df, df, cutoff), "actor_id", "score"
        )
        for df in (labels_df, labels_df.withColumn("is_automated", flipped_label))
    )
    assert original_scores == flipped_label_scores
    assert len({score for _, score in original_scores}) > 1 and all(
        0 <= score <= 1 for _, score in original_scores
    )


def test_features_are_invariant_to_remapped_ids_and_hashes(spark, awkward_data):
    commits_df = datasets.commits(spark, awkward_data)
    hashed_columns = {
        name: F.md5(name) for name in ("commit_sha", "repo_name", "ref", "author_name")
    }
    remapped_df = commits_df.withColumns(
        {"event_id": F.col("event_id") + 1, **hashed_columns}
    )
    assert_tables_equal(
        automation.build_account_features(remapped_df),
        automation.build_account_features(commits_df),
    )


def test_training_cutoffs_span_history_and_skip_gaps():
    loaded_days = {*range(0, 70), *range(140, 210)} - {10}
    assert outlook.get_training_cutoffs(loaded_days, 210, 7) == [
        35,
        42,
        49,
        56,
        175,
        182,
        189,
        196,
        203,
    ]
    assert outlook.get_training_cutoffs(loaded_days, 210, 21) == [35, 42, 175, 182, 189]
    assert outlook.get_training_cutoffs(set(range(20)), 20, 7) == [13]
    assert outlook.get_training_cutoffs(set(), 20, 7) == []


@pytest.mark.parametrize(
    ("labels", "rate"), [([], 0.5), ([(1, True, dt.date(2025, 1, 1))], 2 / 3)]
)
def test_classifier_falls_back_to_base_rate_when_a_class_is_missing(
    spark, labels, rate
):
    commits_df = make_df(
        spark, [commit(actor_id=1), commit(None, actor_id=2, repo_name=None)]
    )
    scored_df = automation.classify_accounts(
        commits_df, make_df(spark, labels, LABEL_SCHEMA), dt.date(2025, 2, 1)
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([rate, rate])


def test_churn_model_beats_active_days_baseline(spark, large_sample_data):
    scored_df = queries.contributor_churn_model(spark, large_sample_data)
    baseline_auc = compute_roc_auc(
        [
            (churned, -days)
            for churned, days in collect_sorted_rows(
                scored_df, "churned", "active_days"
            )
        ]
    )
    assert compute_roc_auc(collect_sorted_rows(scored_df, "churned", "score")) > max(
        baseline_auc, 0.7
    )
    expected_sql = f"""
    SELECT author_email, count(DISTINCT date) FILTER (days < 0) AS active_days,
        max(days) < 0 AS churned
    FROM (SELECT *, date - DATE '2024-12-30' AS days FROM {ROWS_WITH_EMAIL})
    WHERE days BETWEEN -21 AND 20 GROUP BY ALL HAVING active_days > 0
    """
    assert_tables_equal(
        scored_df.drop("score"), run_sql(expected_sql, large_sample_data)
    )


def test_forecast_beats_naive_last_week_baseline(spark, large_sample_data):
    result_df = queries.repo_activity_forecast(spark, large_sample_data)
    last_week, actual, forecast = np.log1p(
        collect_sorted_rows(result_df.drop("repo_name"))
    ).T
    assert forecast.min() >= 0
    assert np.linalg.norm(forecast - actual) < 0.85 * np.linalg.norm(last_week - actual)
    expected_sql = f"""
    SELECT repo_name, count(*) FILTER (days BETWEEN -7 AND -1) AS last_week,
        count(*) FILTER (days >= 0) AS actual
    FROM (SELECT *, date - DATE '2025-01-13' AS days FROM {DATED_REPO_ROWS})
    WHERE days BETWEEN -28 AND 6 GROUP BY ALL HAVING min(days) < 0
    """
    assert_tables_equal(
        result_df.drop("forecast"), run_sql(expected_sql, large_sample_data)
    )


@pytest.mark.parametrize(
    ("predict", "outcome"),
    [(outlook.contributor_churn, "churned"), (outlook.commit_forecast, "actual")],
)
def test_rows_at_or_after_cutoff_do_not_leak_into_predictions(
    spark, sample_data, predict, outcome
):
    activity_df = filter_human_activity(datasets.commits(spark, sample_data))
    cutoff = dt.date(2024, 12, 30)
    pre_cutoff_df = activity_df.filter(F.col("created_at") < start_of_day(cutoff))
    full_predictions, pre_cutoff_predictions = (
        collect_sorted_rows(predict(df, cutoff).drop(outcome))
        for df in (activity_df, pre_cutoff_df)
    )
    assert full_predictions == pre_cutoff_predictions


def test_segments_form_compact_non_empty_clusters(spark, sample_data):
    result_df = queries.repo_segments(spark, sample_data)
    expected_sql = f"""
    SELECT repo_name, count(*) AS commit_count, count(DISTINCT author_name) AS contributor_count,
        count(DISTINCT ref) AS branch_count, count(DISTINCT date) AS active_days
    FROM {DATED_REPO_ROWS} GROUP BY ALL
    """
    assert_tables_equal(result_df.drop("segment"), run_sql(expected_sql, sample_data))
    matrix = np.array(collect_sorted_rows(result_df.drop("repo_name")))
    features, segment_ids = np.log(matrix[:, :4]), matrix[:, 4]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segment_ids) == set(range(5))
    centroids = np.array(
        [features[segment_ids == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    nearest_centroid = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert np.mean(nearest_centroid == segment_ids) >= 0.95
    assert np.sum((features - centroids[segment_ids]) ** 2) <= 0.25 * np.sum(
        features**2
    )


def test_identical_repositories_share_one_segment(spark):
    rows = [commit(repo_name=name) for name in "abcdefg" for _ in range(3)]
    result_df = segments.segment_repos(filter_human_activity(make_df(spark, rows)))
    assert collect_sorted_rows(result_df, "segment") == [(0,)] * 7


def test_recommendations_beat_popularity_baseline(spark, large_sample_data):
    interactions_sql = """
    SELECT actor_id, repo_name, min(created_at) < TIMESTAMPTZ '2024-12-30 00:00:00+00'
    FROM silver_commits
    WHERE actor_id IS NOT NULL AND repo_name IS NOT NULL AND created_at IS NOT NULL
      AND NOT ends_with(actor_login, '[bot]')
    GROUP BY ALL
    """
    interactions = collect_sorted_rows(run_sql(interactions_sql, large_sample_data))
    known, held_out = (
        {row[:2] for row in interactions if row[2] is before_cutoff}
        for before_cutoff in (True, False)
    )
    popular_repos = [
        repo for repo, _ in Counter(sorted(repo for _, repo in known)).most_common(40)
    ]
    baseline = {
        (account, repo)
        for account, _ in known
        for repo in [repo for repo in popular_repos if (account, repo) not in known][
            :10
        ]
    }
    result_df = queries.repo_recommendations(spark, large_sample_data)
    recommended = set(collect_sorted_rows(result_df, "actor_id", "repo_name"))
    assert len(recommended) == len(baseline) and not recommended & known
    assert len(recommended & held_out) > 3 * len(baseline & held_out)


def test_recommends_up_to_ten_unseen_repos_per_account(spark):
    repos = [f"o{i % 3}/r{i}" for i in range(30)]
    repos_by_account = {1: repos, 2: repos[:26], 3: repos[:20], 4: repos[-1:]}
    edges = [
        (account, repo)
        for account in repos_by_account
        for repo in repos_by_account[account]
    ]
    recs_by_account = defaultdict(list)
    for account, *row in collect_sorted_rows(
        recommendations.recommend(Network.of(make_df(spark, edges, EDGE_SCHEMA)))
    ):
        recs_by_account[account].append(row)
    assert {account: len(rows) for account, rows in recs_by_account.items()} == {
        2: 4,
        3: 10,
        4: 10,
    }
    for account, rows in recs_by_account.items():
        ranks, repo_names, scores = map(list, zip(*rows))
        assert ranks == list(range(1, len(rows) + 1)) and scores == sorted(
            scores, reverse=True
        )
        assert len(set(repo_names) - set(repos_by_account[account])) == len(rows)


def test_known_interactions_include_only_human_pushes_before_cutoff(spark):
    rows = [
        commit(actor_id=1),
        commit("2025-01-11", actor_id=2),
        commit(None, actor_id=3),
    ]
    rows += [
        commit(actor_id=4, actor_login="helper[bot]"),
        commit(actor_id=5, actor_login=None),
    ]
    interactions_df = recommendations.get_known_interactions(
        make_df(spark, rows), at("2025-01-11")
    )
    assert collect_sorted_rows(interactions_df) == [(1, "acme/app")]


def test_flags_injected_anomalies_with_few_false_positives(spark, sample_data):
    # Inject three synthetic repositories, one for each abuse pattern.
    messages = ["word " * length for length in range(1, 301)]
    injected_rows = [
        commit(repo_name="planted/flood", commit_message=message)
        for message in messages
    ]
    injected_rows += [
        commit(
            repo_name="planted/farming",
            actor_id=i,
            author_name=f"p{i}",
            commit_message=f"v{i}",
        )
        for i in range(40)
    ]
    injected_rows += [
        commit(
            repo_name="planted/padded_authors",
            author_name=f"p{i}",
            commit_message=messages[i],
        )
        for i in range(40)
    ]
    commits_df = datasets.commits(spark, sample_data).unionByName(
        make_df(spark, injected_rows)
    )
    repo_days = anomalies.activity_anomalies(
        filter_human_activity(commits_df)
    ).collect()
    injected_results = {
        row.repo_name: row for row in repo_days if row.repo_name.startswith("planted/")
    }
    assert sorted(injected_results) == sorted(
        f"planted/{reason}" for reason in anomalies.ANOMALY_PATTERNS
    )
    assert all(
        name == f"planted/{row.reason}" for name, row in injected_results.items()
    )
    assert injected_results["planted/flood"].score_deflation > 5
    assert sum(row.is_anomaly for row in repo_days) < 0.01 * len(repo_days)
    assert {row.score_deflation for row in repo_days if not row.is_anomaly} == {1.0}
