"""Tests for text statistics, robust covariance estimation and quality filtering."""

import math

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from commitlake.llm import mcd, quality, queries, sql
from commitlake.schemas import DOUBLE, STRING, record
from tests.building import make_df
from tests.comparing import assert_tables_equal, collect_sorted_rows
from tests.llm.corpora import (
    run_corpus_sql,
    documents,
    make_edge_case_rows,
    generate_text,
)


def compute_exact_mcd(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute a 2D reference MCD fit: concentration steps on exact subsets, then reweighting."""

    def estimate(subset, coverage):
        consistency_factor = coverage / mcd.chi_square_cdf(
            mcd.chi_square_quantile(coverage, 2), 4
        )
        return subset.mean(axis=0), consistency_factor * np.cov(subset.T, bias=True)

    def squared_mahalanobis(centre, covariance):
        return ((points - centre) @ np.linalg.inv(covariance) * (points - centre)).sum(
            axis=1
        )

    fitted = np.median(points, axis=0), np.eye(2)
    for _ in range(30):
        nearest = squared_mahalanobis(*fitted).argsort()[
            : math.ceil(0.75 * len(points))
        ]
        fitted = estimate(points[nearest], 0.75)
    return estimate(
        points[squared_mahalanobis(*fitted) <= mcd.chi_square_quantile(0.975, 2)], 0.975
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("", (0, 0, 0, 0, 0)),
        ("é😀\u00a0x <b>\x1c\v#", (3, 9, 3, 0, 0)),
        ("a\n \na\n \na \na", (4, 4, 0, 2, 0)),
        ("x " * 8, (8, 8, 0, 0, 0)),
        ("x " * 9, (9, 9, 0, 0, 9)),
        ("a b c d e f g h - a b c d e f g h a b c d e f g", (24, 24, 0, 0, 16)),
    ],
)
def test_text_statistics_match_hand_computed_values(text, expected):
    assert quality.text_statistics(text.encode())[:5] == expected


def test_chi_square_quantiles_match_reference_values():
    actual = [
        mcd.chi_square_quantile(*case) for case in ((0.95, 1), (0.975, 6), (0.999, 7))
    ]
    assert actual == pytest.approx([3.841, 14.449, 24.322], abs=1e-3)


def test_mcd_is_robust_to_20_percent_clustered_outliers(spark):
    rng = np.random.default_rng(1)
    inliers = rng.multivariate_normal([5, -2], [[1, 0.9], [0.9, 1]], 1200)
    contaminated = np.vstack([inliers, rng.normal([8, -5], 0.2, (300, 2))])
    rows = [("tainted", point) for point in contaminated.tolist()] + [
        ("flat", [1.0, 2.0])
    ] * 3
    points = make_df(spark, rows, record(group=STRING, point=ArrayType(DOUBLE)))
    constant_fit, contaminated_fit = (
        mcd.fit_mcd(points, [0.001, 0.001]).orderBy("group").collect()
    )

    centre, covariance = compute_exact_mcd(contaminated)
    whitening = np.reshape(contaminated_fit.whitening, (2, 2))
    assert centre == pytest.approx([5, -2], abs=0.1)
    assert contaminated_fit.centre == pytest.approx(centre, abs=0.02)
    assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(covariance, abs=0.03)
    assert constant_fit.centre == pytest.approx([1, 2])


def test_evaluates_quality_per_group_and_handles_edge_cases(spark):
    def make_tabular_text(seed: int) -> str:
        return generate_text(seed).replace(" ", " | ")

    rows = [(n, generate_text(n), "xx", None) for n in range(200)] + [
        (200, make_tabular_text(0), "xx", None)
    ]
    rows += [(300 + n, make_tabular_text(n), "xx", "tables") for n in range(50)]
    rows += [
        (400, generate_text(0), "xx", "tables"),
        (401, generate_text(1), "yy", "rare"),
    ]
    rows += [(402, make_tabular_text(1), "yy", "rare"), *make_edge_case_rows()]
    evaluated = quality.evaluate_quality(documents(spark, rows))
    results = collect_sorted_rows(evaluated, "doc_id", "kept", "distance")
    assert len(results) == len(rows)
    rejected = [
        (doc_id, distance is None) for doc_id, kept, distance in results if not kept
    ]
    assert [doc_id for doc_id, base_failed in rejected if not base_failed] == [
        200,
        400,
        402,
    ]
    assert [doc_id for doc_id, base_failed in rejected if base_failed] == [
        None,
        901,
        902,
        903,
        904,
        905,
    ]


def test_empty_input_returns_no_rows(spark):
    assert quality.evaluate_quality(documents(spark, [])).isEmpty()


def test_quality_outliers_query_matches_reference_sql_and_labels(spark, sample_data):
    actual = queries.quality_outliers(spark, sample_data).toArrow()
    expected_stats = run_corpus_sql(sql.BASE_STATISTICS, sample_data)
    assert_tables_equal(actual.select(expected_stats.column_names), expected_stats)
    labels = dict(
        collect_sorted_rows(
            run_corpus_sql("SELECT doc_id, quality FROM labels", sample_data)
        )
    )
    results = collect_sorted_rows(actual, "doc_id", "base_failed", "kept")
    predictions = [
        (labels.get(doc_id), kept)
        for doc_id, base_failed, kept in results
        if not base_failed
    ]
    junk_pass_rate, clean_pass_rate = (
        np.mean([kept for label, kept in predictions if label == target])
        for target in (0, 1)
    )
    assert junk_pass_rate < 0.1 and clean_pass_rate > 0.99
