"""Segment repositories by activity using k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.gold.activity import aggregate_activity
from commitlake.models.linear import feature_vector
from commitlake.operators.filters import filter_not_null
from commitlake.sources.scratch import materialize

METRIC_COLUMNS = ("commit_count", "contributor_count", "branch_count", "active_days")
_SCALED_COLUMNS = tuple(f"scaled_{metric}" for metric in METRIC_COLUMNS)
_SEEDS = range(5)


def segment_repos(activity: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each repository's metrics and `segment`, numbered from least to most active.

    The features are the log-transformed, standardized metrics. Many repositories have identical
    features, so the model is trained on the distinct points, weighted by repository count.
    """
    valid_activity = filter_not_null(activity, "repo_name", "date")
    distinct_cols = ("author_name", "ref", "date")
    repos = materialize(
        aggregate_activity(valid_activity, "repo_name", *distinct_cols)
        .groupBy("repo_name")
        .agg(F.sum("commits"), *map(F.count_distinct, distinct_cols))
        .toDF("repo_name", *METRIC_COLUMNS),
        "repos",
    )
    features = _standardized_logs(repos)
    points = materialize(
        repos.groupBy(*METRIC_COLUMNS).count().withColumns(features), "points"
    )
    segment = _nearest_centroid(_fit_centroids(points, num_segments)).alias("segment")
    return repos.withColumns(features).select(*repos.columns, segment)


def _standardized_logs(repos: DataFrame) -> dict[str, Column]:
    log_metrics = [F.log(metric) for metric in METRIC_COLUMNS]
    stats = repos.agg(
        *(F.array(F.avg(expr), F.stddev_pop(expr)) for expr in log_metrics)
    ).first()
    return {
        name: (expr - mean) / stddev if stddev else F.lit(0.0)
        for name, expr, (mean, stddev) in zip(_SCALED_COLUMNS, log_metrics, stats)
    }


def _fit_centroids(points: DataFrame, num_segments: int) -> list[list[float]]:
    """Fit k-means and return sorted centroids, retrying with a new seed if a cluster is empty."""
    sample_rows = points.select(*_SCALED_COLUMNS).take(num_segments + 1)
    if len(sample_rows) <= num_segments:
        return sorted(map(list, sample_rows)) or [[0.0] * len(_SCALED_COLUMNS)]
    train_df = points.select(feature_vector(_SCALED_COLUMNS), "count")
    for seed in _SEEDS:
        estimator = KMeans(
            k=num_segments, weightCol="count", maxIter=100, tol=0.01, seed=seed
        )
        model = estimator.fit(train_df)
        if 0 not in model.summary.clusterSizes[: len(model.clusterCenters())]:
            break
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    distances = F.array(
        *(
            sum(
                (F.col(name) - coord) ** 2
                for name, coord in zip(_SCALED_COLUMNS, centroid)
            )
            for centroid in centroids
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
