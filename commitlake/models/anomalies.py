"""Anomaly detection for inflated daily repository counts that distort the health ranking."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from commitlake.operators.filters import filter_not_null
from commitlake.sources.scratch import materialize

# (target, predictor) columns per anomaly type. A target far above its prediction is anomalous.
ANOMALY_PATTERNS = {
    "flood": ("commit_count", "contributor_count"),
    "farming": ("commit_count", "message_count"),
    "padded_authors": ("contributor_count", "account_count"),
}

# Prevents tiny residuals from scoring as outliers when nearly all days fit the regression exactly.
_MIN_STDDEV = 0.5


def activity_anomalies(activity: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Compute an anomaly score per repository and date, and flag scores above `threshold`.

    A log-log regression is fitted to each pattern's two counts. `anomaly_score` is the largest
    standardized residual, and `reason` names its pattern. Health scores are normalized by each
    date's busiest repository, so a top-ranked anomaly deflates all other scores. `score_deflation`
    is that factor, or 1 if there is no such effect.
    """
    daily_df = materialize(_aggregate_daily_counts(activity), "repo-days")
    regressions = daily_df.agg(
        *(_fit_log_regression(*count_cols) for count_cols in ANOMALY_PATTERNS.values())
    ).first()
    pattern_scores = (
        F.struct(
            _standardized_residual(*count_cols, regression).alias("score"),
            F.lit(reason).alias("reason"),
        )
        for (reason, count_cols), regression in zip(
            ANOMALY_PATTERNS.items(), regressions
        )
    )
    scored_df = daily_df.withColumn("worst", F.greatest(*pattern_scores))
    scored_df = scored_df.withColumn("is_anomaly", F.col("worst.score") > threshold)

    commit_count = F.col("commit_count")
    is_anomaly = F.col("is_anomaly")
    normal_max_df = scored_df.groupBy("date").agg(
        F.max(F.when(~is_anomaly, commit_count)).alias("top")
    )
    return scored_df.join(materialize(normal_max_df, "normal-tops"), "date").select(
        *daily_df.columns,
        F.col("worst.score").alias("anomaly_score"),
        is_anomaly,
        F.when(is_anomaly, F.col("worst.reason")).alias("reason"),
        F.greatest(commit_count / F.col("top"), F.lit(1.0)).alias("score_deflation"),
    )


def _aggregate_daily_counts(activity: DataFrame) -> DataFrame:
    """Aggregate counts by repository and date. Messages differing only in digits count as one."""
    template_hash = F.xxhash64(F.regexp_replace("commit_message", r"\d+", ""))
    return (
        filter_not_null(activity, "repo_name", "date")
        .groupBy("repo_name", "date")
        .agg(
            F.sum("commits").alias("commit_count"),
            F.count_distinct("author_name").alias("contributor_count"),
            F.count_distinct(F.struct("actor_id")).alias("account_count"),
            F.count_distinct(template_hash).alias("message_count"),
        )
    )


def _fit_log_regression(target_col: str, predictor_col: str) -> Column:
    """Fit a log-log least-squares regression; `spread` is the residual standard deviation."""
    y, x = F.log(target_col), F.log(predictor_col)
    slope = F.zeroifnull(F.regr_slope(y, x))
    residual_variance = F.var_pop(y) - slope * F.covar_pop(y, x)
    return F.struct(
        slope.alias("slope"),
        (F.avg(y) - slope * F.avg(x)).alias("intercept"),
        F.sqrt(F.greatest(residual_variance, F.lit(_MIN_STDDEV**2))).alias("spread"),
    )


def _standardized_residual(
    target_col: str, predictor_col: str, regression: Row
) -> Column:
    """Return the target's log-scale regression residual, in standard deviations."""
    residual = (
        F.log(target_col)
        - F.log(predictor_col) * regression.slope
        - regression.intercept
    )
    return F.round(residual / regression.spread, 4)
