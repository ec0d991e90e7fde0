"""Per-group robust distances based on minimum covariance determinant (MCD) estimates.

A group's MCD estimate is the mean and covariance of the fixed-size subset of its points with the
smallest covariance determinant. It is fitted with concentration steps, or C-steps (Rousseeuw and
Van Driessen, 1999): select the points closest to the current estimate, then refit on them.

A group's points are never collected. Each step joins the points to their estimate and aggregates
their moments into narrow distance buckets (`shell`). A group's buckets, a few hundred rows, are
then summed in order of distance up to the target fraction, with a fractional weight for the last
one. Every step processes all points, without sampling.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.operators.joins import skew_aware_lookup
from commitlake.operators.ranking import top_n_per_group
from commitlake.sources.scratch import materialize
from commitlake.sources.shipping import ship_library

SUPPORT_FRACTION = 0.75
REWEIGHTING_LEVEL = 0.975
SHELLS_PER_DOUBLING = 16

# An estimate has converged once a step reduces its log-determinant by less than this.
TOLERANCE = 0.01

_ESTIMATE_KEY = ["group", "start"]
_ESTIMATE_SCHEMA = (
    "group string, start string, size long, centre array<double>, whitening array<double>, "
    "log_det double, gain double"
)


def fit_mcd(
    points: DataFrame, min_stddevs: Sequence[float], support: float = SUPPORT_FRACTION
) -> DataFrame:
    """Return the `size`, robust `centre` and row-major `whitening` matrix per `group` of `point`s.

    `min_stddevs` is the minimum standard deviation of each coordinate. The squares are added to the
    covariance diagonal to keep it nonsingular when a coordinate is constant. C-steps are run from
    both the mean and the median, and the result with the smaller determinant is selected. A final
    reweighting step refits on all inliers.
    """
    if not 0.5 <= support <= 1:
        raise ValueError("the support must be between a half and all of the points")
    estimates = materialize(_initial_estimates(points, min_stddevs), "estimates")
    points_per_start = points.withColumn("start", F.explode(F.lit(["mean", "median"])))
    is_improving = F.col("gain") > TOLERANCE
    while not (unconverged := estimates.filter(is_improving)).isEmpty():
        scored = with_mahalanobis_distance(
            points_per_start, unconverged, len(min_stddevs), _ESTIMATE_KEY
        )
        updated = _run_concentration_step(
            scored, min_stddevs, share=support, coverage=support
        )
        estimates = materialize(
            updated.unionByName(estimates.filter(~is_improving)), "estimates"
        )

    best = top_n_per_group(estimates, ["group"], ["log_det", "start"], 1, rank="rank")
    scored = with_mahalanobis_distance(
        points, materialize(best, "best-estimates"), len(min_stddevs)
    )
    is_inlier = F.col("distance") <= math.sqrt(
        chi_square_quantile(REWEIGHTING_LEVEL, len(min_stddevs))
    )
    reweighted = _run_concentration_step(
        scored.filter(is_inlier), min_stddevs, share=1, coverage=REWEIGHTING_LEVEL
    )
    return materialize(
        reweighted.select("group", "size", "centre", "whitening"), "estimates"
    )


def with_mahalanobis_distance(
    points: DataFrame,
    estimates: DataFrame,
    dimensions: int,
    join_keys: Sequence[str] = ("group",),
) -> DataFrame:
    """Inner-join points to their estimates and add the Mahalanobis `distance`."""
    whitened = (
        " + ".join(
            f"whitening[{row * dimensions + column}] * (point[{column}] - centre[{column}])"
            for column in range(row + 1)
        )
        for row in range(dimensions)
    )
    distance = F.sqrt(F.expr(" + ".join(f"pow({value}, 2)" for value in whitened)))
    return skew_aware_lookup(points, estimates, join_keys, "size").withColumn(
        "distance", distance
    )


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF at a positive value using the incomplete gamma series."""
    shape, half = dof / 2, value / 2
    log_terms = (
        (shape + k) * math.log(half) - half - math.lgamma(shape + k + 1)
        for k in range(400)
    )
    return math.fsum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert `chi_square_cdf` by bisection."""
    low, high = 0.0, 400.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _initial_estimates(points: DataFrame, min_stddevs: Sequence[float]) -> DataFrame:
    """Initialize each group twice: mean with empirical variances, median with `min_stddevs` only."""
    coordinates = [F.col("point")[index] for index in range(len(min_stddevs))]

    def build_estimate(
        name: str, centre: list[Column], variances: list[Column]
    ) -> Column:
        indexes = range(len(min_stddevs))
        whitening = (
            (
                1 / F.sqrt(variances[row] + min_stddevs[row] ** 2)
                if row == column
                else F.lit(0.0)
            )
            for row in indexes
            for column in indexes
        )
        return F.struct(
            F.lit(name).alias("start"),
            F.array(*centre).alias("centre"),
            F.array(*whitening).alias("whitening"),
        )

    medians = [F.percentile_approx(value, 0.5, 1000) for value in coordinates]
    estimates = F.array(
        build_estimate(
            "mean", list(map(F.avg, coordinates)), list(map(F.var_pop, coordinates))
        ),
        build_estimate("median", medians, [F.lit(0.0)] * len(min_stddevs)),
    )
    groups = points.groupBy("group").agg(
        F.count("*").alias("size"), estimates.alias("starts")
    )
    initial_metrics = dict.fromkeys(["log_det", "gain"], F.lit(math.inf))
    return groups.select("group", "size", F.inline("starts")).withColumns(
        initial_metrics
    )


def _run_concentration_step(
    scored: DataFrame, min_stddevs: Sequence[float], share: float, coverage: float
) -> DataFrame:
    """Refit each estimate on the fraction `share` of points with the smallest distances.

    These points are assumed to be the central `coverage` fraction of a normal distribution, and the
    covariance is scaled by a consistency factor to correct for the truncation.
    """
    dimensions = len(min_stddevs)
    terms = ["1d", *(f"point[{index}]" for index in range(dimensions))]
    upper = np.triu_indices(dimensions + 1)
    sums_sql = ", ".join(
        f"sum({terms[row]} * {terms[column]})" for row, column in zip(*upper)
    )
    bucket = F.floor(F.log2(F.col("distance") + 1e-3) * SHELLS_PER_DOUBLING).alias(
        "shell"
    )
    buckets = scored.groupBy(*_ESTIMATE_KEY, "size", "log_det", bucket).agg(
        F.expr(f"array({sums_sql})").alias("moments")
    )
    consistency_factor = coverage / chi_square_cdf(
        chi_square_quantile(coverage, dimensions), dimensions + 2
    )

    def refit_estimate(buckets: pa.Table) -> pa.Table:
        sums = np.array(buckets.sort_by("shell")["moments"].to_pylist())
        counts = sums[:, 0]
        weights = np.clip(
            (math.ceil(share * counts.sum()) - counts.cumsum()) / counts + 1, 0, 1
        )
        moments = np.zeros((dimensions + 1, dimensions + 1))
        moments[upper] = moments.T[upper] = weights @ sums / (weights @ counts)
        centre = moments[0, 1:]
        covariance = consistency_factor * (moments[1:, 1:] - np.outer(centre, centre))
        cholesky_factor = np.linalg.cholesky(
            covariance + np.diag(np.square(min_stddevs))
        )
        log_det = 2 * np.log(cholesky_factor.diagonal()).sum()
        previous = buckets.slice(0, 1).to_pylist()[0]
        fields = {
            "centre": centre.tolist(),
            "whitening": np.linalg.inv(cholesky_factor).ravel().tolist(),
            "log_det": log_det,
            "gain": previous["log_det"] - log_det,
        }
        return pa.Table.from_pylist(
            [{name: previous[name] for name in [*_ESTIMATE_KEY, "size"]} | fields]
        )

    ship_library(scored.sparkSession)
    return buckets.groupBy(*_ESTIMATE_KEY).applyInArrow(
        refit_estimate, _ESTIMATE_SCHEMA
    )
