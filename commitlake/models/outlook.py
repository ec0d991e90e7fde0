"""Predict contributor churn and commit volume from the activity before a cutoff date.

Both models train on weekly historical cutoffs whose outcomes were already known at the prediction
cutoff, so data from the prediction cutoff onwards cannot leak into a prediction.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.functions.authors import has_known_email
from commitlake.functions.time import day_number, start_of_day
from commitlake.gold.activity import aggregate_activity
from commitlake.models.linear import fit_linear, fit_logistic
from commitlake.operators.filters import filter_not_null
from commitlake.sources.scratch import materialize

HISTORY_WEEKS = 5


def contributor_churn(activity: DataFrame, cut: dt.date, days: int = 21) -> DataFrame:
    """Score the churn risk of each author email active in the `days` days before the cutoff.

    Churn means no activity in the `days` days starting at the cutoff.
    """
    features = _history_features()
    metrics = {
        "active_days": _count_active_days(-days, 0),
        "churned": _count_active_days(0, days) == 0,
    }
    valid_activity = activity.filter(has_known_email())
    examples = _aggregate_at_cutoffs(
        valid_activity, "author_email", cut, days, features | metrics
    )
    examples = examples.filter(F.col("active_days") > 0)

    model = fit_logistic(examples.filter(F.col("cut") < cut), list(features), "churned")
    score = model.probability().alias("score")
    return examples.filter(F.col("cut") == cut).select("author_email", *metrics, score)


def commit_forecast(activity: DataFrame, cut: dt.date) -> DataFrame:
    """Forecast next week's commits for each repository active in the four weeks before the cutoff.

    The target is log(1 + commits), so high-volume repositories do not dominate the loss.
    """
    features = _history_features()
    metrics = {
        "last_week": _count_commits(-7, 0),
        "actual": _count_commits(0, 7),
        "recent": _count_commits(-28, 0),
    }
    valid_activity = filter_not_null(activity, "repo_name")
    examples = _aggregate_at_cutoffs(
        valid_activity, "repo_name", cut, 7, features | metrics
    )
    examples = examples.filter(F.col("recent") > 0).withColumn(
        "target", F.log1p("actual")
    )

    model = fit_linear(examples.filter(F.col("cut") < cut), list(features), "target")
    forecast = F.expm1(F.greatest(model.prediction(), F.lit(0.0))).alias("forecast")
    return examples.filter(F.col("cut") == cut).select(
        "repo_name", "last_week", "actual", forecast
    )


def get_training_cutoffs(
    loaded_days: set[int], cut: int, horizon_days: int
) -> list[int]:
    """Return the weekly cutoffs before `cut` that are usable for training, as day numbers.

    Ingestion gaps must not be mistaken for churn or new activity. A cutoff therefore needs data in
    every week of its horizon and in the following week, unless that week is in the future. Among
    the eligible cutoffs, keep those with the most weeks of history, normally the full lookback.
    """

    def get_weekly_coverage(start: int, end: int) -> list[bool]:
        return [
            not loaded_days.isdisjoint(range(day, day + 7))
            for day in range(start, end, 7)
        ]

    latest_cutoff = cut - horizon_days
    candidates = {
        day - (day - latest_cutoff) % 7
        for day in loaded_days
        if day < latest_cutoff + 7
    }
    weeks_by_cutoff = {
        cutoff: sum(get_weekly_coverage(cutoff - 7 * HISTORY_WEEKS, cutoff))
        for cutoff in candidates
        if all(get_weekly_coverage(cutoff, min(cutoff + horizon_days + 7, cut)))
    }
    max_weeks = max(weeks_by_cutoff.values(), default=0)
    return sorted(
        cutoff for cutoff, weeks in weeks_by_cutoff.items() if weeks == max_weeks
    )


def _aggregate_at_cutoffs(
    activity: DataFrame,
    key_col: str,
    cut: dt.date,
    horizon_days: int,
    metrics: dict[str, Column],
) -> DataFrame:
    """Compute `metrics` per key at `cut` and at each cutoff from `get_training_cutoffs`.

    The metrics aggregate daily rows with `commits` and an `offset` in days from the cutoff. Each
    day joins only to the few nearby cutoffs, so the cost is linear in the length of the history.
    """
    horizon_end = start_of_day(cut + dt.timedelta(days=horizon_days))
    daily = materialize(
        aggregate_activity(
            activity.filter(F.col("created_at") < horizon_end), key_col, "date"
        ),
        "days",
    )
    past_days = daily.filter(F.col("date") < cut).select(F.unix_date("date")).distinct()
    cutoff_day = day_number(cut)
    cutoffs = [
        cutoff_day,
        *get_training_cutoffs(
            {day for (day,) in past_days.collect()}, cutoff_day, horizon_days
        ),
    ]

    offsets = activity.sparkSession.range(
        -max(7 * HISTORY_WEEKS, horizon_days), horizon_days, 1, 1
    )
    calendar = (
        offsets.select(
            F.col("id").cast("int").alias("offset"),
            F.explode(F.lit(cutoffs)).alias("cut"),
        )
        .withColumn("cut", F.date_from_unix_date("cut"))
        .withColumn("date", F.date_add("cut", "offset"))
    )
    grouped = daily.join(F.broadcast(calendar), "date").groupBy(key_col, "cut")
    return materialize(
        grouped.agg(*(expr.alias(name) for name, expr in metrics.items())), "examples"
    )


def _history_features() -> dict[str, Column]:
    start = -7 * HISTORY_WEEKS
    days_before_cutoff = F.when(_in_window(start, 0), -F.col("offset"))
    features = {
        "since_last_seen": F.log(F.min(days_before_cutoff)),
        "since_first_seen": F.log(F.max(days_before_cutoff)),
        "all_commits": F.log1p(_count_commits(start, 0)),
        "all_days": F.log1p(_count_active_days(start, 0)),
    }
    for week in range(1, HISTORY_WEEKS + 1):
        features[f"commits_{week}_weeks_ago"] = F.log1p(
            _count_commits(-7 * week, 7 - 7 * week)
        )
        features[f"days_{week}_weeks_ago"] = _count_active_days(-7 * week, 7 - 7 * week)
    return features


def _in_window(start: int, end: int) -> Column:
    return (F.col("offset") >= start) & (F.col("offset") < end)


def _count_commits(start: int, end: int) -> Column:
    return F.sum(F.when(_in_window(start, end), F.col("commits")).otherwise(0))


def _count_active_days(start: int, end: int) -> Column:
    return F.count_if(_in_window(start, end))
