"""Classify automated accounts from their push behaviour, independently of account names."""

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.functions.time import DAY, HOUR, MINUTE, time_bucket, utc_date
from commitlake.models.linear import fit_logistic
from commitlake.operators.filters import filter_not_null
from commitlake.sources.scratch import materialize


def build_account_features(commits: DataFrame) -> DataFrame:
    """Compute `commit_count` and push features for each account in a single aggregation.

    Bots tend to run through nights and weekends, push on fixed schedules and repeat commit
    messages. No feature depends on the actual value of an id, login or author name.
    """
    log_message_length = F.log1p("commit_message_length")
    message_template = F.regexp_replace("commit_message", r"\d+", "")
    features = {
        "commits": F.log1p(F.count("*")),
        "pushes": _log_exact_distinct("event_id"),
        "days": _log_approx_distinct(utc_date()),
        "repos": _log_exact_distinct("repo_name"),
        "refs": _log_exact_distinct("ref"),
        "authors": _log_exact_distinct("author_name"),
        "hashes": _log_exact_distinct("commit_sha"),
        "templates": _log_approx_distinct(message_template),
        "hours_of_day": _log_approx_distinct(time_bucket("created_at", HOUR) % 24),
        "minutes_of_hour": _log_approx_distinct(time_bucket("created_at", MINUTE) % 60),
        "daily_rhythm": _periodicity(DAY),
        "hourly_rhythm": _periodicity(HOUR),
        "weekend_share": F.avg((F.weekday(utc_date()) >= 5).cast("int")),
        "message_size": F.avg(log_message_length),
        "message_spread": F.stddev_pop(log_message_length),
    }
    return (
        filter_not_null(commits, "actor_id")
        .groupBy("actor_id")
        .agg(
            F.count("*").alias("commit_count"),
            *(F.zeroifnull(feature).alias(name) for name, feature in features.items()),
        )
    )


def classify_accounts(
    commits: DataFrame, labels: DataFrame, test_from: dt.date
) -> DataFrame:
    """Score every account with a model trained on labels reviewed before `test_from`.

    Later labels are held out as a test set and returned alongside the scores.
    """
    account_features = build_account_features(commits)
    feature_cols = account_features.drop("actor_id", "commit_count").columns
    split = (
        F.when(F.col("reviewed_on") < test_from, "train")
        .when(F.col("reviewed_on") >= test_from, "test")
        .otherwise("unlabelled")
    )
    examples = account_features.join(labels, "actor_id", "left").withColumn(
        "split", split
    )
    examples = materialize(examples, "accounts")
    model = fit_logistic(
        examples.filter(F.col("split") == "train"), feature_cols, "is_automated"
    )
    score = model.probability().alias("score")
    return examples.select("actor_id", "commit_count", "split", "is_automated", score)


def _log_approx_distinct(column: Column) -> Column:
    """Return log1p of the approximate distinct count, using a small sketch per account."""
    return F.log1p(F.approx_count_distinct(column, rsd=0.1))


def _log_exact_distinct(id_col: str) -> Column:
    """Return log1p of the exact distinct count. Approximation error would depend on the ids."""
    return F.log1p(F.count_distinct(F.when(F.isnotnull(id_col), F.xxhash64(id_col))))


def _periodicity(period_seconds: int) -> Column:
    """Measure the phase concentration of push times: 1 for a fixed phase, near 0 if uniform."""
    angle = (
        F.unix_seconds("created_at") % period_seconds * (2 * math.pi / period_seconds)
    )
    return F.hypot(F.avg(F.cos(angle)), F.avg(F.sin(angle)))
