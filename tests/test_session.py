"""Tests for recommended session settings and concurrent Spark actions."""

import pytest

from commitlake.session import apply_recommended_settings, run_concurrently


def test_recommended_settings_apply_only_to_unset_keys(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "123")
    apply_recommended_settings(session)
    assert session.conf.get("spark.sql.files.openCostInBytes") == "123"
    assert session.conf.get("spark.sql.shuffle.partitions") == "8"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_all_actions_finish_before_a_failure_is_raised(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]
