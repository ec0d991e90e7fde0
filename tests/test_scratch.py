"""Tests that scratch data is written under the session's checkpoint directory and cleaned up."""

from unittest import mock

import pytest

from commitlake.session import run_concurrently
from commitlake.sources import filesystem
from commitlake.sources.scratch import (
    materialize,
    new_scratch_path,
    scratch_scope,
    get_checkpoint_dir,
)


def make_session(master: str, checkpoint_dir: str | None):
    session = mock.Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_uses_configured_checkpoint_dir():
    session = make_session("yarn", "hdfs:///shared/checkpoints/")
    assert get_checkpoint_dir(session) == "hdfs:///shared/checkpoints"
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_session("yarn", None))


def test_local_session_falls_back_to_default_checkpoint_dir():
    session = make_session("local[8]", None)
    get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once()


def test_scratch_scope_deletes_only_its_own_files(spark):
    outside_df = materialize(spark.range(3), "outside")
    scoped_files = []

    def materialize_in_scope():
        scoped_files.extend(materialize(spark.range(3), "inside").inputFiles())

    with scratch_scope(spark):
        assert new_scratch_path(spark, "x").startswith(get_checkpoint_dir(spark))
        run_concurrently(spark, [materialize_in_scope, materialize_in_scope])
    assert scoped_files and not any(
        filesystem.exists(spark, path) for path in scoped_files
    )
    assert outside_df.count() == 3
