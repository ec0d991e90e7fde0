"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from commitlake.session import is_local
from commitlake.sources.filesystem import ManagedFolder, temporary_folder, total_size

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_dirs: dict[tuple[str, str], str] = {}
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_folder = ManagedFolder(
        spark, Path(tempfile.gettempdir()).as_uri(), "commitlake"
    )
    temp_folder.remove_at_exit()
    sc.setCheckpointDir(temp_folder.path)
    return sc.getCheckpointDir()


def get_application_dir(spark: SparkSession) -> str:
    """Get or create a shared directory that is deleted when the application exits."""
    parent = get_checkpoint_dir(spark)
    key = (spark.sparkContext.applicationId, parent)
    if key not in _application_dirs:
        folder = ManagedFolder(spark, parent, "commitlake")
        folder.remove_at_exit()
        _application_dirs[key] = folder.path
    return _application_dirs[key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, cleaned up when the enclosing `scratch_scope` or application exits."""
    parent = _scope.get() or get_application_dir(spark)
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Scope scratch storage to a block, such as a job or micro-batch, and delete it on exit."""
    with temporary_folder(spark, get_checkpoint_dir(spark), "commitlake") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame, prefix: str, codec: str | None = None) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, so it is computed only once.

    Unlike caching, this survives executor loss and truncates the lineage. It also gives Spark
    accurate size statistics, so a join broadcasts the data only if it is actually small, and
    otherwise uses a plain shuffle whose skewed partitions adaptive query execution can split.
    """
    if df in _materialized_paths:
        return df
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path, compression=codec)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def get_materialized_bytes(materialized_df: DataFrame) -> int:
    """Return the on-disk size in bytes of a `materialize` result without running a Spark job."""
    return total_size(
        materialized_df.sparkSession, _materialized_paths[materialized_df]
    )
