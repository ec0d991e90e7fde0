"""List a table's files and track the source file of each row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Covers the file name and its hour or partition folders, which are stable when a lake is moved.
_FILE_KEY_PATH_PARTS = 5


def file_key(root: str) -> Column:
    """Build the `file` column, a hash identifying each row's source file under `root`."""
    path_suffix = F.substring_index("_metadata.file_path", "/", -_FILE_KEY_PATH_PARTS)
    return F.xxhash64(path_suffix, "_metadata.file_size").alias(
        "file", metadata={"root": root}
    )


def get_file_key_root(df: DataFrame) -> str | None:
    """Return the root from the `file` column's metadata, or None if it is not a `file_key`."""
    return df.schema["file"].metadata.get("root")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the `file` key, `path` and `modified_at` of files under `root` without opening them."""
    files = spark.read.option("recursiveFileLookup", True).load(root, "binaryFile")
    listing = files.select(
        file_key(root), "path", F.col("modificationTime").alias("modified_at")
    )
    return listing.coalesce(spark.sparkContext.defaultParallelism)
