"""Partitioned tables, either path-based or in a catalog. Concurrent writes are not supported."""

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from commitlake.schemas import DAY_PARTITION_COLUMNS, INT
from commitlake.session import session_setting
from commitlake.sources import filesystem
from commitlake.sources.scratch import materialize

Partition = tuple
"""Partition column values: integers, strings or None. Dates are represented as strings."""

# Gzip files are not splittable, so a large hourly partition is written as multiple files.
LINES_PER_FILE = 20_000

CATALOG_PREFIX = "table:"
TABLE_FORMAT_CONF = "spark.commitlake.tableFormat"

_FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableLayout:
    """A table's schema and partitioning.

    Set `small_partitions` only when each partition has a bounded row count, as in a daily top-50
    report. Each partition is then written as a single file. Other tables are rebalanced by size,
    so that a skewed partition is written by multiple tasks.

    Set `prearranged` only when writing directly from a table with the same partitioning. This
    skips the shuffle and roughly preserves the source file layout.
    """

    schema: StructType
    partition_by: tuple[str, ...]
    small_partitions: bool = False
    prearranged: bool = False

    def calendar_columns(self) -> list[Column]:
        """Return `year`, `month` and `day`, using null for any that is not a partition column."""
        null_col = F.lit(None).cast(INT)
        return [
            F.col(name) if name in self.partition_by else null_col.alias(name)
            for name in DAY_PARTITION_COLUMNS
        ]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the configured codec, or zstd, since Spark's default cannot compress hex hashes."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


class Table(ABC):
    """The table interface used by jobs. Every write creates the table if it does not exist."""

    def __init__(self, spark: SparkSession, location: str, layout: TableLayout):
        self.spark = spark
        self.location = location.rstrip("/")
        self.layout = layout

    @abstractmethod
    def exists(self) -> bool:
        """Return whether a write to this table has ever completed."""

    @abstractmethod
    def schema(self) -> StructType:
        """Return the layout's schema, followed by any columns added through schema evolution."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table with its columns in `schema` order."""

    @abstractmethod
    def read_partitions(self, partitions: Iterable[Partition]) -> DataFrame:
        """Read the given partitions, or return an empty DataFrame if the table does not exist."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing files."""

    @abstractmethod
    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""

    @abstractmethod
    def create_or_replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""

    @abstractmethod
    def revise(self, df: DataFrame, partitions: Iterable[Partition] = ()) -> None:
        """Overwrite partitions with rows derived from those same partitions.

        Any of `partitions` with no rows in `df` is truncated. Call `recover` before reading the
        source rows.
        """

    @abstractmethod
    def add_columns(self, columns: StructType) -> None:
        """Add columns without rewriting data. The new columns are null for existing rows."""

    def recover(self) -> None:
        """Complete an interrupted rewrite, for storage formats without built-in recovery."""

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        return (
            self.read() if self.exists() else create_empty_df(self.spark, self.schema())
        )

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Collect the distinct partition values in `df`."""
        partitions_df = df.select(*self.layout.partition_by).distinct()
        columns = (
            F.col(name).cast("string") if dtype == "date" else name
            for name, dtype in partitions_df.dtypes
        )
        return {tuple(row) for row in partitions_df.select(*columns).collect()}

    def _lacking(self, columns: StructType) -> StructType:
        existing_names = self.schema().names
        return StructType(
            [field for field in columns if field.name not in existing_names]
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        schema = self.schema()
        if not set(self.layout.schema.names) <= set(df.columns) <= set(schema.names):
            raise ValueError(
                f"{self.location} has columns {schema.names}, got {df.columns}"
            )
        return df.to(schema)

    def _arranged(self, df: DataFrame) -> DataFrame:
        df = self._conformed(df)
        partition_cols = self.layout.partition_by
        if self.layout.prearranged:
            return df
        if self.layout.small_partitions:
            return df.repartition(
                self.spark.sparkContext.defaultParallelism, *partition_cols
            )
        return df.hint("rebalance", *partition_cols)


class FolderTable(Table):
    """A path-based Parquet table with Hive-style `column=value` partition directories."""

    file_format = "parquet"

    def exists(self) -> bool:
        return bool(
            filesystem.glob_paths(self.spark, f"{self.location}/{{_SUCCESS,*=*}}")
        )

    def schema(self) -> StructType:
        versions = self._schema_versions()
        if not versions:
            return self.layout.schema
        return StructType.fromJson(
            json.loads(filesystem.read_text(self.spark, versions[-1]))
        )

    def read(self) -> DataFrame:
        return self.read_paths([self.location])

    def read_partitions(self, partitions: Iterable[Partition]) -> DataFrame:
        existing_paths = filesystem.glob_paths_any(
            self.spark, self.location, map(self._folder, partitions)
        )
        return (
            self.read_paths(existing_paths)
            if existing_paths
            else create_empty_df(self.spark, self.schema())
        )

    def read_paths(self, paths: list[str], *extra_cols: Column) -> DataFrame:
        """Read the given directories or files without listing the rest of the table."""
        schema = self.schema()
        reader = self.spark.read.schema(schema).option("basePath", self.location)
        return reader.load(paths, self.file_format).select(*schema.names, *extra_cols)

    def files(
        self, partitions: Iterable[Partition] | None
    ) -> Iterator[tuple[Partition, str, int]]:
        """Yield each file's partition (as strings), name and size. Pass None for all partitions."""
        depth = len(self.layout.partition_by)
        for partition in [("*",) * depth] if partitions is None else partitions:
            pattern = f"{self.location}/{self._folder(partition)}/part-*"
            for path, size in filesystem.file_sizes(self.spark, pattern).items():
                *partition_dirs, name = path.split("/")[-depth - 1 :]
                yield tuple(
                    dir_name.partition("=")[2] for dir_name in partition_dirs
                ), name, size

    def append(self, df: DataFrame) -> None:
        self.recover()
        self._writer(df).mode("append").save(self.location)

    def replace_partitions(self, df: DataFrame) -> None:
        self.recover()
        self._overwrite(df)

    def create_or_replace(self, df: DataFrame) -> None:
        """Write to a staging table, then swap it in by renaming directories.

        `df` may be derived from this table, and a failure at any point loses no data. The old
        table is retained as `<location>.previous-<id>` until it is deleted manually.
        """
        self.recover()
        if not self.exists():
            self.append(df)
            return
        swap_id, schema = uuid.uuid4().hex, self.schema()
        staging_table = FolderTable(
            self.spark, f"{self.location}.next-{swap_id}", self.layout
        )
        staging_table.add_columns(schema)
        staging_table.append(df)
        filesystem.rename(
            self.spark, self.location, f"{self.location}.previous-{swap_id}"
        )
        filesystem.rename(self.spark, staging_table.location, self.location)

    def revise(self, df: DataFrame, partitions: Iterable[Partition] = ()) -> None:
        """Stage the rows first so `recover` can finish Spark's non-atomic partition overwrite."""
        staging_dir = filesystem.ManagedFolder(self.spark, self.location, "_draft")
        self._conformed(df).write.parquet(f"{staging_dir.path}/rows")
        partition_dirs = sorted(self._folder(partition) for partition in partitions)
        filesystem.write_text(
            self.spark, f"{staging_dir.path}/pending", json.dumps(partition_dirs)
        )
        self._apply_draft(staging_dir.path)
        staging_dir.remove()

    def add_columns(self, columns: StructType) -> None:
        self.recover()
        if new_columns := self._lacking(columns):
            evolved_schema = StructType([*self.schema(), *new_columns])
            path = f"{self.location}/_schema/{len(self._schema_versions()):06}.json"
            filesystem.write_text(self.spark, path, evolved_schema.json())

    def recover(self) -> None:
        if not filesystem.exists(self.spark, self.location):
            for staging_path in filesystem.glob_paths(
                self.spark, f"{self.location}.next-*"
            ):
                swap_id = staging_path.rpartition("-")[2]
                if filesystem.exists(self.spark, f"{self.location}.previous-{swap_id}"):
                    filesystem.rename(self.spark, staging_path, self.location)
        for marker in filesystem.glob_paths(
            self.spark, f"{self.location}/_draft-*/pending"
        ):
            self._apply_draft(marker.removesuffix("/pending"))

    def _apply_draft(self, staging_path: str) -> None:
        staged_df = self.spark.read.schema(self.schema()).parquet(
            f"{staging_path}/rows"
        )
        self._overwrite(staged_df)
        dirs_to_truncate = set(
            json.loads(filesystem.read_text(self.spark, f"{staging_path}/pending"))
        )
        if dirs_to_truncate:
            dirs_to_truncate -= {
                self._folder(partition) for partition in self.partitions_of(staged_df)
            }
        for partition_path in (f"{self.location}/{name}" for name in dirs_to_truncate):
            if filesystem.exists(self.spark, partition_path):
                empty_df = create_empty_df(self.spark, staged_df.schema).drop(
                    *self.layout.partition_by
                )
                empty_df.write.mode("overwrite").save(partition_path, self.file_format)
        filesystem.rename(
            self.spark, f"{staging_path}/pending", f"{staging_path}/applied"
        )

    def _overwrite(self, df: DataFrame) -> None:
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite" if self.exists() else "append").save(self.location)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Hadoop's output committer commits every completed task it finds under its attempt ID.
        # A unique ID keeps this write from committing files left behind by a killed write.
        attempt_id = uuid.uuid4().int % 2**31
        return (
            self._arranged(df)
            .write.format(self.file_format)
            .partitionBy(*self.layout.partition_by)
            .option("mapreduce.job.application.attempt.id", attempt_id)
            .option("parquet.compression", get_parquet_codec(self.spark))
        )

    def _folder(self, partition: Partition) -> str:
        return "/".join(
            f"{name}={_NULL_PARTITION if value is None else value}"
            for name, value in zip(self.layout.partition_by, partition)
        )

    def _schema_versions(self) -> list[str]:
        return filesystem.glob_paths(self.spark, f"{self.location}/_schema/*.json")


class JsonFolderTable(FolderTable):
    """A path-based table stored as gzip-compressed JSON Lines."""

    file_format = "json"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            super()
            ._writer(df)
            .options(compression="gzip", maxRecordsPerFile=LINES_PER_FILE)
        )


class CatalogTable(Table):
    """A catalog table in a built-in Spark file format or the catalog's default format."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        layout: TableLayout,
        table_format: str | None = None,
    ):
        super().__init__(spark, location, layout)
        self.table_format = table_format

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.location)

    def schema(self) -> StructType:
        declared_schema = self.layout.schema
        stored_schema = self.spark.table(self.location).schema if self.exists() else []
        return StructType(
            [
                *declared_schema,
                *(f for f in stored_schema if f.name not in declared_schema.names),
            ]
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.location).select(*self.schema().names)

    def read_partitions(self, partitions: Iterable[Partition]) -> DataFrame:
        string_cols = (F.col(name).cast("string") for name in self.layout.partition_by)
        key_parts = (F.coalesce(col, F.lit(str(None))) for col in string_cols)
        partition_keys = sorted(
            "/".join(map(str, partition)) for partition in partitions
        )
        return self.read_or_empty().filter(
            F.concat_ws("/", *key_parts).isin(partition_keys)
        )

    def append(self, df: DataFrame) -> None:
        self._insert(df, overwrite=False)

    def replace_partitions(self, df: DataFrame) -> None:
        # `insertInto` ignores the equivalent writer option and would overwrite the entire table.
        with session_setting(
            self.spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"
        ):
            self._insert(df, overwrite=True)

    def create_or_replace(self, df: DataFrame) -> None:
        writer = self._arranged(df).write.partitionBy(*self.layout.partition_by)
        writer = writer.option("parquet.compression", get_parquet_codec(self.spark))
        writer.mode("overwrite").saveAsTable(self.location, self.table_format)

    def revise(self, df: DataFrame, partitions: Iterable[Partition] = ()) -> None:
        df = materialize(df, "revision", get_parquet_codec(self.spark))
        partitions_to_truncate = self.partitions_of(
            self.read_partitions(partitions)
        ) - self.partitions_of(df)
        self.replace_partitions(df)
        for partition in partitions_to_truncate:
            self._empty(dict(zip(self.layout.partition_by, map(json.dumps, partition))))

    def add_columns(self, columns: StructType) -> None:
        if not self.exists():
            self.create_or_replace(create_empty_df(self.spark, self.layout.schema))
        if new_columns := self._lacking(columns):
            statement = (
                f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({new_columns.toDDL()})"
            )
            self.spark.sql(statement, args={"name": self.location})

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        if not self.exists():
            self.create_or_replace(df)
            return
        aligned_df = self._arranged(df).select(*self.spark.table(self.location).columns)
        aligned_df.write.insertInto(self.location, overwrite)

    def _empty(self, partition_spec: dict[str, str]) -> None:
        partition_clause = ", ".join(map(" = ".join, partition_spec.items()))
        statement = f"TRUNCATE TABLE IDENTIFIER(:name) PARTITION ({partition_clause})"
        self.spark.sql(statement, args={"name": self.location})


class TransactionalTable(CatalogTable):
    """A catalog table in a format with atomic writes, such as Iceberg or Delta."""

    def replace_partitions(self, df: DataFrame) -> None:
        self._insert(df, overwrite=True)

    def create_or_replace(self, df: DataFrame) -> None:
        writer = self._arranged(df).writeTo(self.location).using(self.table_format)
        if self.layout.partition_by:
            writer = writer.partitionedBy(*self.layout.partition_by)
        writer.createOrReplace()

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        if not self.exists():
            self.create_or_replace(df)
        elif overwrite:
            self._arranged(df).writeTo(self.location).overwritePartitions()
        else:
            self._arranged(df).writeTo(self.location).append()

    def _empty(self, partition_spec: dict[str, str]) -> None:
        condition = F.expr(" AND ".join(map(" <=> ".join, partition_spec.items())))
        create_empty_df(self.spark, self.schema()).writeTo(self.location).overwrite(
            condition
        )


def open_table(
    spark: SparkSession,
    location: str,
    layout: TableLayout,
    table_format: str | None = None,
) -> Table:
    """Return the table at `location`: a path, a URI, or `table:<name>` for a catalog table.

    Catalog tables use `table_format`, falling back to the `TABLE_FORMAT_CONF` setting.
    """
    if not location.startswith(CATALOG_PREFIX):
        return FolderTable(spark, location, layout)
    table_format = table_format or spark.conf.get(TABLE_FORMAT_CONF, None)
    is_file_format = table_format is None or table_format.lower() in _FILE_FORMATS
    table_cls = CatalogTable if is_file_format else TransactionalTable
    return table_cls(spark, location.removeprefix(CATALOG_PREFIX), layout, table_format)


def child_location(parent: str, name: str) -> str:
    """Return the location of a table under a directory or a `table:<namespace>` namespace."""
    return (
        f"{parent}.{name}" if parent.startswith(CATALOG_PREFIX) else f"{parent}/{name}"
    )
