"""Migrate a path-based lake to catalog tables and run subsequent loads against them."""

from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.gold.publishing import GOLD_TABLES, GoldTable, publish
from commitlake.plans.lake import Lake
from commitlake.plans.stages import require_silver
from commitlake.session import run_concurrently, session_setting
from commitlake.silver.cleaning import clean_events
from commitlake.silver.compaction import compact
from commitlake.silver.heads import open_heads, upsert_heads
from commitlake.silver.loading import SILVER_LAYOUT, insert_missing
from commitlake.sources.changelog import ChangeLog
from commitlake.sources.scratch import materialize, scratch_scope
from commitlake.sources.tables import (
    CATALOG_PREFIX,
    Table,
    child_location,
    open_table,
    get_parquet_codec,
)

# Table property that marks a copy as verified. Once set, the copy may diverge from its source.
VERIFIED = "commitlake.verified"

# Each copy task reads a few single-partition files. This many concurrent output writers lets it
# avoid sorting and spilling their rows. Spark sorts only the rows of any additional partitions.
OPEN_FILES = 8


class MigrationMismatchError(RuntimeError):
    """Raised when a catalog table does not match the path-based table it replaces."""


@dataclass(frozen=True)
class LakeTables:
    """The silver, branch heads and gold tables of a lake."""

    silver: Table
    heads: ChangeLog
    gold_root: str
    gold: tuple[GoldTable, ...] = GOLD_TABLES

    @classmethod
    def in_folder(cls, spark: SparkSession, root: str) -> "LakeTables":
        """Open the path-based tables `silver`, `branch_heads` and `gold/<table>` under `root`."""
        lake = Lake.under(root)
        heads = open_heads(spark, child_location(root, "branch_heads"))
        return cls(open_table(spark, lake.silver, SILVER_LAYOUT), heads, lake.gold)

    @classmethod
    def in_catalog(
        cls, spark: SparkSession, namespace: str, table_format: str | None = None
    ) -> "LakeTables":
        """Open the lake's tables in a catalog namespace."""
        root = CATALOG_PREFIX + namespace
        return cls(
            open_table(
                spark, child_location(root, "silver"), SILVER_LAYOUT, table_format
            ),
            open_heads(spark, child_location(root, "branch_heads"), table_format),
            root,
            tuple(replace(table, table_format=table_format) for table in GOLD_TABLES),
        )

    def by_name(self) -> dict[str, Table]:
        """Return all five tables keyed by name, whether or not they exist."""
        gold = {
            table.name: table.open(self.silver.spark, self.gold_root)
            for table in self.gold
        }
        return {"silver": self.silver, "branch_heads": self.heads.table, **gold}


def migrate(
    spark: SparkSession, root: str, namespace: str, table_format: str | None = None
) -> LakeTables:
    """Copy path-based tables missing from `namespace`, verify them and return the catalog lake.

    Types, partitioning and rows are preserved, including duplicates. Existing tables are never
    overwritten: an unverified table is compared with its source, and a mismatch fails the job.
    The job is therefore safe to rerun after an interruption or after loads into the catalog.
    Source tables are only read, so any interrupted job on them must be completed first.
    """
    require_silver(spark, Lake.under(root).silver)
    spark.sql(
        "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name)", args={"name": namespace}
    )
    catalog = LakeTables.in_catalog(spark, namespace, table_format)
    sources = LakeTables.in_folder(spark, root).by_name()
    targets = catalog.by_name()
    existing = (name for name, source in sources.items() if source.exists())
    with session_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES)
    ):
        run_concurrently(
            spark, (partial(_copy, sources[name], targets[name]) for name in existing)
        )
    return catalog


def load_and_maintain(lake: LakeTables, events: DataFrame) -> None:
    """Insert new commits into silver, upsert branch heads, compact both and publish gold.

    The branch heads table ends up with one row per branch. Every step is idempotent.
    """
    spark = events.sparkSession
    with scratch_scope(spark):
        batch = materialize(clean_events(events), "batch", get_parquet_codec(spark))

        def update_heads() -> None:
            upsert_heads(lake.heads, batch)
            lake.heads.replace(lake.heads.read())

        def update_silver_and_gold() -> None:
            insert_missing(lake.silver, batch)
            compact(lake.silver)
            publish(lake.silver.read(), lake.gold_root, lake.gold)

        run_concurrently(spark, [update_heads, update_silver_and_gold])


def compare_lakes(folder: LakeTables, catalog: LakeTables) -> DataFrame:
    """Count each lake's rows and the rows found only in the catalog, per table and partition."""
    old, new = folder.by_name(), catalog.by_name()
    return reduce(
        DataFrame.union, (_compare_tables(name, old[name], new[name]) for name in old)
    )


def _copy(source: Table, copy: Table) -> None:
    sql = partial(copy.spark.sql, args={"name": copy.location})
    if not copy.exists():
        layout = replace(source.layout, schema=source.schema(), prearranged=True)
        location = CATALOG_PREFIX + copy.location
        open_table(copy.spark, location, layout, copy.table_format).append(
            source.read()
        )
    elif (
        not sql("SHOW TBLPROPERTIES IDENTIFIER(:name)")
        .filter(F.col("key") == VERIFIED)
        .isEmpty()
    ):
        return
    _verify(source, copy)
    sql(f"ALTER TABLE IDENTIFIER(:name) SET TBLPROPERTIES ('{VERIFIED}' = 'true')")


def _verify(source: Table, copy: Table) -> None:
    """Compare schemas and per-partition row counts and checksums, shuffling only aggregates."""
    old, new = source.read(), copy.read()
    if old.dtypes != new.dtypes:
        raise MigrationMismatchError(
            f"{copy.location} has columns {new.dtypes}, not {old.dtypes}"
        )
    # xxhash64 ignores nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*old.columns, *map(F.isnull, old.columns)).cast(
        "decimal(20, 0)"
    )
    partition_diffs = (
        _union_with_sign(old, new)
        .groupBy(*source.layout.partition_by)
        .agg(
            F.sum("sign").alias("rows"),
            F.sum(row_hash * F.col("sign")).alias("checksum"),
        )
    )
    if mismatched := source.partitions_of(
        partition_diffs.filter("rows != 0 OR checksum != 0")
    ):
        raise MigrationMismatchError(
            f"{copy.location} differs from {source.location} in {mismatched}"
        )


def _compare_tables(name: str, old: Table, new: Table) -> DataFrame:
    """Return per-partition counts of old, new and changed rows.

    Grouping instead of joining treats nulls as equal and collapses duplicates before the shuffle.
    """
    combined = _union_with_sign(old.read_or_empty(), new.read_or_empty())
    is_new = F.col("sign") > 0
    counts = combined.groupBy(
        *old.layout.partition_by, *_row_fingerprint(combined.drop("sign"))
    ).agg(F.count_if(~is_new).alias("old"), F.count_if(is_new).alias("new"))
    return counts.groupBy(
        F.lit(name).alias("table_name"), *old.layout.calendar_columns()
    ).agg(
        F.sum("old").alias("folder_rows"),
        F.sum("new").alias("catalog_rows"),
        F.sum(F.when(F.col("old") == 0, F.col("new")).otherwise(0)).alias(
            "changed_rows"
        ),
    )


def _row_fingerprint(df: DataFrame) -> list[Column]:
    """Return a SHA-256 row fingerprint, which is much cheaper to shuffle than the full row.

    The hash covers values and their lengths, so nulls and embedded delimiters cannot cause
    collisions. Columns with no lossless string form, such as nested types, are appended unhashed.
    """
    encoded = {
        name: _to_lossless_string(F.col(name), dtype) for name, dtype in df.dtypes
    }
    string_cols = [col for col in encoded.values() if col is not None]
    lengths = (
        F.coalesce(F.octet_length(col), F.lit(-1)).cast("string") for col in string_cols
    )
    digest = F.unhex(F.sha2(F.concat_ws(",", *lengths, *string_cols), 256)).alias(
        "_digest"
    )
    return [digest, *(F.col(name) for name, col in encoded.items() if col is None)]


def _to_lossless_string(value: Column, dtype: str) -> Column | None:
    """Cast to a string that keeps distinct values distinct. Return None for unsupported types."""
    if dtype == "timestamp":
        # Local time strings are ambiguous when daylight saving time ends.
        return F.unix_micros(value).cast("string")
    if dtype in ("float", "double"):
        return F.when(value == 0, "0").otherwise(value.cast("string"))
    if dtype in ("string", "boolean", "tinyint", "smallint", "int", "bigint", "date"):
        return value.cast("string")
    return None


def _union_with_sign(old: DataFrame, new: DataFrame) -> DataFrame:
    """Union both DataFrames with a `sign` column: -1 for old rows and 1 for new rows."""
    return old.withColumn("sign", F.lit(-1)).unionByName(
        new.withColumn("sign", F.lit(1))
    )
