"""Bronze storage: unmodified hourly source dumps as gzip files in `YYYY/MM/DD/HH` folders."""

import datetime as dt
from collections.abc import Collection, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from commitlake.functions.events import PUSH, is_push
from commitlake.functions.json_lines import is_blank, may_contain_word, parse_object
from commitlake.schemas import EVENT_SCHEMA, STRING, TIMESTAMP, record
from commitlake.session import run_concurrently
from commitlake.sources import filesystem
from commitlake.sources.files import file_key, list_files
from commitlake.sources.tables import LINES_PER_FILE, create_empty_df

HOUR_FOLDER_FORMAT = "%Y/%m/%d/%H"
_HOUR_GLOB = "[0-9][0-9][0-9][0-9]/[0-9][0-9]/[0-9][0-9]/[0-9][0-9]"
_READ_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}
_WRITE_OPTIONS = {
    "compression": "gzip",
    "lineSep": "\n",
    "maxRecordsPerFile": LINES_PER_FILE,
}


def parse_events(lines: DataFrame, schema: StructType = EVENT_SCHEMA) -> DataFrame:
    """Parse each non-blank line into an event, keeping `dump_hour` and `file` if present.

    Unknown fields are ignored and missing or mistyped fields are null. A malformed line yields an
    all-null event instead of failing the job.
    """
    lineage_cols = [name for name in ("dump_hour", "file") if name in lines.columns]
    non_blank_lines = lines.filter(~is_blank("line"))
    parsed = non_blank_lines.select(
        *lineage_cols, parse_object("line", schema).alias("event")
    )
    return parsed.select("event.*", *lineage_cols)


def parse_pushes(lines: DataFrame, schema: StructType = EVENT_SCHEMA) -> DataFrame:
    """Parse push events only, prefiltering to avoid parsing lines that cannot be pushes."""
    return parse_events(lines.filter(may_contain_word("line", PUSH)), schema).filter(
        is_push()
    )


def distinct_hours(df: DataFrame) -> set[dt.datetime]:
    """Collect the distinct dump hours in UTC. The result size is bounded by the date range."""
    epochs = df.select(F.unix_seconds("dump_hour")).dropna().distinct()
    return {dt.datetime.fromtimestamp(epoch, dt.UTC) for (epoch,) in epochs.collect()}


class BronzeStore:
    """Hourly dump folders under a root path. Rows have the columns `dump_hour` and `line`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def folder(self, hour: dt.datetime) -> str:
        """Return the folder path for an hour."""
        return f"{self.root}/{_relative_folder(hour)}"

    def hours(self) -> set[dt.datetime]:
        """Return the hours that have a folder, without listing the folders' contents."""
        return set(
            map(
                _parse_folder_hour,
                filesystem.glob_paths(self.spark, f"{self.root}/{_HOUR_GLOB}"),
            )
        )

    def versions(self) -> DataFrame:
        """Return a `version` hash per `dump_hour` with files. It changes whenever the files do."""
        files = list_files(self.spark, self.root).withColumn(
            "dump_hour", _hour_from_path("path")
        )
        version = F.bit_xor(F.xxhash64("file", "modified_at")).alias("version")
        return files.dropna().groupBy("dump_hour").agg(version)

    def complete(self, hours: Iterable[dt.datetime]) -> set[dt.datetime]:
        """Return the subset of `hours` that have been fully written.

        A failed overwrite leaves the folder empty or containing Spark's `_temporary` folder.
        """
        entries = [path.rpartition("/") for path in self._matching(hours, "/*")]
        incomplete = {folder for folder, _, name in entries if name == "_temporary"}
        return {
            _parse_folder_hour(folder)
            for folder, _, _ in entries
            if folder not in incomplete
        }

    def has_files(self) -> bool:
        """Return whether any data files exist under the root."""
        return filesystem.has_data_files(self.spark, self.root)

    def land(
        self, lines: DataFrame, hours: Collection[dt.datetime] | None = None
    ) -> None:
        """Write the lines for `hours` (default: all), overwriting hours that already exist.

        All hours are written to a hidden staging folder in one job, so a source failure cannot
        corrupt existing data. New hours are then renamed into place, oldest first. Hours whose
        content is unchanged are not rewritten.
        """
        if hours is None:
            hours = distinct_hours(lines)
        else:
            lines = lines.filter(F.col("dump_hour").isin(list(hours)))
        if not hours:
            return
        lines_by_hour = lines.select("line", F.unix_seconds("dump_hour").alias("hour"))
        writer = lines_by_hour.hint("rebalance", "hour").write.partitionBy("hour")
        with filesystem.temporary_folder(self.spark, self.root, "_landing") as staging:
            writer.options(**_WRITE_OPTIONS).mode("append").text(staging)
            self._publish(
                {h: f"{staging}/hour={int(h.timestamp())}" for h in sorted(hours)}
            )

    def read(self) -> DataFrame:
        """Recursively read the lines of all files under the root."""
        return self._read(filesystem.glob_paths(self.spark, self.root))

    def read_day(self, day: dt.date) -> DataFrame:
        """Read the lines for one day without listing other folders."""
        return self._read(
            filesystem.glob_paths(self.spark, f"{self.root}/{day:%Y/%m/%d}")
        )

    def read_hours(self, hours: Iterable[dt.datetime]) -> DataFrame:
        """Read the lines for the given hours without listing other folders."""
        return self._read(self._matching(hours))

    def stream(self) -> DataFrame:
        """Stream lines with their `file` key. Each micro-batch processes all new files.

        Overrides Spark's defaults, which skip files copied in with a timestamp over a week old and
        fail on files replaced after listing, even though the replacement is picked up later.
        """
        options = _READ_OPTIONS | {"maxFileAge": "36500d", "ignoreMissingFiles": "true"}
        text_df = self.spark.readStream.options(**options).text(self.root)
        return _with_dump_hour(text_df, file_key(self.root))

    def _matching(self, hours: Iterable[dt.datetime], suffix: str = "") -> list[str]:
        folders = map(_relative_folder, hours)
        return filesystem.glob_paths_any(
            self.spark, self.root, (f + suffix for f in folders)
        )

    def _read(self, folders: list[str]) -> DataFrame:
        """Read the folders, repartitioning if at least half the cores would otherwise be idle."""
        if not folders:
            return create_empty_df(self.spark, record(dump_hour=TIMESTAMP, line=STRING))
        lines = _with_dump_hour(self.spark.read.options(**_READ_OPTIONS).text(folders))
        cores = self.spark.sparkContext.defaultParallelism
        return (
            lines.repartition(cores)
            if 2 * lines.rdd.getNumPartitions() <= cores
            else lines
        )

    def _publish(self, staged: dict[dt.datetime, str]) -> None:
        existing = set(map(_parse_folder_hour, self._matching(staged)))
        for hour, folder in staged.items():
            if not filesystem.exists(self.spark, folder):
                filesystem.write_text(self.spark, f"{folder}/_SUCCESS", "")
            if hour not in existing:
                filesystem.rename(self.spark, folder, self.folder(hour))
        run_concurrently(
            self.spark,
            (partial(self._replace, hour, staged[hour]) for hour in existing),
        )

    def _replace(self, hour: dt.datetime, staged_path: str) -> None:
        folder = self.folder(hour)
        new_df = self.spark.read.options(**_READ_OPTIONS).text(staged_path)
        old_df = self.spark.read.options(**_READ_OPTIONS, ignoreCorruptFiles=True).text(
            folder
        )
        if not self.complete([hour]) or _checksum(new_df) != _checksum(old_df):
            new_df.write.options(**_WRITE_OPTIONS).mode("overwrite").text(folder)


def _checksum(text_df: DataFrame) -> tuple:
    """Compute a checksum of the lines that is independent of row order and file count."""
    return tuple(
        text_df.agg(
            F.count("*"), F.sum(F.xxhash64("value").cast("decimal(28)"))
        ).first()
    )


def _relative_folder(hour: dt.datetime) -> str:
    return hour.astimezone(dt.UTC).strftime(HOUR_FOLDER_FORMAT)


def _parse_folder_hour(folder: str) -> dt.datetime:
    return dt.datetime(*map(int, folder.split("/")[-4:]), tzinfo=dt.UTC)


def _hour_from_path(path_col: str) -> Column:
    folder = F.regexp_extract(path_col, r"^.*/(\d{4}/\d\d/\d\d/\d\d)/", 1)
    return F.try_to_timestamp(F.concat(folder, F.lit("Z")), F.lit("yyyy/MM/dd/HHX"))


def _with_dump_hour(text_df: DataFrame, *extra_columns: Column) -> DataFrame:
    hour = _hour_from_path("_metadata.file_path").alias("dump_hour")
    return text_df.select(hour, F.col("value").alias("line"), *extra_columns)
