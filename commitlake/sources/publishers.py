"""Sources of hourly dumps, backed by either a website or existing tables."""

import datetime as dt
import gzip
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from email.utils import parsedate_to_datetime
from functools import cached_property
from http import HTTPStatus
from typing import Protocol
from urllib.error import URLError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from commitlake.schemas import BINARY, LISTING_SCHEMA, TIMESTAMP, record
from commitlake.sources.shipping import ship_library

TIMEOUT_SECONDS = 60

_BYTES_PER_BATCH = 16 * 2**20
_INSTANT = pa.timestamp("us", "UTC")


class Source(Protocol):
    """The interface that a dump source must implement for ingestion."""

    @property
    def listing(self) -> DataFrame:
        """The `published_at` timestamp for each `dump_hour`, or null if not yet published."""

    def fetch(self, hours: Collection[dt.datetime]) -> DataFrame:
        """Return `dump_hour` and `line` rows for `hours`. Other hours may also be included."""


@dataclass(frozen=True)
class TableSource:
    """A source for dumps already stored in a table."""

    listing: DataFrame
    lines: DataFrame

    def fetch(self, hours: Collection[dt.datetime]) -> DataFrame:
        """Return all lines, relying on predicate pushdown of the caller's hour filter."""
        return self.lines


@dataclass(frozen=True)
class WebSource:
    """A source for the given `hours` of a website that publishes one gzip file per hour.

    `url` is a template such as `https://dumps.example/{hour:%Y-%m-%d-%H}.json.gz`. Each hour is
    probed and downloaded in a separate task, which buffers only a few megabytes at a time.
    """

    spark: SparkSession
    url: str
    hours: Collection[dt.datetime]

    @cached_property
    def listing(self) -> DataFrame:
        """One row per hour, fetched once and cached. Errors other than "not found" are raised."""
        return self.spark.createDataFrame(
            self._for_each(self.hours, _probe_last_modified, LISTING_SCHEMA).toArrow()
        )

    def fetch(self, hours: Collection[dt.datetime]) -> DataFrame:
        """Return the lines for `hours`, byte for byte. Each Spark action downloads them again."""
        raw_df = self._for_each(
            hours, _download, record(dump_hour=TIMESTAMP, line=BINARY)
        )
        return raw_df.withColumn("line", F.col("line").cast("string"))

    def _for_each(
        self,
        hours: Collection[dt.datetime],
        request_fn: Callable[[str], Iterator[pa.Array]],
        schema: StructType,
    ) -> DataFrame:
        """Call `request_fn` on each hour's URL and pair the resulting values with that hour."""
        hour_urls = [
            (hour, self.url.format(hour=hour.astimezone(dt.UTC))) for hour in hours
        ]

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for index in (
                index for batch in batches for index in batch["id"].to_pylist()
            ):
                hour, url = hour_urls[index]
                for values in request_fn(url):
                    hour_array = pa.repeat(pa.scalar(hour, _INSTANT), len(values))
                    yield pa.record_batch([hour_array, values], names=schema.names)

        ship_library(self.spark)
        indexes = self.spark.range(len(hour_urls), numPartitions=max(len(hour_urls), 1))
        return indexes.mapInArrow(fetch_partition, schema)


def _probe_last_modified(url: str) -> Iterator[pa.Array]:
    """Yield the Last-Modified time: the Unix epoch without that header, null for a missing file."""
    try:
        with urlopen(Request(url, method="HEAD"), timeout=TIMEOUT_SECONDS) as response:
            last_modified = response.headers.get(
                "Last-Modified", "1 Jan 1970 00:00 GMT"
            )
        published_at = parsedate_to_datetime(last_modified)
    except URLError as error:
        not_found = getattr(error, "code", None) == HTTPStatus.NOT_FOUND
        if not (not_found or isinstance(error.reason, FileNotFoundError)):
            raise
        published_at = None
    yield pa.array([published_at], _INSTANT)


def _download(url: str) -> Iterator[pa.Array]:
    with urlopen(url, timeout=TIMEOUT_SECONDS) as response, gzip.open(response) as dump:
        while lines := dump.readlines(_BYTES_PER_BATCH):
            yield pa.array([line.removesuffix(b"\n") for line in lines], pa.binary())
