"""Tests for downloading dumps, using a local directory of synthetic dumps as the remote site."""

import gzip
import os
from pathlib import Path
from unittest import mock
from urllib.error import HTTPError, URLError

import pytest

from commitlake.bronze import ingest
from commitlake.schemas import RUN_SCHEMA
from commitlake.sources import publishers
from commitlake.sources.dumps import BronzeStore
from tests.building import at, make_df
from tests.comparing import read_data_files, collect_sorted_rows

NINE, TEN, ELEVEN = (at(f"2025-01-31 {hour}:00") for hour in ("09", "10", "11"))
CONTENT = '{"a":"é😀"}\n\n{cut\n'.encode() + b"not \xff UTF-8\n"


@pytest.fixture
def site(tmp_path) -> Path:
    """Create a site where the 09:00 dump is on time, 10:00 is very late and 11:00 is missing."""
    for name, published_at in (
        ("2025-01-31-9.gz", TEN),
        ("2025-01-31-10.gz", at("2025-02-01")),
    ):
        (tmp_path / name).write_bytes(gzip.compress(CONTENT))
        os.utime(tmp_path / name, (published_at.timestamp(),) * 2)
    return tmp_path


@pytest.fixture
def source(spark, site):
    url_template = site.as_uri() + "/{hour:%Y-%m-%d}-{hour.hour}.gz"
    return publishers.WebSource(spark, url_template, [NINE, TEN, ELEVEN])


def test_latest_published_dump_is_ingested_byte_for_byte(spark, source, tmp_path):
    assert collect_sorted_rows(source.listing) == [
        (NINE, TEN),
        (TEN, at("2025-02-01")),
        (ELEVEN, None),
    ]
    runs_df = make_df(spark, [(1, at("2025-01-31 14:00"))], RUN_SCHEMA)
    report_df = ingest.ingest(runs_df, source, str(tmp_path / "bronze"))
    assert collect_sorted_rows(report_df, "dump_hour", "line_count") == [(NINE, 4)]
    assert [
        gzip.decompress(data) for data in read_data_files(tmp_path / "bronze").values()
    ] == [CONTENT]


def test_truncated_download_leaves_ingested_hour_unchanged(
    spark, site, source, tmp_path
):
    store = BronzeStore(spark, str(tmp_path / "bronze"))
    store.land(source.fetch([NINE]), [NINE])
    files_before = read_data_files(tmp_path / "bronze")
    (site / "2025-01-31-9.gz").write_bytes(gzip.compress(CONTENT)[:-12])
    with pytest.raises(Exception, match="EOFError"):
        store.land(source.fetch([NINE, TEN]), [NINE, TEN])
    assert read_data_files(tmp_path / "bronze") == files_before


def test_only_not_found_marks_hour_as_unpublished():
    def probe(error: URLError):
        with mock.patch.object(publishers, "urlopen", side_effect=error):
            return next(
                publishers._probe_last_modified("https://dumps.example/1.gz")
            ).to_pylist()

    assert probe(HTTPError("", 404, "Not Found", None, None)) == [None]
    for transient_error in (
        HTTPError("", 503, "Unavailable", None, None),
        URLError(TimeoutError()),
    ):
        with pytest.raises(URLError):
            probe(transient_error)
