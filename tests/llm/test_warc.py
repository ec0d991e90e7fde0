"""Tests for WARC archiving and capture assembly. Pages and corrupt archives are synthetic."""

import gzip
import hashlib
import io
import zlib

import pytest

from commitlake.llm import corpus, queries, sql, warc
from commitlake.llm.archiving import archive_pages
from commitlake.llm.captures import assemble_captures, build_page_index
from tests.building import make_df
from tests.comparing import (
    assert_tables_equal,
    read_data_files,
    sort_rows,
    collect_sorted_rows,
)
from tests.llm.corpora import run_corpus_sql, add_colliding_columns


def record(record_type: str, name: str, *concurrent_ids: str) -> bytes:
    concurrent_fields = "".join(
        f"warc-concurrent-to: <{record_id}>\r\n" for record_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{name}>\r\n{concurrent_fields}"
    return f"{header}Content-Length: 1\r\n\r\nx\r\n\r\n".encode()


def test_edge_case_pages_round_trip_and_large_duplicate_payloads_become_revisits(
    spark, tmp_path
):
    large = "é" * 500
    small = "x" * 999
    injection = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [(page_id, f"https://a.example/{page_id}", large) for page_id in range(150)]
    rows += [
        rows[-1],
        rows[0],
        (None, None, large),
        (200, "u", small),
        (201, "u", small),
    ]
    rows += [
        (202, None, None),
        (203, "https://é.example/a b\r\nWARC-Type: x", injection),
    ]
    rows += [(204, "", "long " * 500_000)]
    pages = add_colliding_columns(make_df(spark, rows, corpus.pages.schema))
    archive_dir = str(tmp_path / "a b")
    manifest = archive_pages(pages, archive_dir, archive_bytes=5000)
    files = read_data_files(tmp_path / "a b")
    assert sorted(map(len, files.values())) == [
        size for (size,) in collect_sorted_rows(manifest, "bytes")
    ]
    first_member = zlib.decompressobj(31).decompress(next(iter(files.values())))
    assert (
        first_member.startswith(b"WARC/1.1\r\n")
        and first_member.count(b"WARC-Type") == 1
    )

    captures = assemble_captures(warc.read_records(spark, archive_dir))
    expected = []
    for page_id, _, html in set(rows):
        payload = (html or "").encode()
        type_and_original_id = (
            ("revisit", 149) if html == large and page_id != 149 else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_original_id,
            )
        )
    assert collect_sorted_rows(build_page_index(captures)) == sort_rows(expected)

    capture_rows = captures.toArrow().to_pylist()
    assert {(len(row["requests"]), len(row["metadata"])) for row in capture_rows} == {
        (1, 1)
    }
    payloads = [row["response"]["payload"] for row in capture_rows]
    assert payloads.count(large.encode()) == payloads.count(injection.encode()) == 1
    with pytest.raises(FileExistsError):
        archive_pages(pages, archive_dir)


def test_joins_records_across_files_regardless_of_reference_direction(spark, tmp_path):
    records_a = [record("response", "a", "ask-a"), record("request", "ask-b", "b", "c")]
    records_a += [record("warcinfo", "info"), record("metadata", "note-2", "note-1")]
    records_b = [record("request", "ask-a"), record("metadata", "note-1", "ask-a")]
    records_b += [
        record("revisit", "b"),
        record("resource", "c"),
        record("request", "lost", "gone"),
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(records_a))
    (tmp_path / "other.warc.gz").write_bytes(
        gzip.compress(b"".join(records_b + records_a))
    )
    actual = [
        (
            row.capture_id,
            bool(row.response),
            *([r.record_id for r in records] for records in row[2:]),
        )
        for row in assemble_captures(warc.read_records(spark, str(tmp_path))).collect()
    ]
    assert sorted(actual) == [
        ("<a>", True, ["<ask-a>"], ["<note-1>", "<note-2>"]),
        ("<b>", True, ["<ask-b>"], []),
        ("<c>", True, [], []),
        ("<lost>", False, ["<lost>"], []),
    ]


def test_parses_folded_header_as_single_value():
    archive = io.BytesIO(b"WARC/1.1\nNote: one\n\ttwo\nContent-Length: 0\n\n")
    assert [fields["note"] for fields, _ in warc.parse_records(archive)] == [
        ["one two"]
    ]


@pytest.mark.parametrize(
    "content", [b"junk\r\n", record("response", "a")[:-5], b"WARC/1.1\r\n"]
)
def test_rejects_corrupt_archive(content):
    with pytest.raises(ValueError):
        list(warc.parse_records(io.BytesIO(content)))


def test_empty_input_returns_no_captures(spark, tmp_path):
    assert archive_pages(
        make_df(spark, [], corpus.pages.schema), str(tmp_path)
    ).isEmpty()
    assert build_page_index(
        assemble_captures(warc.read_records(spark, str(tmp_path)))
    ).isEmpty()


def test_archived_pages_query_matches_reference_sql(spark, sample_data):
    actual = queries.archived_pages(spark, sample_data)
    assert_tables_equal(actual, run_corpus_sql(sql.ARCHIVED_PAGES, sample_data))
