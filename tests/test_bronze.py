"""Tests for bronze dump ingestion and line validation. Malformed lines are synthetic."""

import datetime as dt
import gzip
import json
from pathlib import Path

import pytest

from commitlake.bronze import archive, ingest, quarantine
from commitlake.schemas import (
    DELIVERED_EVENT_SCHEMA,
    EVENT_SCHEMA,
    LISTING_SCHEMA,
    RUN_SCHEMA,
)
from commitlake.sources.dumps import BronzeStore, parse_events, parse_pushes
from commitlake.sources.publishers import TableSource
from commitlake.sources.tables import FolderTable
from tests.building import at, dump_lines, make_df, make_payload_commit, push
from tests.comparing import read_data_files, collect_sorted_rows
from tests.corrupting import generate_injection_lines

NINE = "2025-01-31 09:00"
TEN = "2025-01-31 10:00"
ELEVEN = "2025-01-31 11:00"


@pytest.fixture
def store(spark, tmp_path):
    return BronzeStore(spark, str(tmp_path / "bronze"))


def test_selects_latest_published_hour_within_lookback_window(spark):
    listing = make_df(
        spark, [(at(NINE), at(TEN)), (at(TEN), at("2025-01-31 13:30"))], LISTING_SCHEMA
    )
    expected = {
        "2025-01-31 10:59": None,
        "2025-01-31 11:00": at(NINE),
        "2025-01-31 13:29": at(NINE),
        "2025-01-31 13:30": at(TEN),
        "2025-02-01 10:59": at(TEN),
        "2025-02-01 11:00": None,
    }
    runs = make_df(spark, enumerate(map(at, expected)), RUN_SCHEMA)
    assert collect_sorted_rows(
        ingest.select_latest_published_hours(runs, listing)
    ) == list(enumerate(expected.values()))
    assert collect_sorted_rows(
        ingest.select_latest_published_hours(runs, listing, ingest.LookbackWindow(25))
    )[-1] == (5, at(TEN))


def test_rejects_empty_lookback_window():
    with pytest.raises(ValueError):
        ingest.LookbackWindow(farthest=1)


def test_lands_lines_unchanged_as_gzip_in_hourly_partition(spark, store):
    lines = ['{"a":"é😀"}', "", "  ", "{cut", "{cut"]
    store.land(
        dump_lines(spark, {NINE: lines, TEN: ["not picked"]}), [at(NINE), at(ELEVEN)]
    )
    files = read_data_files(Path(store.root))
    assert {str(Path(name).parent) for name in files} == {"2025/01/31/09"}
    stored = b"".join(map(gzip.decompress, files.values())).decode()
    assert sorted(stored.splitlines()) == sorted(lines)
    assert (
        store.hours()
        == store.complete(map(at, (NINE, TEN, ELEVEN)))
        == {at(NINE), at(ELEVEN)}
    )


def test_reingesting_an_hour_overwrites_only_its_partition(spark, store):
    store.land(dump_lines(spark, {NINE: ["a", "b"], TEN: ["c"]}))
    other_hour_files = read_data_files(Path(store.folder(at(TEN))))
    store.land(dump_lines(spark, {NINE: ["d"]}))
    store.land(dump_lines(spark, {TEN: ["c"]}))
    assert collect_sorted_rows(store.read()) == [(at(NINE), "d"), (at(TEN), "c")]
    assert read_data_files(Path(store.folder(at(TEN)))) == other_hour_files


def test_reads_externally_downloaded_files_recursively(store):
    for event_id, folder in enumerate(
        ("2025/01/31/09", "2025/02/01/00/retry", "manual")
    ):
        Path(store.root, folder).mkdir(parents=True)
        content = gzip.compress(
            json.dumps(push(id=str(event_id))).encode() + b"\r\n\r\n"
        )
        Path(store.root, folder, "data.json.gz").write_bytes(content)
    actual = collect_sorted_rows(parse_events(store.read()), "id", "dump_hour")
    assert actual == [("0", at(NINE)), ("1", at("2025-02-01")), ("2", None)]
    assert len(store.read_day(dt.date(2025, 1, 31)).inputFiles()) == 1
    assert store.read_day(dt.date(2025, 1, 1)).isEmpty()


def test_parse_pushes_matches_plain_and_unicode_escaped_type(spark):
    lines = [
        push(id="1"),
        r'{"id":"2","type":"Push\u0045vent"}',
        push(id="PushEvent", type="x"),
    ]
    assert collect_sorted_rows(
        parse_pushes(dump_lines(spark, {NINE: lines})), "id"
    ) == [("1",), ("2",)]


def test_backfill_ingests_only_missing_and_partially_written_hours(spark, store):
    noon = "2025-01-31 12:00"
    store.land(dump_lines(spark, {NINE: ["old"], ELEVEN: ["old"]}))
    Path(store.folder(at(ELEVEN)), "_temporary").mkdir()
    Path(store.folder(at(TEN))).mkdir()
    existing_files = read_data_files(Path(store.folder(at(NINE))))
    listing = [(at(hour), at(noon)) for hour in (NINE, TEN, ELEVEN)] + [
        (at(noon), None)
    ]
    lines = dump_lines(spark, dict.fromkeys((NINE, TEN, ELEVEN, noon), ["a", "b"]))
    report = ingest.backfill(
        TableSource(make_df(spark, listing, LISTING_SCHEMA), lines), store.root
    )
    assert [row[1:] for row in collect_sorted_rows(report)] == [
        ("present", 1),
        ("backfilled", 2),
        ("backfilled", 2),
        ("unpublished", 0),
    ]
    assert read_data_files(Path(store.folder(at(NINE)))) == existing_files


def test_write_by_event_hour_round_trips_and_is_idempotent(spark, tmp_path):
    events = [
        push(
            id="1",
            created_at="2025-01-31T01:00:00+0530",
            commits=[None, make_payload_commit(None)],
        ),
        push(id="2", created_at="soon", actor=None),
        {**dict.fromkeys(EVENT_SCHEMA.names), "id": "3"},
    ]
    for _ in range(2):
        archive.write_by_event_hour(
            make_df(spark, events, EVENT_SCHEMA), str(tmp_path), "load-1"
        )
    stored = archive.read_by_event_hour(spark, str(tmp_path)).orderBy("id")
    assert stored.select(*EVENT_SCHEMA.names).toArrow().to_pylist() == events
    assert collect_sorted_rows(stored, "event_hour") == [
        (None,),
        (None,),
        (at("2025-01-30 19:00"),),
    ]


def test_appends_late_and_redelivered_events_idempotently(spark, tmp_path):
    duplicate_event = push(id="1", dump_hour=at(NINE))
    late_event = push(id="2", dump_hour=at(TEN))
    first_batch = [duplicate_event, duplicate_event]
    second_batch = [duplicate_event | {"dump_hour": at(TEN)}, late_event]
    archive.write_by_event_hour(
        make_df(spark, first_batch, DELIVERED_EVENT_SCHEMA), str(tmp_path)
    )
    files = read_data_files(tmp_path)
    for batch in (second_batch, first_batch + second_batch):
        archive.write_by_event_hour(
            make_df(spark, batch, DELIVERED_EVENT_SCHEMA), str(tmp_path)
        )
    stored = archive.read_by_event_hour(spark, str(tmp_path))
    assert collect_sorted_rows(stored, "id") == [("1",), ("1",), ("1",), ("2",)]
    assert files.items() < read_data_files(tmp_path).items()
    assert all(
        Path(name).match("year=2025/month=1/day=31/hour=9/*.json.gz") for name in files
    )


def test_each_line_is_accepted_or_quarantined_with_first_validation_error(
    spark, tmp_path
):
    invalid_by_reason = {
        "blank": " \t",
        "bad_json": '{"type":"PushEvent"',
        "no_type": push(type=None),
        "bad_id": push(id="9" * 20, created_at="soon"),
        "bad_time": push(created_at="2025-02-30T00:00:00Z", commits=None),
        "no_commits": push(commits="none"),
        "bad_commit": push(commits=[make_payload_commit(), None]),
    }
    valid_events = [push(), push(commits=[]), push(type="WatchEvent", id=None)]
    lines = dump_lines(spark, {NINE: [*invalid_by_reason.values(), *valid_events]})
    validated_table = FolderTable(
        spark, str(tmp_path / "screened"), quarantine.VALIDATED_LINES
    )
    for _ in range(2):
        quarantine.validate_and_store_lines(lines, validated_table)
    quarantined = quarantine.quarantined(validated_table)
    assert [
        reason for _, reason in collect_sorted_rows(quarantined, "line_id", "reason")
    ] == list(invalid_by_reason)
    assert collect_sorted_rows(
        quarantined.drop("reason").union(quarantine.accepted(validated_table))
    ) == collect_sorted_rows(lines)


def test_quarantines_pushes_with_trailing_text_or_numeric_commit(spark):
    malformed_lines = sorted(generate_injection_lines(json.dumps(push())))
    numeric_commit_push = push(
        commits=[make_payload_commit(), 7, make_payload_commit()]
    )
    lines = dump_lines(spark, {NINE: [*malformed_lines, numeric_commit_push]})
    reasons = [
        reason
        for _, reason in collect_sorted_rows(
            quarantine.add_quarantine_reason(lines), "line_id", "reason"
        )
    ]
    assert reasons == ["bad_json"] * len(malformed_lines) + ["bad_commit"]
    parsed = parse_events(lines).select("type", "payload.commits.sha")
    assert collect_sorted_rows(parsed) == [(None, None)] * len(malformed_lines) + [
        ("PushEvent", ["a1", None, "a1"])
    ]
