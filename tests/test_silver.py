"""Tests for event cleaning and silver table maintenance."""

import datetime as dt
import uuid
from pathlib import Path

import pytest

from commitlake.schemas import EVENT_SCHEMA, SILVER_COMMIT_SCHEMA
from commitlake.silver import compaction, heads, loading, repair
from commitlake.silver.cleaning import clean_events
from tests.building import at, commit, dump_lines, make_df, make_payload_commit, push
from tests.comparing import read_data_files, collect_sorted_rows


@pytest.fixture
def silver(spark, tmp_path):
    return loading.open_silver(spark, str(tmp_path / "silver"))


def run_clean_events(spark, *events):
    return clean_events(make_df(spark, events, EVENT_SCHEMA))


def test_push_is_flattened_to_one_normalized_row_per_commit(spark):
    payload_commit = make_payload_commit(
        "a1", " \tAnn ", "  ANN@Mail.Example ", message=" fix 😀\n "
    )
    event = push("refs/heads/feat/x", " acme/app/x ", id="42", commits=[payload_commit])
    cleaned_df = run_clean_events(
        spark, event | {"created_at": "2025-02-01T03:00:00+0530"}
    )
    assert cleaned_df.dtypes == make_df(spark, []).dtypes
    assert cleaned_df.toArrow().to_pylist() == [
        commit(
            "2025-01-31 21:30",
            event_id=42,
            repo_name="acme/app/x",
            ref="feat/x",
            head_sha="h1",
            before_sha="h0",
            commit_sha="a1",
            author_name="\tAnn",
            commit_message="fix 😀\n",
            commit_message_length=6,
            commit_url="https://x.example",
        )
    ]


def test_drops_non_push_events_and_rows_missing_required_fields(spark):
    events = [push(type=event_type) for event_type in ("WatchEvent", "pushevent", None)]
    events += [
        push(commits=commits)
        for commits in (None, [], [None, make_payload_commit(None)])
    ]
    assert run_clean_events(
        spark, *events, push(id=None), push(created_at=None), push(payload=None)
    ).isEmpty()


def test_nulls_are_filled_before_text_is_trimmed(spark):
    sparse_event = push(
        payload={"commits": [{"sha": "a"}, make_payload_commit("b", name="  ")]},
        repo=None,
    )
    first, second = (
        run_clean_events(spark, sparse_event).orderBy("commit_sha").collect()
    )
    assert {first.ref, first.head_sha, first.before_sha, first.author_email} == {
        "unknown"
    }
    assert (first.author_name, second.author_name) == ("unknown", "")
    assert (first.commit_message, first.commit_message_length) == ("No message", 10)
    assert (first.commit_url, first.repo_name, first.repo_owner) == (
        "No URL",
        None,
        None,
    )


def test_unparsable_ids_and_timestamps_become_null_without_dropping_row(spark):
    cleaned_df = run_clean_events(
        spark, push(id="evt-1", created_at="soon"), push(id="evt-2")
    )
    assert collect_sorted_rows(cleaned_df, "event_id", "created_at", "year") == [
        (None, None, None)
    ]


def test_deduplication_keeps_smallest_row_per_event_and_commit(spark):
    earlier_duplicate = push(
        id="1", created_at="2025-01-31T10:00:00+05", repo_name="z/z"
    )
    cleaned_df = run_clean_events(
        spark,
        push(id="1"),
        earlier_duplicate,
        push(id="2", commits=[make_payload_commit()] * 2),
    )
    assert collect_sorted_rows(cleaned_df, "event_id", "repo_name") == [
        (1, "z/z"),
        (2, "acme/app"),
    ]


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_find_missing_rows_matches_keys_across_partitions(spark, broadcast_limit):
    existing_rows = [
        commit("2024-01-01"),
        commit(None),
        commit(event_id=None),
        commit(),
    ]
    duplicate_rows = [
        row | {"created_at": at("2025-02-02")} for row in existing_rows[:3]
    ]
    new_rows = [
        commit(),
        commit(event_id=None),
        existing_rows[3] | {"commit_sha": "other"},
    ]
    batch_df = make_df(spark, duplicate_rows + new_rows)
    missing_df = loading.find_missing_rows(
        batch_df, make_df(spark, existing_rows), broadcast_limit
    )
    assert collect_sorted_rows(missing_df) == collect_sorted_rows(
        make_df(spark, new_rows)
    )


def test_partial_load_resumes_idempotently_and_preserves_existing_files(spark, silver):
    batch = [commit("2025-01-10"), commit("2025-01-11"), commit(None)]
    silver.append(make_df(spark, [batch[0], batch[0]]))
    files_before = read_data_files(Path(silver.location))
    assert loading.insert_missing(silver, make_df(spark, batch)).count() == 2
    files_after = read_data_files(Path(silver.location))
    assert loading.insert_missing(silver, make_df(spark, batch)).isEmpty()
    assert (
        files_before.items()
        < files_after.items()
        == read_data_files(Path(silver.location)).items()
    )
    assert collect_sorted_rows(silver.read()) == collect_sorted_rows(
        make_df(spark, [batch[0], *batch])
    )


def test_repair_removes_duplicates_and_stale_partitions_and_is_idempotent(
    spark, silver
):
    valid_row = commit("2025-01-10 23:00")
    null_timestamp_row = commit(None)
    later_duplicate = valid_row | {
        "created_at": valid_row["created_at"] + dt.timedelta(days=3),
        "day": 13,
    }
    silver.append(
        make_df(
            spark,
            [valid_row | {"day": 11}] * 2
            + [later_duplicate, null_timestamp_row | {"year": 2020}],
        )
    )
    for _ in range(2):
        repair.repair(silver)
        assert collect_sorted_rows(silver.read()) == collect_sorted_rows(
            make_df(spark, [valid_row, null_timestamp_row])
        )
    assert len(list(Path(silver.location).glob("year=*/month=*/day=*"))) == 2


def test_compaction_merges_small_files_and_preserves_rows(spark, silver):
    repeated_rows = [commit("2025-01-10"), commit(None)]
    single_file_row = commit("2025-01-11")
    silver.append(make_df(spark, [*repeated_rows, single_file_row]))
    silver.append(make_df(spark, repeated_rows))
    single_file_partition = Path(silver.location, "year=2025/month=1/day=11")
    files_before = read_data_files(single_file_partition)
    assert compaction.compact(silver, small_bytes=1) == set()
    assert compaction.compact(silver) == {(2025, 1, 10), (None, None, None)}
    assert compaction.compact(silver) == set()
    assert collect_sorted_rows(silver.read()) == collect_sorted_rows(
        make_df(spark, [*repeated_rows, *repeated_rows, single_file_row])
    )
    assert read_data_files(single_file_partition) == files_before


def test_catalog_table_supports_compaction_repair_and_head_upserts(spark):
    location = f"table:t{uuid.uuid4().hex}"
    row = commit("2025-01-10")
    silver = loading.open_silver(spark, location)
    for day in (10, 10, 11):
        silver.append(make_df(spark, [row | {"day": day}]))
    assert compaction.compact(silver) == {(2025, 1, 10)}
    assert (silver.read().count(), len(silver.read().inputFiles())) == (3, 2)
    repair.repair(silver, in_place=True)
    assert collect_sorted_rows(silver.read()) == collect_sorted_rows(
        make_df(spark, [row])
    )
    heads_table = heads.open_heads(spark, f"{location}_heads")
    assert [
        heads.upsert_heads(heads_table, silver.read()).count() for _ in range(2)
    ] == [1, 0]


def test_push_detail_columns_are_added_without_rewrite_and_preserved_by_repair(
    spark, silver
):
    silver.append(make_df(spark, [commit(event_id=1)]))
    files_before = read_data_files(Path(silver.location))
    event = push(id="2")
    event["payload"] |= {"push_id": 77, "size": "3"}
    loading.append_with_push_details(
        silver, dump_lines(spark, {"2025-01-31 09:00": [event]})
    )
    assert files_before.items() < read_data_files(Path(silver.location)).items()
    repair.repair(silver)
    assert silver.read().columns == [
        *SILVER_COMMIT_SCHEMA.names,
        "push_id",
        "push_size",
    ]
    assert collect_sorted_rows(silver.read(), "push_id", "push_size") == [
        (None, None),
        (77, None),
    ]


def test_upsert_heads_applies_only_newer_known_heads(spark, tmp_path):
    heads_table = heads.open_heads(spark, str(tmp_path / "heads"))
    heads.upsert_heads(
        heads_table, make_df(spark, [commit(ref=ref, head_sha="old") for ref in "abc"])
    )
    batch = [
        commit("2025-01-11", ref="a", head_sha="new"),
        commit("2025-01-09", ref="b", head_sha="late"),
        commit("2025-01-11", ref="c", head_sha="unknown"),
        commit("2025-01-01", ref="d", head_sha="first"),
    ]
    changes_df = heads.upsert_heads(heads_table, make_df(spark, batch))
    assert collect_sorted_rows(changes_df, "ref", "change") == [
        ("a", "updated"),
        ("d", "inserted"),
    ]
    files_before = read_data_files(Path(heads_table.location))
    assert heads.upsert_heads(heads_table, make_df(spark, batch)).isEmpty()
    assert read_data_files(Path(heads_table.location)) == files_before
    head_by_ref = dict(collect_sorted_rows(heads_table.read(), "ref", "head_sha"))
    assert head_by_ref == {"a": "new", "b": "old", "c": "old", "d": "first"}
