"""Tests for folder and catalog tables, including recovery from interrupted writes."""

import shutil
import uuid
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from commitlake.schemas import INT, LONG, STRING, record
from commitlake.sources import changelog, filesystem
from commitlake.sources.ledger import Ledger
from commitlake.sources.tables import (
    TABLE_FORMAT_CONF,
    FolderTable,
    TableLayout,
    open_table,
)
from tests.building import make_df
from tests.comparing import read_data_files, collect_sorted_rows
from tests.stopping import Stop, inject_failure

LAYOUT = TableLayout(record(name=STRING, part=INT, size=LONG), partition_by=("part",))
ROWS = [("a", 1, 10), ("b", 2, 20), ("c", None, 30)]


@pytest.fixture(params=["folder", "catalog"])
def location(request, tmp_path):
    return (
        str(tmp_path / "table")
        if request.param == "folder"
        else f"table:t{uuid.uuid4().hex}"
    )


@pytest.fixture
def table(spark, location):
    return open_table(spark, location, LAYOUT)


@pytest.fixture
def folder(spark, tmp_path):
    folder_table = FolderTable(spark, str(tmp_path / "table"), LAYOUT)
    folder_table.append(rows(spark, *ROWS))
    return folder_table


def rows(spark, *values):
    return make_df(spark, values, LAYOUT.schema)


def test_append_creates_table_then_adds_rows(spark, table):
    assert not table.exists() and table.read_or_empty().isEmpty()
    table.append(rows(spark, *ROWS))
    table.append(rows(spark, ROWS[0]).select("size", "part", "name"))
    assert table.exists()
    assert table.read().schema == LAYOUT.schema
    assert collect_sorted_rows(table.read()) == [ROWS[0], *ROWS]


def test_replace_partitions_overwrites_only_partitions_in_input(spark, table):
    table.replace_partitions(rows(spark, *ROWS))
    table.replace_partitions(rows(spark, ("x", 2, 1), ("y", None, 2), ("z", 3, 3)))
    table.replace_partitions(rows(spark))
    assert collect_sorted_rows(table.read()) == [
        ROWS[0],
        ("x", 2, 1),
        ("y", None, 2),
        ("z", 3, 3),
    ]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "STATIC"


def test_empty_write_creates_table(spark, table):
    table.replace_partitions(rows(spark))
    assert table.exists() and table.read().isEmpty()


def test_create_or_replace_drops_old_partitions(spark, table):
    table.create_or_replace(rows(spark, *ROWS))
    table.create_or_replace(rows(spark, ("x", 2, 1)))
    assert collect_sorted_rows(table.read()) == [("x", 2, 1)]


def test_added_columns_persist_and_default_to_null(spark, table, location):
    table.append(rows(spark, ROWS[0]))
    table.add_columns(record(note=STRING))
    table.add_columns(record(note=STRING))
    table.append(rows(spark, ROWS[1]).withColumn("note", F.lit("new")))
    table.append(rows(spark, ROWS[2]))
    stored_df = open_table(spark, location, LAYOUT).read()
    assert collect_sorted_rows(stored_df, "name", "note") == [
        ("a", None),
        ("b", "new"),
        ("c", None),
    ]


def test_append_rejects_missing_or_unknown_columns(spark, table):
    for invalid_df in (
        rows(spark).drop("size"),
        rows(spark).withColumn("note", F.lit(1)),
    ):
        with pytest.raises(ValueError, match="has columns"):
            table.append(invalid_df)


def test_partition_overwrite_preserves_files_in_other_partitions(spark, folder):
    files_before = read_data_files(Path(folder.location) / "part=1")
    folder.replace_partitions(rows(spark, ("x", 2, 1)))
    folder.revise(rows(spark, ("x", 2, 5), ("y", 2, 6)))
    assert read_data_files(Path(folder.location) / "part=1") == files_before
    assert collect_sorted_rows(folder.read_partitions([(2,), (9,)])) == [
        ("x", 2, 5),
        ("y", 2, 6),
    ]


def test_revise_moves_rows_and_clears_source_partitions(spark, table):
    table.append(rows(spark, *ROWS, ("d", 3, 40)))
    moved_df = table.read_partitions([(None,), (3,)]).withColumn("part", F.lit(2))
    table.revise(moved_df, [(None,), (2,), (3,)])
    assert collect_sorted_rows(table.read()) == [ROWS[0], ("c", 2, 30), ("d", 2, 40)]
    assert not list(Path(table.location).glob("_draft*"))


def test_recover_completes_interrupted_revision_from_staged_data(folder):
    moved_df = folder.read().withColumn("part", F.lit(1))
    with inject_failure(FolderTable, "partitions_of"), pytest.raises(Stop):
        folder.revise(moved_df, [(1,), (2,), (None,)])
    assert folder.read().count() > len(ROWS)
    folder.recover()
    assert collect_sorted_rows(folder.read()) == [
        (name, 1, size) for name, _, size in ROWS
    ]


@pytest.mark.parametrize("rename", [1, 2])
def test_interrupted_table_swap_loses_no_data(folder, rename):
    doubled_df = folder.read().withColumn("size", F.col("size") * 2)
    with inject_failure(filesystem, "rename", call=rename), pytest.raises(Stop):
        folder.create_or_replace(doubled_df)
    folder.recover()
    assert collect_sorted_rows(folder.read()) == [
        (name, part, size * rename) for name, part, size in ROWS
    ]


def test_append_does_not_commit_output_of_aborted_write(spark, folder):
    root = Path(folder.location)
    shutil.copytree(
        root / "part=1", root / "_temporary/0/task_202501010000_0001_m_000000/part=7"
    )
    folder.append(rows(spark, ("d", 1, 40)))
    assert collect_sorted_rows(folder.read()) == [*ROWS, ("d", 1, 40)]


def test_ledger_persists_entries(spark, location):
    assert Ledger(spark, location).is_empty() and "a" not in Ledger(spark, location)
    Ledger(spark, location).record(["a", "b"])
    Ledger(spark, location).record([])
    Ledger(spark, location).record(["c"])
    assert "a" in Ledger(spark, location) and "d" not in Ledger(spark, location)
    candidates_df = make_df(spark, zip("abcd"), record(entry=STRING))
    assert collect_sorted_rows(Ledger(spark, location).unrecorded(candidates_df)) == [
        ("d",)
    ]


@pytest.mark.parametrize("partition_by", [(), ("part",)])
def test_changelog_compaction_bounds_file_count(
    spark, tmp_path, monkeypatch, partition_by
):
    def aggregate_max_size(entries_df):
        return entries_df.groupBy("name", "part").agg(F.max("size").alias("size"))

    monkeypatch.setattr(changelog, "FOLD_AFTER_WRITES", 3)
    log = changelog.ChangeLog(
        spark,
        str(tmp_path),
        TableLayout(LAYOUT.schema, partition_by),
        aggregate_max_size,
    )
    for size in (1, 5, 2, 5):
        log.add(rows(spark, ("a", None, size), (f"only {size}", None, 0)))
    assert collect_sorted_rows(log.read()) == [
        ("a", None, 5),
        *((f"only {n}", None, 0) for n in (1, 2, 5)),
    ]
    assert len(read_data_files(tmp_path)) == 2


def test_catalog_table_uses_file_format_from_session_config(spark):
    table_name = f"t{uuid.uuid4().hex}"
    orc_session = spark.newSession()
    orc_session.conf.set(TABLE_FORMAT_CONF, "orc")
    table = open_table(orc_session, f"table:{table_name}", LAYOUT)
    table.append(rows(orc_session, *ROWS))
    table.replace_partitions(rows(orc_session, ("x", 2, 1)))
    assert collect_sorted_rows(table.read()) == [ROWS[0], ROWS[2], ("x", 2, 1)]
    assert all(path.endswith(".orc") for path in table.read().inputFiles())


def test_transactional_format_uses_atomic_write_operations(spark):
    table = open_table(spark, "table:lake.rows", LAYOUT, "iceberg")
    input_df = rows(spark, *ROWS)
    with mock.patch.object(type(input_df), "writeTo") as write_to:
        with mock.patch.object(table, "schema", return_value=LAYOUT.schema):
            with mock.patch.object(table, "exists", side_effect=[False, True, True]):
                table.append(input_df)
                table.append(input_df)
                table.replace_partitions(input_df)
    writer = mock.call("lake.rows")
    create_chain = writer.using("iceberg").partitionedBy("part").createOrReplace()
    expected_chains = (create_chain, writer.append(), writer.overwritePartitions())
    assert write_to.mock_calls == [
        call for chain in expected_chains for call in chain.call_list()
    ]
