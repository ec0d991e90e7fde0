"""Tests for migrating a path-based lake to catalog tables."""

import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from commitlake.cli import parse_args
from commitlake.gold import activity
from commitlake.gold.publishing import publish
from commitlake.plans import migration
from commitlake.plans.migration import (
    LakeTables,
    compare_lakes,
    load_and_maintain,
    migrate,
)
from commitlake.schemas import (
    DAY_PARTITION_COLUMNS,
    DOUBLE,
    EVENT_SCHEMA,
    LONG,
    STRING,
    record,
)
from commitlake.session import session_setting
from commitlake.silver.heads import upsert_heads
from commitlake.sources.tables import CatalogTable
from tests.building import at, commit, make_df, push
from tests.comparing import assert_tables_equal, read_data_files, collect_sorted_rows
from tests.stopping import Stop, inject_failure


@pytest.fixture
def namespace() -> str:
    return f"lake_{uuid.uuid4().hex}"


def test_migration_and_incremental_load_are_idempotent(spark, tmp_path, namespace):
    source_lake = LakeTables.in_folder(spark, str(tmp_path))
    history_df = make_df(
        spark, [commit()] * 4 + [commit(author_name="Bo"), commit(None)]
    )
    source_lake.silver.append(history_df)
    upsert_heads(source_lake.heads, history_df)
    publish(history_df, source_lake.gold_root)
    source_files = read_data_files(tmp_path)
    events_df = make_df(spark, [push(), push("refs/heads/dev")], EVENT_SCHEMA)

    for _ in range(2):
        catalog_lake = migrate(spark, str(tmp_path), namespace, "orc")
        load_and_maintain(catalog_lake, events_df)
        assert collect_sorted_rows(compare_lakes(source_lake, catalog_lake)) == [
            ("branch_activity", 2025, 1, 10, 1, 1, 0),
            ("branch_heads", None, None, None, 1, 2, 2),
            ("contributor_consistency", 2025, 1, None, 2, 2, 1),
            ("repo_health", 2025, 1, 10, 1, 1, 0),
            ("silver", None, None, None, 1, 1, 0),
            ("silver", 2025, 1, 10, 5, 5, 0),
            ("silver", 2025, 1, 31, 0, 2, 2),
        ]
    assert read_data_files(tmp_path) == source_files
    catalog_files = [
        file
        for table in catalog_lake.by_name().values()
        for file in table.read().inputFiles()
    ]
    assert all(file.endswith(".orc") for file in catalog_files)
    columns = spark.catalog.listColumns(f"{namespace}.silver")
    assert (
        tuple(column.name for column in columns if column.isPartition)
        == DAY_PARTITION_COLUMNS
    )


@pytest.mark.parametrize(
    "change", [{"actor_login": None, "repo_name": "x"}, {"day": 11}]
)
def test_mismatched_target_raises_on_every_run(spark, tmp_path, namespace, change):
    row = commit(actor_login="x", repo_name=None)
    LakeTables.in_folder(spark, str(tmp_path)).silver.append(make_df(spark, [row]))
    with inject_failure(migration, "_verify"), pytest.raises(Stop):
        migrate(spark, str(tmp_path), namespace)
    LakeTables.in_catalog(spark, namespace).silver.create_or_replace(
        make_df(spark, [row | change])
    )
    for _ in range(2):
        with pytest.raises(migration.MigrationMismatchError, match="2025, 1, 10"):
            migrate(spark, str(tmp_path), namespace)


def test_migrate_command_copies_columns_added_by_schema_evolution(
    spark, tmp_path, namespace
):
    silver = LakeTables.in_folder(spark, str(tmp_path)).silver
    silver.add_columns(record(push_id=LONG))
    silver.append(make_df(spark, [commit()]).withColumn("push_id", F.lit(7)))
    args = parse_args(["migrate", "--lake", str(tmp_path), "--namespace", namespace])
    args.action(spark, args)
    assert_tables_equal(
        LakeTables.in_catalog(spark, namespace).silver.read(), silver.read()
    )


def test_migration_avoids_shuffle_and_preserves_file_count(
    spark, tmp_path, namespace, monkeypatch, capsys
):
    def arrange_and_explain(table, df, original_arranged=CatalogTable._arranged):
        (output_df := original_arranged(table, df)).explain()
        return output_df

    silver = LakeTables.in_folder(spark, str(tmp_path)).silver
    days = range(1, 2 * migration.OPEN_FILES)
    silver.append(
        make_df(spark, [commit(f"2025-01-{day:02} 12:00") for day in days] * 2)
    )
    monkeypatch.setattr(CatalogTable, "_arranged", arrange_and_explain)
    with session_setting(spark, "spark.sql.files.openCostInBytes", "0"):
        migrated_df = migrate(spark, str(tmp_path), namespace).silver.read()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Exchange" not in plan
    assert len(migrated_df.inputFiles()) == len(days)
    assert_tables_equal(migrated_df, silver.read())


def test_compare_lakes_does_not_shuffle_commit_messages(
    spark, tmp_path, namespace, capsys
):
    source_lake = LakeTables.in_folder(spark, str(tmp_path))
    source_lake.silver.append(make_df(spark, [commit()]))
    compare_lakes(source_lake, migrate(spark, str(tmp_path), namespace)).explain()
    shuffles = [
        line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
    ]
    assert shuffles and not any("commit_message" in line for line in shuffles)


def test_compare_lakes_distinguishes_rows_with_similar_string_representations(
    spark, tmp_path
):
    unequal_pairs = [
        (
            {"actor_login": "x", "repo_name": None},
            {"actor_login": None, "repo_name": "x"},
        ),
        (
            {"actor_login": "a,b", "repo_name": "c"},
            {"actor_login": "a", "repo_name": "b,c"},
        ),
        ({"actor_login": None}, {"actor_login": ""}),
        (
            {"created_at": at("2025-01-10 12:00")},
            {"created_at": at("2025-01-10 12:00:00.000001")},
        ),
        (
            {"created_at": at("2024-10-27 00:30")},
            {"created_at": at("2024-10-27 01:30")},
        ),
        ({"weight": 0.3}, {"weight": 0.1 + 0.2}),
        ({"tags": ["a, b"]}, {"tags": ["a", "b"]}),
    ]
    equal_pairs = [
        ({"weight": 0.0}, {"weight": -0.0}),
        ({"weight": float("nan")}, {"weight": float("nan")}),
        ({"event_id": None, "tags": [None]}, {"event_id": None, "tags": [None]}),
    ]
    base_row = commit()
    pairs_by_day = dict(enumerate(unequal_pairs + equal_pairs, 1))
    lakes = [
        LakeTables.in_folder(spark, str(tmp_path / name)) for name in ("old", "new")
    ]
    for lake_index, lake in enumerate(lakes):
        lake.silver.add_columns(record(weight=DOUBLE, tags=ArrayType(STRING)))
        rows = [
            base_row | pair[lake_index] | {"day": day}
            for day, pair in pairs_by_day.items()
        ]
        lake.silver.append(
            make_df(spark, rows * (lake_index + 1), lake.silver.schema())
        )
    with session_setting(spark, "spark.sql.session.timeZone", "Europe/Berlin"):
        assert collect_sorted_rows(compare_lakes(*lakes)) == [
            ("silver", 2025, 1, day, 1, 2, 2 if day <= len(unequal_pairs) else 0)
            for day in pairs_by_day
        ]


@pytest.mark.parametrize("chosen", [None, "snappy"])
def test_both_lakes_use_zstd_unless_session_overrides_codec(
    spark, tmp_path, namespace, chosen
):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    silver = LakeTables.in_folder(session, str(tmp_path)).silver
    silver.append(make_df(session, [commit()]))
    migrated_silver = migrate(session, str(tmp_path), namespace).silver
    migrated_silver.append(make_df(session, [commit()]))
    files = [*silver.read().inputFiles(), *migrated_silver.read().inputFiles()]
    assert [file.split(".")[-2] for file in files] == [chosen or "zstd"] * 3


def test_gold_input_is_materialized_without_shuffle(spark, monkeypatch, capsys):
    monkeypatch.setattr(activity, "materialize", lambda df, label: df.explain())
    activity.materialize_human_activity(make_df(spark, [commit(), commit()]))
    plan = capsys.readouterr().out
    assert "Scan" in plan and "Exchange" not in plan
