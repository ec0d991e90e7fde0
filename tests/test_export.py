"""Tests for gold table exports, reading the files as a downstream dashboard would."""

import json
from pathlib import Path

import pytest

from commitlake.cli import parse_args
from commitlake.gold.export import export_gold, read_exported_lines
from commitlake.gold.publishing import CONSISTENCY, publish
from commitlake.session import session_setting
from commitlake.sources import filesystem
from tests.building import commit, make_df
from tests.comparing import collect_sorted_rows
from tests.stopping import Stop, inject_failure

NAMES = [
    "",
    " a",
    'q"\\',
    "two\nlines\r",
    "\u2028",
    "￮",
    "𝔘",
    *(f"n{n}" for n in range(60)),
]


def read_json_lines(export_dir: Path) -> list[dict]:
    files = sorted((export_dir / CONSISTENCY.name).glob("*.json"))
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


@pytest.fixture
def gold(spark, tmp_path) -> str:
    rows = [commit(author_name=name) for name in NAMES] + [
        commit(author_name="z", year=None)
    ]
    publish(make_df(spark, rows), str(tmp_path / "gold"))
    return str(tmp_path / "gold")


def test_export_preserves_order_and_values_across_files_and_splits(
    spark, gold, tmp_path
):
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        args = parse_args(["export", "--gold", gold, "--folder", str(tmp_path)])
        args.action(spark, args)
    lines = read_json_lines(tmp_path)
    expected_names = ["z", *sorted(NAMES)]
    assert len(list((tmp_path / CONSISTENCY.name).glob("*.json"))) > 1
    assert [line["contributor"] for line in lines] == expected_names
    assert (
        list(lines[0]) == CONSISTENCY.layout.schema.names and lines[0]["year"] is None
    )

    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "700"):
        exported = read_exported_lines(spark, str(tmp_path)).filter(
            f"gold_table = '{CONSISTENCY.name}'"
        )
        assert collect_sorted_rows(exported, "position", "contributor") == list(
            enumerate(expected_names, 1)
        )


def test_export_replaces_previous_output_only_on_success(spark, gold, tmp_path):
    export_gold(spark, gold, str(tmp_path), [CONSISTENCY])
    previous_export = read_json_lines(tmp_path)
    publish(make_df(spark, [commit(author_name="new")]), gold, [CONSISTENCY])
    with inject_failure(filesystem, "rename"), pytest.raises(Stop):
        export_gold(spark, gold, str(tmp_path), [CONSISTENCY])
    assert read_json_lines(tmp_path) == previous_export

    export_gold(spark, gold, str(tmp_path), [CONSISTENCY])
    assert [line["contributor"] for line in read_json_lines(tmp_path)] == ["z", "new"]
