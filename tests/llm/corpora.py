"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.llm import corpus
from tests.building import make_df

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu é ß".split()

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "document row hash name value count group length edits slot kept score a.b".split()
)


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate lines of synthetic words from a seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choices((" ", ".\n"), (12, 1))[0] for word in words
    ).rstrip()


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (ID, text) rows with nulls, blanks, a very long text, duplicates and a reused ID."""
    rows = [
        (901, None),
        (902, ""),
        (903, " \t\n"),
        (904, "one"),
        (905, "😀 \u00a0 日本語\x1c"),
    ]
    rows += [
        (906, generate_text(906, 30_000)),
        (None, generate_text(907)),
        (None, generate_text(908)),
        (None, None),
    ]
    return (
        rows
        + [(909, generate_text(909))] * 3
        + [
            (910, generate_text(910)),
            (910, generate_text(911)),
            (-5, generate_text(908)),
        ]
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = True
) -> DataFrame:
    """Build documents from (ID, text[, language[, source]]), optionally with colliding columns."""
    padded_rows = [
        (*(*row, None, None)[:4], row[1] and len(row[1]) or None) for row in rows
    ]
    return add_colliding_columns(
        make_df(spark, padded_rows, corpus.documents.schema), clashing
    )


def add_colliding_columns(df: DataFrame, enabled: bool = True) -> DataFrame:
    """Add a dummy column for each name in `COLLIDING_COLUMNS`, if enabled."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in COLLIDING_COLUMNS if enabled)
    )


def run_corpus_sql(statement: str, data_dir: Path | str) -> pa.Table:
    """Run a SQL statement in DuckDB against the corpus tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in (
            corpus.documents,
            corpus.labels,
            corpus.pages,
            corpus.conversations,
        ):
            connection.read_parquet(table.path(str(data_dir))).create_view(table.name)
        return connection.sql(statement).to_arrow_table()
