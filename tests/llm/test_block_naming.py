"""Test exact duplicate detection against a full-text comparison."""

import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from commitlake.llm import block_naming, queries, sql
from commitlake.llm.block_naming import find_exact_duplicates
from tests.comparing import assert_tables_equal, sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    run_corpus_sql,
    documents,
    make_edge_case_rows,
    generate_text,
)


def compute_expected_by_text_comparison(rows) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = []
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id or 0))
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [
            (doc_id, ids[0], len(ids), n == 0, digest) for n, doc_id in enumerate(ids)
        ]
    return sort_rows(expected)


def test_handles_edge_cases_and_skewed_duplicate_group(spark):
    long_text = generate_text(906, 30_000)
    rows = [
        *make_edge_case_rows(),
        (1, long_text.replace(" ", "\t \r")),
        (2, long_text[:-1] + "?"),
        (3, "\v"),
    ]
    rows += [(doc_id, "a😀" * 20_000) for doc_id in (5, 6)]
    rows += [(1000 + i, generate_text(5)) for i in range(350)] + [
        (4, f" {generate_text(5)}")
    ]
    actual = find_exact_duplicates(documents(spark, rows).repartition(3))
    assert collect_sorted_rows(
        actual.drop("document")
    ) == compute_expected_by_text_comparison(rows)


def test_distinguishes_texts_at_block_boundaries_despite_hash_collisions(
    spark, monkeypatch
):
    texts = ["ab" * n + suffix for n in range(5) for suffix in ("", "a", "ba")] + [
        "baab",
        "😀😀😀",
        "😀😀",
    ]
    rows = list(enumerate(texts * 9))
    monkeypatch.setattr(
        block_naming.F, "xxhash64", lambda *columns: F.hash(*columns) % 2
    )
    actual = find_exact_duplicates(documents(spark, rows), block_chars=3)
    assert collect_sorted_rows(
        actual.drop("document")
    ) == compute_expected_by_text_comparison(rows)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_data):
    actual = queries.exact_duplicates(spark, sample_data)
    assert_tables_equal(actual, run_corpus_sql(sql.EXACT_DUPLICATES, sample_data))
