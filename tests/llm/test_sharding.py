"""Tests for extendible hash sharding, checked against a recursive bucket-splitting reference."""

from collections import defaultdict

import pytest
from xxhash import xxh64_intdigest

from commitlake.llm import queries, sharding
from tests.comparing import read_data_files, collect_sorted_rows
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    run_corpus_sql,
    documents,
    make_edge_case_rows,
    generate_text,
)


def compute_reference_shards(
    sizes: dict[int, int], max_bytes: int, prefix: str = ""
) -> dict[int, str]:
    if sum(sizes.values()) <= max_bytes or len(sizes) == 1:
        return dict.fromkeys(sizes, f"b{prefix}")
    buckets = {"0": {}, "1": {}}
    for doc_id, size in sizes.items():
        hash_bits = f"{xxh64_intdigest(doc_id.to_bytes(8, 'little'), 42):064b}"
        buckets[hash_bits[len(prefix)]][doc_id] = size
    left, right = (
        compute_reference_shards(bucket, max_bytes, prefix + bit)
        for bit, bucket in buckets.items()
    )
    return left | right


def test_only_oversized_buckets_are_split(spark):
    rows = [(doc_id, "é" * (doc_id % 40)) for doc_id in range(400)]
    rows += [(400, "x" * 1001), (401, "x" * 1000), (402, "x" * 990)]
    actual = dict(
        collect_sorted_rows(
            sharding.assign_shards(documents(spark, rows), 1000), "doc_id", "shard"
        )
    )
    assert actual == compute_reference_shards(
        {doc_id: len(text.encode()) for doc_id, text in rows}, 1000
    )
    assert len(set(map(len, actual.values()))) > 2


def test_edge_cases_round_trip_with_one_file_per_shard_within_size_limit(
    spark, tmp_path
):
    docs = documents(
        spark,
        make_edge_case_rows()
        + [(None, generate_text(n)) for n in range(9)]
        + [(7, generate_text(7))] * 9,
    )
    stored = sharding.write_shards(docs, str(tmp_path / "shards"), 1000).toArrow()
    assert set(COLLIDING_COLUMNS) < set(stored.column_names)
    assert collect_sorted_rows(stored.drop_columns("shard")) == collect_sorted_rows(
        docs
    )
    sizes_by_shard = defaultdict(list)
    for shard, text in collect_sorted_rows(stored, "shard", "text"):
        sizes_by_shard[shard].append(len((text or "").encode()))
    assert all(
        sum(sizes) <= 1000 or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )
    assert len(read_data_files(tmp_path / "shards")) == len(sizes_by_shard)


def test_empty_input_returns_no_shards(spark, tmp_path):
    assert sharding.write_shards(
        documents(spark, []), str(tmp_path / "shards")
    ).isEmpty()


def test_rejects_zero_size_limit(spark):
    with pytest.raises(ValueError):
        sharding.assign_shards(documents(spark, []), 0)


def test_extendible_shards_query_preserves_all_documents(spark, sample_data):
    actual = collect_sorted_rows(
        queries.extendible_shards(spark, sample_data), "doc_id", "n_bytes"
    )
    assert actual == collect_sorted_rows(
        run_corpus_sql("SELECT doc_id, strlen(text) FROM documents", sample_data)
    )
