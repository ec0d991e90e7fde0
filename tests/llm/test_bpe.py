"""Test chunked BPE encoding against full-text encoding with the `tokenizers` library."""

import hashlib
import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from commitlake.llm import corpus, queries
from commitlake.llm.bpe import ByteBpe
from commitlake.llm.chunk_reuse import (
    find_chunk_boundaries,
    decode_documents,
    encode_documents,
)
from commitlake.session import session_setting
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text

EDGE_CASE_STRINGS = [
    *" \n\t\r\x1c\x85\u00a0\u3000'.,1é日😀",
    "   ",
    "'s",
    "'ll",
    "the",
    " the",
    "<|endoftext|>",
]
TEXT_FRAGMENTS = st.sampled_from(
    [*EDGE_CASE_STRINGS, "ing", "a" * 40, "語" * 9]
) | st.text(max_size=3)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(TEXT_FRAGMENTS, max_size=60).map("".join),
    st.lists(st.floats(0, 1), max_size=12),
)
def test_chunked_encoding_matches_full_text_for_any_split(
    vocabulary, tokenizer, text, split_fractions
):
    offsets = [
        0,
        *sorted(int(fraction * len(text)) for fraction in split_fractions),
        len(text),
    ]
    ids = vocabulary.join(
        [vocabulary.encode(text[a:b]) for a, b in zip(offsets, offsets[1:])]
    )
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids
    assert vocabulary.decode(ids) == text


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_000, 50_256), max_size=12))
def test_decode_matches_reference_tokenizer(vocabulary, tokenizer, ids):
    expected = tokenizer.decode(ids, skip_special_tokens=False)
    assert (
        vocabulary.decode(ids) == vocabulary.decode(np.array(ids, np.int32)) == expected
    )


def test_encodes_very_long_whitespace_run(vocabulary):
    space_ids = vocabulary.encode(" ")
    word_ids = vocabulary.encode(" x")
    assert vocabulary.encode(" " * 1_100_000 + "x") == space_ids * 1_099_999 + word_ids


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_chunk_boundaries_are_shift_resistant():
    passage = generate_text(1, 3000).encode()
    prefix = generate_text(2, 77).encode()
    shifted_boundaries = {
        end - len(prefix) for end in find_chunk_boundaries(prefix + passage, 128)
    }
    assert (
        len(set(find_chunk_boundaries(passage, 128)) - shifted_boundaries)
        <= 3
        < 80
        < len(shifted_boundaries)
        < 180
    )


def test_reuses_shared_chunks_and_round_trips_edge_cases(spark, vocabulary, tokenizer):
    rows = [
        (n, f"{generate_text(n, 1 + n % 9)}{generate_text(0, 80)}<|endoftext|> {n}")
        for n in range(300)
    ]
    rows += [
        *make_edge_case_rows(),
        *[(n, "".join(generate_text(1, 200).split())) for n in (300, 301)],
    ]
    encoded = encode_documents(
        documents(spark, rows), vocabulary, chunk_bytes=32
    ).toArrow()
    texts = [(doc_id, text or "") for doc_id, text in rows]
    assert collect_sorted_rows(encoded, "doc_id", "token_ids") == sort_rows(
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in texts
    )
    reused_bytes = dict(collect_sorted_rows(encoded, "doc_id", "reused_bytes"))
    assert (
        min(reused_bytes[doc_id] for doc_id in range(302)) > 250
        and reused_bytes[904] == 0
    )
    decoded = decode_documents(spark.createDataFrame(encoded), vocabulary)
    assert collect_sorted_rows(decoded, "doc_id", "text") == sort_rows(texts)


def test_reuses_shuffle_to_scan_text_once(spark, vocabulary, sample_data, capsys):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        encoded = encode_documents(corpus.documents(spark, sample_data), vocabulary)
        total = encoded.agg(F.sum("reused_bytes"))
        assert total.collect()[0][0] > 0
    total.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[doc_id#\w+,text", plan)) == 1


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert encode_documents(documents(spark, []), vocabulary).isEmpty()


def test_token_digests_match_reference_tokenizer(spark, tokenizer, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = []
    for doc_id, text in collect_sorted_rows(
        corpus.documents(spark, data_dir), "doc_id", "text"
    ):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        contents = np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, False).encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(c).hexdigest() for c in contents))
        )
    assert (
        collect_sorted_rows(queries.token_digests(spark, data_dir).drop("reused_bytes"))
        == expected
    )
