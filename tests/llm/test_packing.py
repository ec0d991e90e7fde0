"""Tests for sequence packing, checked against a brute-force best-fit reference."""

from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from commitlake.llm import packing, queries
from commitlake.schemas import LONG, STRING, record
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text

ITEM_SCHEMA = record(document=LONG, length=LONG, source=STRING, cluster=LONG)
BITS = st.sampled_from([0, 1, 2, 4, 8, 16])


def assert_valid_bins(pieces, capacity: int) -> int:
    """Assert that bins are contiguous, within capacity and conflict-free; return the bin count."""
    bins = defaultdict(list)
    for bin_id, *piece in collect_sorted_rows(
        pieces, "bin_id", "offset", "length", "source", "cluster"
    ):
        bins[bin_id].append(piece)
    assert all(length == 0 for _, length, *_ in bins.pop(None, []))
    for members in bins.values():
        offsets, lengths, *conflict_columns = zip(*members)
        assert list(offsets) == [sum(lengths[:n]) for n in range(len(members))]
        assert sum(lengths) <= capacity
        for non_null in (
            [value for value in column if value is not None]
            for column in conflict_columns
        ):
            assert len(set(non_null)) == len(non_null)
    return len(bins)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(1, 10), BITS, BITS), max_size=40))
def test_best_fit_selects_fullest_compatible_bin(pieces):
    bins, expected = [], []
    for length, source, cluster in pieces:
        used = [sum(piece[0] for piece in members) for members in bins]
        candidates = [
            bin_id
            for bin_id, members in enumerate(bins)
            if used[bin_id] + length <= 10
            and not any(s & source or c & cluster for _, s, c in members)
        ]
        bin_id = max(candidates, key=used.__getitem__, default=len(bins))
        bins += [[]] * (bin_id == len(bins))
        expected.append((bin_id, [*used, 0][bin_id]))
        bins[bin_id].append((length, source, cluster))
    assert list(packing.pack_best_fit(pieces, 10)) == expected


def test_spreads_skewed_sources_and_clusters_regardless_of_row_order(spark):
    rows = [(n, n * 7 % 250, f"s{n % 3 and n % 20}", n % 4 and n) for n in range(900)]
    rows += [(900, None, None, None), (901, 5, None, None), (902, -1, "s1", 1)]
    result, reordered_result = (
        packing.pack(
            make_df(spark, input_rows, ITEM_SCHEMA).repartition(num_partitions),
            100,
            pool_pieces=400,
        ).toArrow()
        for input_rows, num_partitions in ((rows, 1), (rows[::-1], 5))
    )
    assert collect_sorted_rows(result) == collect_sorted_rows(reordered_result)
    packed_lengths = Counter()
    for doc_id, length in collect_sorted_rows(result, "document", "length"):
        packed_lengths[doc_id] += length
    assert dict(packed_lengths) == {
        doc_id: max(length or 0, 0) for doc_id, length, *_ in rows
    }
    assert assert_valid_bins(result, 100) < 1.05 * packed_lengths.total() / 100


def test_edge_case_texts_can_be_reassembled_from_pieces(spark):
    rows = [
        *make_edge_case_rows(),
        (1, f"\n {generate_text(1, 100)} \n"),
        *[(2, "again")] * 120,
    ]
    docs = documents(spark, rows)
    pieces = packing.with_piece_texts(
        packing.pack_documents(docs, 50), docs, 50
    ).toArrow()
    assert_valid_bins(pieces, 50)
    texts, copy_counts = defaultdict(dict), Counter()
    for piece in pieces.to_pylist():
        assert len(piece["text"].encode().split()) == piece["length"]
        key = tuple(piece["document"].values())
        texts[key][piece["piece"]] = piece["text"]
        copy_counts[key] += piece["piece"] == 0
    reassembled = {
        key: "".join(map(parts.get, sorted(parts))) for key, parts in texts.items()
    }
    expected = Counter((doc_id, text or "") for doc_id, text in rows)
    assert {
        (key[0], text): copy_counts[key] for key, text in reassembled.items()
    } == expected


def test_empty_input_returns_no_pieces(spark):
    assert packing.pack_documents(documents(spark, [])).isEmpty()


def test_packed_sequences_query_has_high_bin_utilization(spark, sample_data):
    pieces = queries.packed_sequences(spark, sample_data).toArrow()
    num_bins = assert_valid_bins(pieces, packing.CAPACITY_WORDS)
    assert sum(pieces["length"].to_pylist()) > 0.95 * num_bins * packing.CAPACITY_WORDS
