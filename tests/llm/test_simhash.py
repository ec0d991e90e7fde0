"""Tests for SimHash fingerprints and connected components against an all-pairs reference."""

import random
import re
from functools import reduce
from itertools import combinations
from operator import xor

import pytest
from xxhash import xxh64_intdigest

from commitlake.llm import anchors, simhash
from commitlake.schemas import LONG, record
from commitlake.session import session_setting
from tests.building import make_df
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


def compute_reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def find_pairs_within_distance(fingerprints, max_distance: int):
    return (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )


def test_every_word_has_exactly_one_anchor_within_the_covering_radius():
    assert [len(offsets) for offsets in anchors.compute_anchor_offsets(1)] == [1] * 32
    assert [len(offsets) for offsets in anchors.compute_anchor_offsets(2)] == [1] + [
        16
    ] * 31


@pytest.mark.parametrize(
    ("distance", "homes_per_cell"), [(1, 1024), (3, 1024), (3, 4), (4, 1024)]
)
def test_anchor_edges_produce_same_components_as_all_pairs(
    spark, monkeypatch, distance, homes_per_cell
):
    rng, fingerprints = random.Random(distance), set()
    for centre in (rng.getrandbits(64) for _ in range(300)):
        flip_masks = (
            1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
        )
        fingerprints |= {centre, reduce(xor, flip_masks, centre)}
    dense_cluster_bits = [
        1 << bit for bit in (0, 5, 30, 31, 32, 33, 40, 41, 50, 55, 60, 61, 62, 63)
    ]
    fingerprints |= {
        sum(rng.sample(dense_cluster_bits, rng.randint(0, 14))) for _ in range(120)
    }
    fingerprints = {value - 2**63 for value in fingerprints}

    monkeypatch.setattr(anchors, "HOMES_PER_CELL", homes_per_cell)
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "97"):
        df = make_df(spark, zip(fingerprints), record(fingerprint=LONG))
        edges = collect_sorted_rows(anchors.find_near_duplicate_edges(df, distance))
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_near_duplicate_clusters_match_all_pairs_with_edge_cases_and_skew(spark):
    rows = [
        (n, f"{generate_text(n % 4, 400)} {generate_text(n, n // 4)}")
        for n in range(48)
    ] + make_edge_case_rows()
    rows += [(60, "One TWO"), (61, "one\ttwo"), (62, "É"), (63, "é")]
    rows += [(1000 + n, "a b c d") for n in range(150)]
    fingerprints = {text: compute_reference_simhash(text) for _, text in set(rows)}
    components = find_connected_components(
        fingerprints.values(), find_pairs_within_distance(set(fingerprints.values()), 3)
    )
    assert max(map(len, components.values())) > 3

    expected = []
    for component in set(components.values()):
        members = [
            (doc_id, fingerprints[text])
            for doc_id, text in rows
            if fingerprints[text] in component
        ]
        members.sort(key=lambda member: (member[0] is None, member[0] or 0))
        for index, (doc_id, fingerprint) in enumerate(members):
            expected.append(
                (doc_id, f"{fingerprint:016x}", members[0][0], len(members), index == 0)
            )
    actual = simhash.near_duplicates(documents(spark, rows))
    assert collect_sorted_rows(actual.drop("document")) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicates(documents(spark, [])).isEmpty()
