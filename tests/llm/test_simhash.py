"""Tests for SimHash fingerprints, Hamming pairs and connected components against brute force."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from delaylab.llm.components import connected_components
from delaylab.llm.simhash import (
    drop_near_duplicates,
    find_hamming_pairs,
    simhash_groups,
)
from delaylab.sources.tables import create_local_table
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_edge_case_documents,
    documents,
    find_connected_components,
    sort_rows,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def fingerprint(text):
    tokens = (text or "").encode().lower().split()
    shingles = [tokens[n : n + 3] for n in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_pairs_within_hamming_distance(fingerprints, max_distance):
    pairs = combinations(sorted(fingerprints), 2)
    return {
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    }


def test_groups_match_brute_force(spark):
    rows = make_edge_case_documents()
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    nodes = {
        doc_id: bits for doc_id, bits in fingerprints.items() if doc_id is not None
    }
    components = find_connected_components(
        nodes, find_pairs_within_hamming_distance(nodes, 2)
    )
    assert find_pairs_within_hamming_distance(
        nodes, 2
    ) > find_pairs_within_hamming_distance(nodes, 0)
    expected = [
        (doc_id, to_signed_int64(fingerprints[doc_id]), components.get(doc_id))
        for doc_id, _ in rows
    ]
    assert sort_rows(simhash_groups(documents(spark, rows)).collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    "distance, segments, bucket_limit",
    [(2, 2, 10_000), (2, 2, 3), (3, 2, 10_000), (1, 4, 5), (0, 2, 9)],
)
def test_finds_all_hamming_pairs_regardless_of_bucketing(
    spark, distance, segments, bucket_limit
):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(5)] + [0, 2**64 - 1]
    for _ in range(400):
        flipped_bits = rng.sample(
            [0, 1, 9, 31, 32, 40, 62, 63, rng.randrange(64)], rng.randint(1, 3)
        )
        values.append(rng.choice(values[:30]) ^ sum({1 << bit for bit in flipped_bits}))
    fingerprints = dict(enumerate(set(values)))
    rows = [(to_signed_int64(bits), node) for node, bits in fingerprints.items()]
    fingerprints_df = create_local_table(spark, rows, "fingerprint long, node long")
    pairs = find_hamming_pairs(
        fingerprints_df, distance, segments, bucket_limit
    ).collect()
    assert {
        tuple(sorted(pair)) for pair in pairs
    } == find_pairs_within_hamming_distance(fingerprints, distance)


def test_connected_components_merges_chains_and_stars_across_tasks(spark, as_if_large):
    rng = random.Random(3)
    nodes = rng.sample(range(-500, 500), 600)
    edges = [*pairwise(nodes[:200]), *pairwise(sorted(nodes[200:300]))]
    edges += [(nodes[300], node) for node in nodes[300:500]]
    edges += [tuple(rng.sample(nodes[500:], 2)) for _ in range(50)]
    rng.shuffle(edges)
    expected = {
        n: c for n, c in find_connected_components(nodes, edges).items() if n != c
    }
    actual = connected_components(
        create_local_table(spark, edges, "a long, b long")
    ).collect()
    assert sort_rows(actual) == sort_rows(expected.items())


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    rows = [
        (5, "A b c d"),
        (3, "a b\nc d"),
        (9, "something else"),
        (7, None),
        (8, ""),
        (None, ""),
    ]
    expected = [(*rows[n], *CONFLICTING_COLUMNS) for n in (1, 2, 3, 5)]
    assert sort_rows(
        drop_near_duplicates(documents(spark, rows)).collect()
    ) == sort_rows(expected)


def test_empty_input_returns_no_groups(spark):
    assert simhash_groups(documents(spark, [])).collect() == []


def test_shared_doc_id_merges_groups(spark):
    text_a = "one made-up text of seven short words"
    text_b = "quite another wording stands here"
    rows = [
        (1, text_a),
        (3, text_a),
        (3, text_b),
        (5, text_b),
        (7, "and a third thing"),
    ]
    groups_df = simhash_groups(documents(spark, rows)).select("doc_id", "component_id")
    assert sort_rows(groups_df.collect()) == [(1, 1), (3, 1), (3, 1), (5, 1), (7, 7)]
