"""Tests for suffix arrays and byte-level deduplication against brute-force sorting and counting."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from delaylab.llm.suffix_array import suffix_array
from delaylab.llm.suffix_dedup import remove_repeated_strings
from tests.llm.corpora import make_edge_case_documents, documents, sort_rows


def brute_force_suffix_dedup(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[n : n + min_length]
        for text in texts
        for n in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        removed_mask = np.zeros(len(text), bool)
        for n in range(len(text) - min_length + 1):
            if counts[text[n : n + min_length]] > 1:
                removed_mask[n : n + min_length] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        yield doc_id, len(text), int(removed_mask.sum()), [
            (run[0], run[-1] + 1) for run in runs
        ], kept_bytes


def assert_matches_brute_force(spark, rows, min_length, *dedup_args):
    result = remove_repeated_strings(
        documents(spark, rows), min_length, *dedup_args
    ).collect()
    actual = [
        (*row[:3], list(map(tuple, row.removed_spans)), bytes(row.kept))
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force_suffix_dedup(rows, min_length))


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.binary(max_size=40)
    | st.lists(st.sampled_from([b"a", b"ab", b"b", b"\0"])).map(b"".join)
)
def test_suffixes_are_sorted(text):
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


@pytest.mark.parametrize(
    "length, common_from, shard_bytes",
    [(200, 2000, 10**7), (200, 6, 20_000), (50, 10**9, 20_000), (9, 40, 60_000)],
)
def test_suffix_dedup_matches_brute_force(spark, length, common_from, shard_bytes):
    assert_matches_brute_force(
        spark, make_edge_case_documents(), length, common_from, shard_bytes
    )


def test_matches_can_overlap_but_not_cross_document_boundaries(spark):
    rng = random.Random(1)

    def generate_letters(n):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))

    periodic_texts = [
        (generate_letters(n) * 200)[: 199 + n + extra]
        for n in range(2, 70)
        for extra in (0, 1)
    ]
    full_text = generate_letters(200)
    short_text = generate_letters(199)
    texts = [
        *periodic_texts,
        full_text[:90],
        full_text[90:],
        full_text,
        f"1{short_text}2",
        f"3{short_text}4",
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 200)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "x" * 100), (2, "")]])
def test_text_below_minimum_length_has_no_duplicates(spark, rows):
    assert_matches_brute_force(spark, rows, 200)
