"""Tests for substring deduplication against a brute-force comparison of all sliding windows."""

from math import inf

import pytest

from delaylab.llm.substring_dedup import difference_cover, remove_repeated_passages
from delaylab.workspace import write_table
from tests.llm.corpora import make_edge_case_documents, documents, sort_rows, words


def brute_force_substring_dedup(rows, window_size):
    def get_windows(text):
        tokens = words(text)
        return [
            tuple(tokens[n : n + window_size])
            for n in range(len(tokens) - window_size + 1)
        ]

    min_id_by_window = {}
    for doc_id, text in rows:
        for window in get_windows(text):
            min_id_by_window[window] = min(
                min_id_by_window.get(window, inf), inf if doc_id is None else doc_id
            )
    for doc_id, text in rows:
        sort_key = inf if doc_id is None else doc_id
        starts = [
            n
            for n, window in enumerate(get_windows(text))
            if min_id_by_window[window] < sort_key
        ]
        removed_positions = {
            n + offset for n in starts for offset in range(window_size)
        }
        kept_words = [
            word for n, word in enumerate(words(text)) if n not in removed_positions
        ]
        yield doc_id, len(words(text)), len(removed_positions), " ".join(kept_words)


@pytest.mark.parametrize("period", [*range(1, 15), 25, 64, 99])
def test_difference_cover_generates_all_residues(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 2 * period**0.5 + 1


@pytest.mark.parametrize(
    "window, period, shard_bytes",
    [(13, 7, 10**7), (13, 7, 9000), (13, 13, 30_000), (4, 3, 30_000)],
)
def test_substring_dedup_matches_brute_force(spark, window, period, shard_bytes):
    rows = make_edge_case_documents()
    result = remove_repeated_passages(
        documents(spark, rows), window, period, shard_bytes
    )
    actual = result.drop("removed_spans").collect()
    assert sort_rows(actual) == sort_rows(brute_force_substring_dedup(rows, window))


def test_finds_minimum_length_match_at_every_alignment(spark):
    rows = []
    for n in range(49):
        passage = " ".join(f"p{n}-{position}" for position in range(13))
        rows += [
            (2 * n, f"a{n} " * (n // 7) + passage),
            (2 * n + 1, f"b{n} " * (n % 7) + passage),
        ]
    result = remove_repeated_passages(documents(spark, rows))
    spans = {row.doc_id: row.removed_spans for row in result.collect()}
    assert all(
        spans[2 * n] == [] and spans[2 * n + 1] == [(n % 7, n % 7 + 13)]
        for n in range(49)
    )


def test_texts_are_shuffled_once(spark, tmp_path):
    docs = write_table(
        documents(spark, make_edge_case_documents()), str(tmp_path / "docs")
    )
    result = remove_repeated_passages(docs, shard_bytes=50_000)
    result.collect()
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )
    assert plan.count("FileScan") == 1


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
