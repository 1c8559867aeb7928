"""Tests for line deduplication against a brute-force comparison with all earlier lines."""

import random
from fractions import Fraction

import pytest

from delaylab.llm.line_dedup import remove_similar_lines, with_deduplicated_lines
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_edge_case_documents,
    documents,
    apply_random_edits,
    generate_text,
    sort_rows,
    words,
)


def brute_force_line_dedup(rows, threshold):
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    seen_token_sets = set()

    def meets_jaccard_threshold(a, b):
        overlap = len(a & b)
        return overlap * denominator >= numerator * (len(a) + len(b) - overlap)

    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0], row[1] or "")
    ):
        lines = text.split("\n") if text else []
        kept_lines = []
        for line in lines:
            tokens = frozenset(words(line))
            if not tokens or not any(
                meets_jaccard_threshold(tokens, other) for other in seen_token_sets
            ):
                kept_lines.append(line)
            seen_token_sets.add(tokens)
        yield doc_id, len(lines), len(lines) - len(kept_lines), (
            None if text is None else "\n".join(kept_lines)
        )


@pytest.mark.parametrize(
    "threshold, common_from, shard_bytes",
    [(0.8, 10**5, 10**7), (0.8, 12, 6000), (0.5, 60, 30_000)],
)
def test_line_dedup_matches_brute_force(spark, threshold, common_from, shard_bytes):
    rows = make_edge_case_documents()
    result = remove_similar_lines(
        documents(spark, rows), threshold, common_from, shard_bytes
    )
    assert sort_rows(result.collect()) == sort_rows(
        brute_force_line_dedup(rows, threshold)
    )


def test_finds_all_matches_in_cluster_too_large_for_one_task(spark):
    rng = random.Random(2)
    original = generate_text(rng, 20, 10**6)
    lines = [apply_random_edits(rng, original, 4) for _ in range(150)]
    lines += [apply_random_edits(rng, line, 1) for line in lines[:60]]
    rows = list(enumerate(lines))
    result = remove_similar_lines(
        documents(spark, rows), common_from=20, shard_bytes=12_000
    )
    assert sort_rows(result.collect()) == sort_rows(brute_force_line_dedup(rows, 0.8))


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    rows = list(
        enumerate(["a b c d", "d c b a e\n\nx y z", "a b c d e f", "x y z w", None], 1)
    )
    result = with_deduplicated_lines(documents(spark, rows))
    expected = [(1, "a b c d"), (2, "\nx y z"), (4, "x y z w"), (5, None)]
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert sort_rows(result.collect()) == [
        (*row, *CONFLICTING_COLUMNS) for row in expected
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_removes_nothing_from_empty_or_blank_corpus(spark, rows):
    result = remove_similar_lines(documents(spark, rows))
    assert sort_rows(result.collect()) == sort_rows(brute_force_line_dedup(rows, 0.8))
