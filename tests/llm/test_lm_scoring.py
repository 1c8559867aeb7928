"""Tests for Stupid Backoff scoring against in-memory n-gram counts."""

from collections import Counter
from math import log10

import pytest

from delaylab.llm.lm_scoring import score_documents
from tests.llm.corpora import make_edge_case_documents, documents, words


def brute_force_lm_scores(rows, order, backoff):
    def count_ngrams(tokens):
        ends = range(1, len(tokens) + 1)
        return Counter(
            tuple(tokens[e - n : e]) for e in ends for n in range(min(order, e) + 1)
        )

    corpus_counts = Counter()
    for _, text in rows:
        corpus_counts.update(count_ngrams(words(text)))

    def score(ngram, doc_counts):
        def count(key):
            return corpus_counts[key] - doc_counts[key]

        if not ngram:
            return 1 / max(1, count(()))
        return (
            count(ngram) / count(ngram[:-1])
            if count(ngram)
            else backoff * score(ngram[1:], doc_counts)
        )

    for doc_id, text in rows:
        tokens = words(text)
        doc_counts = count_ngrams(tokens)
        ngrams = (
            tuple(tokens[max(0, e - order) : e]) for e in range(1, len(tokens) + 1)
        )
        yield doc_id, sum(log10(score(ngram, doc_counts)) for ngram in ngrams)


@pytest.mark.parametrize("order, shard_bytes", [(3, 20_000), (1, 10**7), (5, 10**7)])
def test_scores_match_brute_force(spark, order, shard_bytes):
    rows = make_edge_case_documents()
    result = score_documents(documents(spark, rows), order, 0.4, shard_bytes).collect()
    assert len(result) == len(rows)
    scores = {row.doc_id: row.log10_score for row in result}
    assert scores == pytest.approx(dict(brute_force_lm_scores(rows, order, 0.4)))


def test_score_matches_hand_computed_value(spark):
    rows = [(1, "a b c z"), (2, "a b c a b d"), (3, None)]
    result = {
        row.doc_id: row for row in score_documents(documents(spark, rows)).collect()
    }
    expected_score = (2 / 6) * (2 / 2) * (1 / 2) * (0.4**3 / 6)
    assert result[1][1:] == pytest.approx(
        (4, 1, 3, log10(expected_score), expected_score**-0.25)
    )
    assert result[3] == (3, 0, 0, 0, 0.0, None)


def test_model_is_trained_only_on_selected_documents(spark):
    docs = documents(
        spark, [(1, "a b"), (2, "a c"), (3, "x y"), (None, "x y"), (5, "a b")]
    )
    result = score_documents(docs, order=2, counted=docs.doc_id <= 2).collect()
    oov_score = (0.4 / 4) * (0.4**2 / 4)
    expected = {
        1: 0.5 * 0.4**2 / 2,
        2: 0.5 * 0.4**2 / 2,
        3: oov_score,
        None: oov_score,
        5: 0.5 * 0.5,
    }
    assert {row.doc_id: 10**row.log10_score for row in result} == pytest.approx(
        expected
    )


@pytest.mark.parametrize("rows", [[], [(1, "")]])
def test_empty_or_blank_corpus_has_no_perplexity(spark, rows):
    result = score_documents(documents(spark, rows)).collect()
    assert [row.perplexity for row in result] == [None] * len(rows)
