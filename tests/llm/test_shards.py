"""Tests that sharded joins return the same results regardless of partitioning and relay stages."""

import random

import numpy as np
import pyarrow as pa
import pytest

from delaylab.llm import shards
from delaylab.llm.line_dedup import remove_similar_lines
from delaylab.llm.lm_scoring import score_documents
from delaylab.llm.shards import ShardedCorpus, KeyedAggregate, RequestType
from delaylab.llm.substring_dedup import remove_repeated_passages
from delaylab.llm.suffix_dedup import remove_repeated_strings
from tests.llm.corpora import (
    make_edge_case_documents,
    documents,
    apply_random_edits,
    generate_text,
    sort_rows,
)

parametrize_operators = pytest.mark.parametrize(
    "operator",
    [
        remove_repeated_passages,
        remove_repeated_strings,
        remove_similar_lines,
        score_documents,
    ],
)


def make_skewed_documents():
    """Return rows with hot keys: many versions of one ID, duplicate rows and null-ID duplicates."""
    rng = random.Random(5)
    base_text, duplicate_text, null_id_text = (
        generate_text(rng, 60, 10**6) for _ in range(3)
    )
    versions = [
        (9000, f"{apply_random_edits(rng, base_text, n % 9)}\n{generate_text(rng, 5)}")
        for n in range(150)
    ]
    return (
        make_edge_case_documents()[:60]
        + versions
        + [(-99, duplicate_text), (None, null_id_text)] * 150
    )


def test_hot_key_is_split_into_bounded_shards(spark, as_if_large):
    rows = make_skewed_documents()
    corpus = ShardedCorpus(documents(spark, rows), shard_bytes=10_000)
    sharded_rows = corpus.rows.collect()
    assert sort_rows(row[1:] for row in sharded_rows) == sort_rows(rows)
    shard_sizes = np.bincount(
        [row.shard for row in sharded_rows], [len(row.text) for row in sharded_rows]
    )
    assert len(shard_sizes) <= corpus.n_shards and shard_sizes.max() < 20_000


@parametrize_operators
def test_splitting_hot_keys_does_not_change_results(spark, operator):
    docs = documents(spark, make_skewed_documents())
    expected = operator(docs).collect()
    assert sort_rows(operator(docs, shard_bytes=10_000).collect()) == sort_rows(
        expected
    )


@parametrize_operators
def test_relay_stages_do_not_change_results(spark, monkeypatch, operator):
    docs = documents(spark, make_edge_case_documents())
    expected = operator(docs).collect()
    monkeypatch.setattr(shards, "FAN_OUT", 3)
    assert sort_rows(operator(docs, shard_bytes=15_000).collect()) == sort_rows(
        expected
    )


def test_hot_key_is_pre_aggregated_before_reaching_its_partition(spark, monkeypatch):
    monkeypatch.setattr(shards, "FAN_OUT", 4)
    corpus = ShardedCorpus(
        documents(spark, [(n, "x") for n in range(600)]), shard_bytes=700
    )
    counts = KeyedAggregate("counts")
    count_request = counts.topic

    def count_records(records):
        return np.full(len(records), len(records))

    def build_requests(shard):
        return [counts.records(np.full(len(shard.texts), 2**63, np.uint64))] * 2

    def read_replies(shard):
        return pa.table(
            {
                name: shard.received(name, count_request.reply)
                for name in ("counts", "records")
            }
        )

    probe_request = RequestType(
        "records",
        count_request.record,
        count_request.reply,
        count_records,
        count_request.merge,
    )
    result = corpus.apply(
        read_replies,
        "counts long, records long",
        [corpus.ask([count_request, probe_request], build_requests)],
    )
    assert corpus.n_shards > 50 and set(result.collect()) == {(600, 4)}
