"""Tests for the corpus queries and pipeline on the sample tables, plus pipeline edge cases."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

import corpus_pipeline
from delaylab.llm import queries, queries_sql
from delaylab.llm.__main__ import QUERIES, main
from delaylab.llm.stages import run_steps
from delaylab.llm.staging import keep
from tests.comparing import assert_matches_sql
from tests.llm import (
    test_embedding_dedup,
    test_line_dedup,
    test_mixing,
    test_packing,
    test_simhash,
    test_suffix_dedup,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_edge_case_documents,
    generate_text,
    find_connected_components,
    sort_rows,
    create_df_with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def read_rows(data_dir, table_name, *columns):
    rows = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


@pytest.fixture(scope="module")
def texts(small_tables):
    return read_rows(small_tables, "documents", "doc_id", "text")


def test_repeated_passages_match_reference_sql(spark, small_tables):
    result = queries.repeated_passages(spark, small_tables)
    assert_matches_sql(result, queries_sql.REPEATED_PASSAGES, small_tables)


def test_repeated_strings(spark, small_tables, texts):
    expected = [
        (doc_id, n_bytes, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, n_bytes, n_removed, spans, kept_bytes in test_suffix_dedup.brute_force_suffix_dedup(
            texts, 200
        )
    ]
    assert sort_rows(
        queries.repeated_strings(spark, small_tables).collect()
    ) == sort_rows(expected)


def test_similar_lines(spark, small_tables, texts):
    actual = queries.similar_lines(spark, small_tables).collect()
    assert sort_rows(actual) == sort_rows(
        test_line_dedup.brute_force_line_dedup(texts, 0.8)
    )


def test_simhash_near_duplicates(spark, small_tables, texts):
    fingerprints = {doc_id: test_simhash.fingerprint(text) for doc_id, text in texts}
    components = find_connected_components(
        fingerprints, test_simhash.find_pairs_within_hamming_distance(fingerprints, 2)
    )
    expected = [
        (doc_id, f"{bits:016x}", components[doc_id])
        for doc_id, bits in fingerprints.items()
    ]
    actual = queries.simhash_near_duplicates(spark, small_tables).collect()
    assert sort_rows(actual) == sort_rows(expected)


def test_document_perplexities_match_reference_sql(spark, small_tables):
    result = queries.document_perplexities(spark, small_tables)
    assert_matches_sql(result, queries_sql.DOCUMENT_PERPLEXITIES, small_tables)


def test_embedding_queries(spark, small_tables):
    rows = read_rows(small_tables, "embeddings", "vec_id", "embedding", "label")
    groups = queries.embedding_near_duplicates(spark, small_tables).collect()
    expected_groups = test_embedding_dedup.brute_force_embedding_dedup(rows, 0.93)
    assert sort_rows(row[:4] for row in groups) == sort_rows(expected_groups)

    ids, vectors, _ = map(np.array, zip(*rows, strict=True))
    scores = np.where(np.eye(len(ids), dtype=bool), -np.inf, vectors @ vectors.T)
    top_k_ids = ids[np.argsort(-scores)[:, :20]]
    expected_pairs = {
        (a, b)
        for a, neighbours in zip(ids, top_k_ids, strict=True)
        if a % 20 == 0
        for b in neighbours
    }
    pairs = (
        queries.embedding_neighbours(spark, small_tables)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(pairs) == len(expected_pairs) and len(
        expected_pairs & set(pairs)
    ) >= 0.95 * len(expected_pairs)


def test_packed_sequences(spark, small_tables, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in texts:
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, piece in enumerate(
            np.split(token_ids, range(2048, len(token_ids), 2048))
        ):
            expected.append(
                (doc_id, piece_index, 2048 * piece_index, len(piece), zlib.crc32(piece))
            )
    pieces = queries.packed_sequences(spark, small_tables).collect()
    assert sort_rows(piece[:5] for piece in pieces) == sort_rows(expected)
    lengths = test_packing.get_validated_sequence_lengths(pieces, 2048)
    assert len(lengths) <= sum(lengths) // 2048 + 2


def test_source_mix(spark, small_tables):
    rows = read_rows(small_tables, "documents", "doc_id", "text", "source")
    source_totals_df = (
        queries.source_mix(spark, small_tables).groupBy("source").sum("taken")
    )
    assert dict(source_totals_df.collect()) == pytest.approx(
        test_mixing.compute_expected_targets(rows), abs=0.5
    )


def test_identifies_language_of_all_pages_and_documents(spark, small_tables):
    labels = dict(read_rows(small_tables, "documents", "doc_id", "lang"))
    predictions = queries.corpus_languages(spark, small_tables).collect()
    assert len(predictions) == len(labels) + len(
        read_rows(small_tables, "pages", "page_id")
    )
    is_correct = [
        row.language == labels.get(row.doc_id, row.declared_language)
        for row in predictions
    ]
    assert np.mean(is_correct) >= 0.99


def test_cli_exposes_all_queries(spark, small_tables, texts, tmp_path):
    main(
        ["repeated_passages", "--data", small_tables, "--output", f"{tmp_path}/result"]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == len(texts)
    assert len(QUERIES) == 10


def test_pipeline_deduplicates_documents_before_packing(spark, small_tables, texts):
    pieces = corpus_pipeline.run(spark, small_tables).collect()
    test_packing.get_validated_sequence_lengths(pieces, 2048)
    doc_counts = Counter(piece.doc_id for piece in pieces if piece.piece == 0)
    min_id_by_text = {text: doc_id for doc_id, text in sorted(texts, reverse=True)}
    assert set(doc_counts) <= set(min_id_by_text.values()) and len(
        doc_counts
    ) > 0.7 * len(texts)
    assert set(doc_counts.values()) == {1, 2}


def test_each_stage_takes_effect_and_preserves_conflicting_columns(spark):
    rng = random.Random(8)
    line = generate_text(rng, 30, 10**6)
    long_text = generate_text(rng, 500, 10**6)
    injected_rows = [
        (9001, "1234 %%%"),
        (9002, line),
        (9003, f"{line}\nw1 w77777"),
        (9004, line),
    ]
    injected_rows += [(9005, long_text), (9006, long_text.upper())]
    rows = [
        (doc_id, text, rng.choice(["xx", None]), rng.choice(["a", "b", None]), None)
        for doc_id, text in make_edge_case_documents() + injected_rows
    ]
    docs = create_df_with_conflicting_columns(spark, rows, DOCUMENTS_SCHEMA)
    stage_outputs = []
    for _, step in corpus_pipeline.STAGES[:-1]:
        result = run_steps(spark, docs, "", [step])
        assert result.dtypes == docs.dtypes
        docs = result
        stage_outputs.append(docs.collect())
        assert {row[5:] for row in stage_outputs[-1]} == {tuple(CONFLICTING_COLUMNS)}

    ids_by_stage = [
        sorted(row.doc_id for row in rows if row.doc_id in dict(injected_rows))
        for rows in stage_outputs[:3]
    ]
    assert ids_by_stage == [
        [9002, 9003, 9004, 9005, 9006],
        [9002, 9003, 9005, 9006],
        [9002, 9003, 9005],
    ]
    assert [
        (row.text, row.n_chars) for row in stage_outputs[1] if row.doc_id == 9003
    ] == [("w1 w77777", 9)]
    assert set(stage_outputs[3]) <= set(stage_outputs[2]) and len(
        stage_outputs[3]
    ) > len(stage_outputs[2])
    pieces = (
        corpus_pipeline.STAGES[-1][1](spark, docs, "").filter("piece = 0").collect()
    )
    assert Counter(row.doc_id for row in pieces) == Counter(
        row.doc_id for row in stage_outputs[3]
    )


def test_only_step_input_table_remains_in_shared_folder(spark, shared_folder):
    table_counts = []

    def step(_spark, docs, _data_dir):
        table_counts.append(len(list(shared_folder.rglob("_SUCCESS"))))
        return keep(docs, "working").withColumn("id", col("id") + 1)

    assert run_steps(spark, spark.range(1), "", [step] * 5).collect() == [(5,)]
    assert table_counts == [0, 1, 1, 1, 1]


@pytest.mark.parametrize("rows", [[], [(None,) * 5]])
def test_empty_or_null_corpus_returns_no_sequences(spark, tmp_path, rows):
    create_df_with_conflicting_columns(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
