"""Tests for tokenization and packing, round-tripping sequences to each document's token IDs."""

import os
import random
from collections import defaultdict
from math import ceil

import numpy as np
import pytest
from tokenizers import Tokenizer

from delaylab.llm.packing import assemble_sequences, best_fit_decreasing, pack_pieces
from delaylab.llm.tokens import TOKEN_ID_DTYPE, tokenize_pieces
from delaylab.sources.tables import create_local_table
from tests.llm.corpora import make_edge_case_documents, documents, sort_rows

# Synthetic texts where normalisation, casing or a special token could cross a whitespace boundary.
EDGE_CASE_TEXTS = [
    "It 's İ ΟΔΟΣ Σ e \u0301x don't 12ab",
    "a<|endoftext|>b <|startoftext|>\n\u00a0 \u3000 c\x85d",
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_validated_sequence_lengths(pieces, capacity):
    """Return each sequence's length, asserting that it has no gaps and fits within capacity."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.offset, piece.length or 0)):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length or 0
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_packing_round_trip_preserves_all_token_ids(spark, name, by_word):
    rows = make_edge_case_documents() + list(enumerate(EDGE_CASE_TEXTS, 8000))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, n // 128, token_ids[n : n + 128])
            for n in range(0, len(token_ids), 128)
        ]

    pieces_df = tokenize_pieces(
        documents(spark, rows), get_tokenizer_path(name), 128, 0, by_word
    )
    packed_df = pack_pieces(pieces_df, 128, group_pieces=400)
    assert sum(get_validated_sequence_lengths(packed_df.collect(), 128)) == sum(
        len(token_ids) for *_, token_ids in expected
    )
    assert packed_df.filter("start != piece * 128").isEmpty()
    unpacked = [
        (
            doc_id,
            piece,
            np.frombuffer(row.ids, TOKEN_ID_DTYPE)[offset : offset + length].tolist(),
        )
        for row in assemble_sequences(packed_df).collect()
        for offset, doc_id, piece, length in row.pieces
    ]
    assert sort_rows(unpacked) == sort_rows(expected)


def test_best_fit_assigns_item_to_fullest_bin_that_fits():
    bin_ids, offsets = best_fit_decreasing(np.array([2, 7, 4, 4, 3]), 10)
    assert (bin_ids.tolist(), offsets.tolist()) == ([2, 1, 2, 2, 1], [8, 0, 0, 4, 7])
    with pytest.raises(ValueError, match="capacity"):
        best_fit_decreasing(np.array([11]), 10)


def test_merging_underfull_bins_reduces_padding_from_small_groups(spark):
    rng = random.Random(4)
    lengths = [rng.randint(1, 60) for _ in range(3000)]
    pieces_df = create_local_table(
        spark, [(length,) for length in lengths], "length long"
    )
    merged, unmerged = (
        get_validated_sequence_lengths(
            pack_pieces(pieces_df, 512, slack, group_pieces=60).collect(), 512
        )
        for slack in (8, 512)
    )
    assert sum(merged) == sum(lengths) and len(merged) < len(unmerged)
    assert (
        sum(length <= 256 for length in merged)
        <= 1
        < sum(length <= 256 for length in unmerged)
    )
    assert len(
        get_validated_sequence_lengths(pack_pieces(pieces_df, 512).collect(), 512)
    ) == ceil(sum(lengths) / 512)


def test_packing_terminates_on_unfillable_bins_and_preserves_columns(spark):
    rows = [(6, "x", "y", 1)] * 50 + [(None, "x", "y", 1)]
    pieces_df = create_local_table(
        spark, rows, "length int, free string, group string, offset int"
    )
    packed_df = pack_pieces(pieces_df, 10, slack=0, group_pieces=10)
    assert packed_df.columns == ["length", "free", "group", "sequence_id", "offset"]
    assert get_validated_sequence_lengths(packed_df.collect(), 10) == [6] * 50


def test_empty_input_returns_no_sequences(spark):
    docs = documents(spark, [])
    pieces_df = tokenize_pieces(
        docs, get_tokenizer_path("word_bpe_49k.json"), by_word=True
    )
    assert pack_pieces(pieces_df).collect() == []


def test_null_text_tokenizes_to_eos_token_only(spark):
    docs = documents(spark, [(1, None)])
    pieces_df = tokenize_pieces(
        docs, get_tokenizer_path("word_bpe_49k.json"), end_id=7, by_word=True
    )
    assert pieces_df.collect() == [(1, 0, 0, 1, b"\x07\0\0\0")]
