"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from tokenizers import AddedToken, Tokenizer

from delaylab.llm.arrays import (
    to_list_array,
    pack_binary_rows,
    segment_positions,
    batch_slices,
    lengths_to_offsets,
)
from delaylab.llm.words import Words, byte_strings

TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_TEXT_BYTES_PER_BATCH = 4 * 1024 * 1024
# The tokenizer uses hundreds of bytes of memory per token, so keep its batches small.
_BYTES_PER_ENCODE_BATCH = 64 * 1024
_MAX_CACHED_WORDS = 500_000
_WORDS_PER_LINE = 256
_WORD_SEPARATOR = "\n"


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int = 2048,
    end_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces of at most ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document),
    ``length``, and ``ids`` (little-endian 32-bit integers). ``tokenizer_file`` is a Hugging Face
    ``tokenizers`` file and only needs to exist where the job is submitted.

    ``by_word`` encodes words individually and caches the results, which is several times faster. It
    produces the same ids only if the tokenizer discards whitespace.

    A null or empty text yields only ``end_id``, and texts are never truncated. Document ids may be
    null or duplicated, and every row gets its own pieces. Other columns are ignored, and empty
    input produces empty output.
    """
    if max_tokens < 1:
        raise ValueError("A piece holds at least one token")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _get_encoder(definition, by_word)
        for batch in batches:
            for row_slice in batch_slices(
                pc.binary_length(batch["text"]).to_numpy(), _TEXT_BYTES_PER_BATCH
            ):
                ids, offsets = encode(batch["text"][row_slice].cast(pa.string()))
                terminated_ids = np.insert(ids, offsets[1:], end_id)
                yield _split_into_pieces(
                    batch["doc_id"][row_slice],
                    terminated_ids,
                    np.diff(offsets) + 1,
                    max_tokens,
                )
                pa.default_memory_pool().release_unused()

    text = coalesce("text", lit("")).alias("text")
    return docs.select(col("doc_id").cast("long"), text).mapInArrow(
        tokenize_batches, _PIECE_SCHEMA
    )


@lru_cache(maxsize=1)
def _get_encoder(
    definition: str, by_word: bool
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Return the encoder, cached per Python worker for reuse across tasks."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        _WordEncoder(tokenizer) if by_word else partial(_encode_full_texts, tokenizer)
    )


def _encode_full_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the offsets that delimit each text."""
    encoded = []
    for row_slice in batch_slices(
        pc.binary_length(texts).to_numpy(), _BYTES_PER_ENCODE_BATCH
    ):
        strings = [
            text.decode(errors="replace") for text in byte_strings(texts[row_slice])
        ]
        encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        encoded += [np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings]
    return np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *encoded]), lengths_to_offsets(
        list(map(len, encoded))
    )


class _WordEncoder:
    """Word-level encoder that caches the first words it sees, which tend to be the most common."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.add_tokens([AddedToken(_WORD_SEPARATOR, normalized=False)])
        self._tokenizer = tokenizer
        self._known = pa.array([], pa.string()), pa.array([], pa.list_(pa.uint32()))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, (cached_words, cached_ids) = Words(texts), self._known
        codes = pc.index_in(cached_words, words.vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words.vocabulary), -1, np.int32)
        cache_indices[codes[codes >= 0]] = np.flatnonzero(codes >= 0)
        new_words = words.vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_words) + np.arange(len(new_words))
        ids = pa.concat_arrays([cached_ids, self._encode_each(new_words)])
        if len(cached_words) < _MAX_CACHED_WORDS:
            self._known = pa.concat_arrays([cached_words, new_words]), ids
        ids_per_word = ids.take(cache_indices[words.codes])
        return ids_per_word.values.to_numpy(), ids_per_word.offsets.to_numpy()[
            words.bounds
        ].astype(np.int64)

    def _encode_each(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, batching the words into separator-delimited strings."""
        terminated_words = pc.binary_join_element_wise(words, "", _WORD_SEPARATOR)
        lines = to_list_array(
            terminated_words,
            np.append(np.arange(0, len(words), _WORDS_PER_LINE), len(words)),
        )
        ids, _ = _encode_full_texts(self._tokenizer, pc.binary_join(lines, ""))
        is_separator = ids == self._tokenizer.token_to_id(_WORD_SEPARATOR)
        offsets = np.append(0, np.flatnonzero(is_separator) - np.arange(len(words)))
        return to_list_array(pa.array(ids[~is_separator]), offsets)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_lengths // max_tokens)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_indices = segment_positions(n_pieces)
    starts = piece_indices * max_tokens
    lengths = np.minimum(doc_lengths[doc_indices] - starts, max_tokens)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": lengths,
            "ids": pack_binary_rows(ids, lengths_to_offsets(lengths)),
        }
    )
