"""Queries that run the corpus operators with production settings on a data directory's tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, sha2, size

from delaylab.llm.embedding_dedup import embedding_groups
from delaylab.llm.language_id import (
    declared_language,
    identify_languages,
    extract_visible_text,
)
from delaylab.llm.language_model import fit_language_model
from delaylab.llm.line_dedup import remove_similar_lines
from delaylab.llm.lm_scoring import score_documents
from delaylab.llm.mixing import MixConfig, mix_sources
from delaylab.llm.neighbours import nearest_neighbours
from delaylab.llm.packing import pack_pieces
from delaylab.llm.simhash import simhash_groups
from delaylab.llm.substring_dedup import remove_repeated_passages
from delaylab.llm.suffix_dedup import remove_repeated_strings
from delaylab.llm.tokens import tokenize_pieces
from delaylab.sources.tables import load_table

RECIPE = MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
LINE_SIMILARITY = 0.8
SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group near-duplicate vectors within each label, at a cosine threshold of 0.93."""
    return embedding_groups(load_table(spark, data_dir, "embeddings"), threshold=0.93)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing 13-word passages found in an earlier document."""
    deduped = remove_repeated_passages(
        load_table(spark, data_dir, "documents"), window=13
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing 200-byte substrings that occur anywhere else."""
    deduped = remove_repeated_strings(
        load_table(spark, data_dir, "documents"), min_bytes=200
    )
    n_spans = size("removed_spans").cast("long").alias("n_spans")
    digest = sha2("kept", 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_bytes", "n_removed", n_spans, digest)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product of each vector whose id is divisible by 20."""
    embeddings = load_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed training sequences of 2,048 tokens."""
    return packing_plan(load_table(spark, data_dir, "documents"))


def similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with near-duplicates of earlier lines removed."""
    return remove_similar_lines(
        load_table(spark, data_dir, "documents"), LINE_SIMILARITY
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5 times the corpus size."""
    usage = mix_sources(load_table(spark, data_dir, "documents"), RECIPE).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    docs = load_table(spark, data_dir, "documents")
    groups = simhash_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page and document, keyed by ``page_id`` or ``doc_id``.

    The model is trained on labelled documents. Documents have no markup, and their source is used
    in place of a host name.
    """
    docs = load_table(spark, data_dir, "documents")
    pages = load_table(spark, data_dir, "pages").select(
        "page_id",
        extract_visible_text("html").alias("text"),
        col("url").alias("address"),
        declared_language("html").alias("declared"),
    )
    plain_docs = docs.select("doc_id", "text", col("source").alias("address"))
    corpus = pages.unionByName(plain_docs, allowMissingColumns=True)
    model = fit_language_model(docs)
    id_cols = ["page_id", "doc_id"]
    return identify_languages(
        corpus, model, id_cols, address="address", declared="declared"
    )


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's perplexity under a trigram model of all the other documents."""
    return score_documents(load_table(spark, data_dir, "documents"), order=3)


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack the documents, replacing each chunk's token ids with a checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, end_id=0, by_word=True
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
