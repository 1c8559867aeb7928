"""Pipeline steps that transform raw documents into packed training sequences.

Each step takes the Spark session, the previous step's output, and the data directory. All steps but
the last preserve the input columns, and empty input produces empty output.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from delaylab.llm.language_id import filter_by_language
from delaylab.llm.language_model import fit_language_model
from delaylab.llm.line_dedup import with_deduplicated_lines
from delaylab.llm.mixing import resample_documents
from delaylab.llm.queries import (
    LINE_SIMILARITY,
    MAX_BIT_DISTANCE,
    RECIPE,
    SHINGLE_WORDS,
    packing_plan,
)
from delaylab.llm.simhash import drop_near_duplicates
from delaylab.llm.staging import keep, staging
from delaylab.workspace import scratch_scope

Step = Callable[[SparkSession, DataFrame, str], DataFrame]

# Naive Bayes is overconfident, so a text below this has only a word or two, or mixes languages.
MIN_LANGUAGE_CONFIDENCE = 0.99


def filter_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents classified with high confidence as one of the labelled languages.

    A document's label may be null. Texts that are null, empty or contain no letters are dropped,
    and duplicate rows are kept or dropped together. If no document has a label, the input is
    returned unchanged.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    return filter_by_language(
        docs, model, "source", min_confidence=MIN_LANGUAGE_CONFIDENCE
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and recompute ``n_chars`` if present.

    Documents that lose all their words, such as the second of two duplicate rows, are dropped. Null
    and empty texts are left unchanged.
    """
    deduplicated_df = with_deduplicated_lines(docs, LINE_SIMILARITY)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Texts without words form one cluster. Rows with a null id are kept, as are all rows that share a
    retained id.
    """
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document zero to two times so that every source matches its target weight.

    Upsampled copies keep the same id. A null source is treated as a separate source, and texts
    without words are dropped.
    """
    return resample_documents(docs, RECIPE)


def pack_into_sequences(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Assign the token pieces of every row, including duplicates, to training sequences.

    A null or empty text yields only the end-of-document token.
    """
    return packing_plan(docs)


def run_steps(
    spark: SparkSession, docs: DataFrame, data_dir: str, steps: Sequence[Step]
) -> DataFrame:
    """Run the steps in order, staging each step's output as Parquet for the next one.

    A step's staged input and scratch tables are deleted as soon as its output is written, so shared
    storage does not accumulate one copy of the corpus per step.
    """
    with ExitStack() as staging_stack:
        for step in steps[:-1]:
            with staging_stack.pop_all(), scratch_scope():
                stage = staging_stack.enter_context(staging(spark, "corpus"))
                docs = stage(step(spark, docs, data_dir))
        return keep(steps[-1](spark, docs, data_dir), "corpus")
