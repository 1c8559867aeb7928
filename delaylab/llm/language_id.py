"""Language identification from a document's text, declared language and URL.

The posterior is proportional to the product of three terms:

- the likelihood of the text, from :mod:`delaylab.llm.language_model`;
- the likelihood of the declared language tag, given each language;
- a prior from other documents on the same host, smoothed hierarchically towards the domain, the
  domain suffix and the corpus.

The last two are estimated from the full input, where each document casts a soft vote based on its
text alone. They resolve short or ambiguous texts, while a long text outweighs any host prior or
incorrect declaration.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from delaylab.llm.arrays import matrix_to_list_array
from delaylab.llm.language_model import LanguageModel
from delaylab.llm.staging import keep, staging

_URL_LEVELS = ("suffix", "domain", "host")
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
# Match the last two labels, or three for common country-code second-level domains such as co.uk.
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"
_SUFFIX_PATTERN = r"\.([a-z][^.]*)$"
_MARKUP_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)|<[a-z/!?][^<>]*>|&#?\w+;"
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b[^<>]*?content-language[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
# Prior probability that a declared language is correct, before observing the corpus.
_DECLARATION_ACCURACY_PRIOR = 0.9
_PREDICTION_SCHEMA = (
    "language string, confidence double, text_language string, declared_language string"
)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    keys: Sequence[Column | str] = ("doc_id",),
    text: Column | str = "text",
    address: Column | str | None = None,
    declared: Column | str | None = None,
    smoothing: float = 10.0,
) -> DataFrame:
    """Return each row's ``keys``, predicted ``language`` and posterior as ``confidence``.

    ``text_language`` is the text-only prediction, and ``declared_language`` is the primary subtag
    of ``declared``. ``address`` is a URL or hostname. Each level of the prior weights its parent
    level with a pseudo-count of ``smoothing`` documents.

    The language is null, with confidence 0, if the text is null, empty, has no letters or fits none
    of the model's languages. Texts are never truncated, and ties are broken by language name. Null
    or unknown declarations have no effect, and rows without an address share one host. Keys may be
    null or duplicated, and every duplicate row contributes a vote. Other columns are ignored, and
    empty input produces an empty result.
    """
    if smoothing <= 0:
        raise ValueError("The smoothing must be positive")
    signals = keep(
        _extract_language_signals(docs, model, keys, text, address, declared),
        "language-evidence",
    )
    n_classes = len(model.languages) + 1
    by_declaration = np.zeros((n_classes, n_classes))
    for row in (
        signals.groupBy("declaration").agg(_sum_votes("votes", n_classes)).collect()
    ):
        by_declaration[row[0]] = row[1]
    with_priors = signals.join(_votes_by_host(signals, n_classes), "host")
    schema = StructType(
        [signals.schema["key"], *StructType.fromDDL(_PREDICTION_SCHEMA)]
    )
    predict = partial(_predict_languages, model.languages, by_declaration, smoothing)
    return with_priors.mapInArrow(predict, schema).select("key.*", *schema.names[1:])


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    address: Column | str | None = None,
    languages: Sequence[str] | None = None,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Keep documents in ``languages`` (default: the model's) with at least ``min_confidence``.

    All columns are preserved. Documents for which :func:`identify_languages` predicts no language
    are dropped. Ids may be null or duplicated.
    """
    join_keys = [
        col("doc_id"),
        xxhash64("text", _column_or_null(address)).alias("content"),
    ]
    predictions = identify_languages(docs, model, join_keys, address=address)
    is_allowed = col("language").isin(
        list(model.languages if languages is None else languages)
    )
    is_kept = coalesce(is_allowed & (col("confidence") >= min_confidence), lit(False))
    rejected = predictions.filter(~is_kept).select(
        struct("doc_id", "content").alias("identity")
    )
    keyed_docs = docs.select(
        struct(*join_keys).alias("identity"), struct("*").alias("doc")
    )
    return keyed_docs.join(keep(rejected, "rejected"), "identity", "left_anti").select(
        "doc.*"
    )


def extract_visible_text(html: Column | str) -> Column:
    """Strip tags, comments, scripts, styles and character references from HTML."""
    return regexp_replace(html, _MARKUP_PATTERN, " ")


def declared_language(html: Column | str) -> Column:
    """Return the language declared by the root element or content-language meta tag, or null."""
    tags = (regexp_extract(html, pattern, 1) for pattern in _LANG_DECLARATION_PATTERNS)
    return lower(coalesce(*[nullif(tag, lit("")) for tag in tags]))


def _column_or_null(column: Column | str | None) -> Column | str:
    return lit(None).cast("string") if column is None else column


def _extract_language_signals(
    docs: DataFrame,
    model: LanguageModel,
    keys: Sequence[Column | str],
    text: Column | str,
    address: Column | str | None,
    declared: Column | str | None,
) -> DataFrame:
    """Extract each row's key, host, declared language and text scores, dropping the text."""

    @arrow_udf("log_likelihoods array<double>, votes array<double>")
    def score_texts(texts: pa.Array) -> pa.Array:
        log_likelihoods, n_trigrams = model.log_likelihoods(texts)
        votes = _softmax(log_likelihoods) * (n_trigrams > 0)[:, None]
        columns = [matrix_to_list_array(log_likelihoods), matrix_to_list_array(votes)]
        return pa.StructArray.from_arrays(columns, ["log_likelihoods", "votes"])

    host = regexp_extract(lower(_column_or_null(address)), _HOST_PATTERN, 1)
    tag = regexp_substr(lower(_column_or_null(declared)), lit("[a-z]+"))
    signals = docs.select(
        struct(*keys).alias("key"),
        coalesce(host, lit("")).alias("host"),
        tag.alias("declared_language"),
        score_texts(text).alias("spelling"),
    )
    languages = lit(list(model.languages)).cast("array<string>")
    declaration = (
        coalesce(array_position(languages, col("declared_language")), lit(0)) - 1
    )
    return signals.select("*", "spelling.*", declaration.alias("declaration")).drop(
        "spelling"
    )


def _sum_votes(votes_col: str, n_classes: int) -> Column:
    return array(*[F.sum(col(votes_col)[i]) for i in range(n_classes)])


def _votes_by_host(signals: DataFrame, n_classes: int) -> DataFrame:
    """Return host-, domain- and suffix-level vote totals for each host."""
    by_host = signals.groupBy("host").agg(
        _sum_votes("votes", n_classes).alias("host_votes")
    )
    domain = nullif(regexp_extract("host", _DOMAIN_PATTERN, 1), lit(""))
    levels = {
        "domain": coalesce(domain, "host"),
        "suffix": regexp_extract("host", _SUFFIX_PATTERN, 1),
    }
    with staging(signals.sparkSession, "hosts") as stage:
        result = hosts = stage(by_host.withColumns(levels))
        for level in levels:
            votes = _sum_votes("host_votes", n_classes).alias(f"{level}_votes")
            # Stage first: Spark splits skewed keys when joining a table, but not an aggregate.
            result = result.join(stage(hosts.groupBy(level).agg(votes)), level)
        return keep(result.drop(*levels), "host-votes")


def _predict_languages(
    languages: tuple[str, ...],
    by_declaration: np.ndarray,
    smoothing: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    labels = pa.array([*languages, None], pa.string())
    declaration_probs = _declaration_likelihoods(by_declaration, smoothing)
    for batch in batches:
        log_likelihoods, *votes_by_level = (
            batch[name].flatten().to_numpy().reshape(-1, len(labels))
            for name in (
                "log_likelihoods",
                *[f"{level}_votes" for level in _URL_LEVELS],
                "votes",
            )
        )
        prior = _smoothed_prior(
            [by_declaration.sum(axis=0), *votes_by_level], smoothing
        )
        context_weights = prior * declaration_probs[batch["declaration"].to_numpy()]
        posterior = _softmax(log_likelihoods + np.log(context_weights))
        has_letters = votes_by_level[-1].any(axis=1)
        label_idx, text_label_idx = (
            np.where(has_letters, scores.argmax(axis=1), len(languages))
            for scores in (posterior, log_likelihoods)
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "language": labels.take(label_idx),
                "confidence": np.where(
                    label_idx < len(languages), posterior.max(axis=1), 0.0
                ),
                "text_language": labels.take(text_label_idx),
                "declared_language": batch["declared_language"],
            }
        )


def _declaration_likelihoods(
    by_declaration: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return P(declaration | language), one row per declaration plus a neutral row for none."""
    n_languages = len(by_declaration) - 1
    correct_prior = _DECLARATION_ACCURACY_PRIOR * np.eye(n_languages, n_languages + 1)
    prior = correct_prior + (1 - _DECLARATION_ACCURACY_PRIOR) / max(n_languages, 1)
    counts = by_declaration[:-1] + smoothing * prior
    return np.vstack((counts / counts.sum(axis=0), np.ones(n_languages + 1)))


def _smoothed_prior(
    votes_by_level: Sequence[np.ndarray], smoothing: float
) -> np.ndarray:
    """Compute a hierarchical prior from levels ordered from broadest down to the document itself.

    Each level excludes the next level's votes, so no document is counted twice or contributes to
    its own prior.
    """
    prior = 1 / votes_by_level[-1].shape[1]
    for parent_votes, child_votes in pairwise(votes_by_level):
        counts = np.maximum(parent_votes - child_votes, 0)
        prior = (counts + smoothing * prior) / (
            counts.sum(axis=1, keepdims=True) + smoothing
        )
    return prior


def _softmax(log_scores: np.ndarray) -> np.ndarray:
    scores = np.exp(log_scores - log_scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)
