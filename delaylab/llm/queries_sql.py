"""DuckDB equivalents of the queries in :mod:`delaylab.llm.queries` that can be expressed in SQL."""

from delaylab.llm.words import WORD_PATTERN

_WORDS_CTE = f"""
texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words FROM documents
),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
)"""

REPEATED_PASSAGES = f"""
WITH {_WORDS_CTE},
windows AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM words
),
judged AS (
    SELECT *, len(ahead) = 13 AND min(doc_id) OVER (PARTITION BY ahead) < doc_id AS repeats
    FROM windows
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS cut
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (cut) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT cut), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

DOCUMENT_PERPLEXITIES = f"""
WITH {_WORDS_CTE},
ngrams AS (
    SELECT doc_id, place, n, behind[len(behind) - n + 1:] AS ngram
    FROM (SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS behind
          FROM words), range(4) lengths(n)
    WHERE n <= place
),
counts AS (SELECT ngram, count(*) AS everywhere FROM ngrams GROUP BY ngram),
joined AS (
    SELECT doc_id, place, n, everywhere - count(*) OVER (PARTITION BY doc_id, ngram) AS elsewhere
    FROM ngrams JOIN counts USING (ngram)
),
scored AS (
    SELECT own.doc_id, max(own.n) AS matched, least(own.place, 3) - matched AS backoffs,
        arg_max(if(own.n = 0, 1 / greatest(own.elsewhere, 1), own.elsewhere / context.elsewhere),
                own.n) AS ratio
    FROM joined own LEFT JOIN joined context
        ON context.doc_id = own.doc_id AND context.place = own.place - 1 + (own.n = 1)::INT
        AND context.n = own.n - 1
    WHERE own.elsewhere > 0 OR own.n = 0 GROUP BY own.doc_id, own.place
)
SELECT doc_id, count(ratio) AS n_words, count(ratio) FILTER (matched = 0) AS n_unknown,
    coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
    coalesce(sum(log10(ratio * pow(0.4, backoffs))), 0) AS log10_score,
    pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""
