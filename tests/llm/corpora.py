"""Small synthetic corpora and embeddings for tests."""

import random
import re

import numpy as np

from delaylab.sources.tables import create_local_table

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "shard part block row rest doc size node fingerprint n_words n_lines n_removed key piece "
    "identity content times component_id host cell rank score length a.b"
).split()


def words(text):
    return WORD_PATTERN.findall(text or "")


def generate_text(rng, n_words, vocab_size=300):
    return " ".join(f"w{int(rng.random() ** 2 * vocab_size)}" for _ in range(n_words))


def apply_random_edits(rng, text, n_edits):
    tokens = text.split(" ")
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"e{rng.randrange(10_000)}"
    return " ".join(tokens)


def make_edge_case_documents(seed=0):
    """Build (ID, text) rows with duplicates, shared passages, odd whitespace, nulls and a long text."""
    rng = random.Random(seed)
    passages = [generate_text(rng, n) for n in (7, 12, 13, 14, 19, 45, 60, 90)]

    def generate_line():
        if rng.random() < 0.3:
            return apply_random_edits(
                rng, rng.choice(passages), rng.choice((0, 0, 1, 2, 4))
            )
        return generate_text(rng, rng.choice((1, 2, 3, 5, 10, 30, 70)))

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 7))) for _ in range(120)
    ]
    texts += [
        apply_random_edits(rng, rng.choice(texts[:20]), rng.randint(0, 3))
        for _ in range(50)
    ]
    texts += [None, None, "", " \t\n", "\n\n", "one", "Two WORDS", "two words"]
    texts += ["a " * 400, "a " * 15]
    texts += [
        "\t" + passages[5].replace(" ", " \r\n\x0b\x0c") + " ",
        passages[6].upper(),
    ]
    texts += ["é" * 150, "xé" * 40 + "日本語\u00a0x\u2028y\x00z\x1c 😀" * 12]
    texts += ["ab" * 101, "q" * 200]
    texts += [
        generate_text(rng, 20_000, 10**6) + " " + passages[6] + "\n" + passages[6]
    ]
    ids = rng.sample(range(-50, 5000), len(texts) - 1) + [2**62]
    rows = list(zip(ids, texts, strict=True))
    duplicate_row = (7000, generate_text(rng, 80, 10**6))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (None, passages[7] + "\n" + generate_text(rng, 20, 10**6)),
    ]


def create_df_with_conflicting_columns(spark, rows, schema):
    extra_fields = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    return create_local_table(
        spark,
        [(*row, *CONFLICTING_COLUMNS) for row in rows],
        f"{schema}, {extra_fields}",
    )


def documents(spark, rows):
    return create_df_with_conflicting_columns(spark, rows, "doc_id long, text string")


def embeddings(spark, rows):
    return create_df_with_conflicting_columns(
        spark, rows, "vec_id long, embedding array<float>, label int"
    )


def make_invalid_vectors(first_id, dim):
    ones = [1.0] * (dim - 1)
    invalid_vectors = [
        None,
        [],
        [0.0] * dim,
        [None, *ones],
        [np.nan, *ones],
        [-np.inf, *ones],
    ] * 2
    return [(first_id + i, vector, 0) for i, vector in enumerate(invalid_vectors)]


def is_valid_vector(vector):
    return (
        bool(vector)
        and None not in vector
        and np.isfinite(vector).all()
        and any(vector)
    )


def find_connected_components(nodes, edges):
    """Map each node to its component ID by propagating minimum labels until convergence."""
    labels = {node: node for node in nodes}
    while active_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in active_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
