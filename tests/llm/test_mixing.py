"""Tests for source mixing against targets computed by iteratively redistributing the budget."""

import random
from collections import Counter, defaultdict

import pytest

from delaylab.llm.mixing import MixConfig, mix_sources, resample_documents
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    generate_text,
    sort_rows,
    create_df_with_conflicting_columns,
    words,
)

RECIPE = MixConfig((3, 1, 2), budget=1.5, max_epochs=2, block_words=16)


def make_multi_source_documents():
    rng = random.Random(5)
    sources = ["big"] * 8 + ["B", "B", "a", "é", "😀", "\uffff", "", None]
    rows = [
        (n, generate_text(rng, rng.randint(1, 60)), rng.choice(sources))
        for n in range(400)
    ]
    edge_cases = [
        (500, None, "silent"),
        (501, " ", "a"),
        (None, "no id", "B"),
        (502, "x " * 3000, "big"),
    ]
    return [*rows, *edge_cases, rows[0], rows[0]]


def table(spark, rows):
    return create_df_with_conflicting_columns(
        spark, rows, "doc_id long, text string, source string"
    )


def compute_expected_targets(rows):
    word_counts = Counter()
    for _, text, source in rows:
        word_counts[source] += len(words(text))
    sorted_sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (1.5 * word_counts.total() - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            s: 2 * word_counts[s]
            for s, weight in uncapped.items()
            if weight * scale > 2 * word_counts[s]
        }
        if not newly_capped:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(table(spark, make_multi_source_documents()), RECIPE)


def test_each_source_meets_its_target(mix):
    usage = mix.usage().collect()
    assert sort_rows((row.doc_id, row.size) for row in usage) == sort_rows(
        (doc_id, len(words(text))) for doc_id, text, _ in make_multi_source_documents()
    )
    targets = compute_expected_targets(make_multi_source_documents())
    sampled_words = Counter()
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    for row in usage:
        sampled_words[row.source] += row.taken
        epochs = row.target / max(1, row.source_size)
        assert int(epochs) * row.size <= row.taken <= min(2, int(epochs) + 1) * row.size
    assert sampled_words == pytest.approx(targets, abs=0.5)


def test_blocks_are_full_and_every_prefix_preserves_source_proportions(mix):
    source_by_slot = {}
    words_by_slot = defaultdict(int)
    for row in mix.schedule.orderBy("slot", "offset").collect():
        assert source_by_slot.setdefault(row.slot, row.source) == row.source
        assert words_by_slot[row.slot] == row.offset
        words_by_slot[row.slot] += row.length
    last_slots = {source: slot for slot, source in source_by_slot.items()}.values()
    assert all(
        n_words == 16
        for slot, n_words in words_by_slot.items()
        if slot not in last_slots
    )
    totals = Counter(source_by_slot.values())
    running_counts = Counter()
    for n, source in enumerate(source_by_slot.values(), 1):
        running_counts[source] += 1
        assert all(
            abs(running_counts[s] - n * total / len(source_by_slot)) < 5
            for s, total in totals.items()
        )


def test_mix_is_independent_of_row_order_partitioning_and_plan(spark, mix, as_if_large):
    repartitioned_mix = mix_sources(
        table(spark, make_multi_source_documents()[::-1]).repartition(3), RECIPE
    )
    expected, actual = (
        sort_rows(result.schedule.drop("row").collect())
        for result in (mix, repartitioned_mix)
    )
    assert expected == actual


def test_per_source_weights_upsample_or_drop_documents(spark):
    rows = [
        (1, "a b", "up"),
        (2, "c d e", "out"),
        (3, "f g", None),
        (4, "", "up"),
        (5, "h", "out"),
    ]
    resampled_df = resample_documents(
        table(spark, rows), MixConfig({"up": 2, None: 1}, 0.75, max_epochs=3)
    )
    assert sort_rows(resampled_df.collect()) == [
        (*rows[n], *CONFLICTING_COLUMNS) for n in (0, 0, 2)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_samples_nothing_from_empty_or_null_corpus(spark, rows):
    usage = mix_sources(table(spark, rows), RECIPE).usage()
    assert usage.select("target", "taken").collect() == [(0.0, 0)] * len(rows)
