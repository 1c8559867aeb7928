"""Tests for language identification: held-out accuracy and pages with conflicting signals."""

import os

import pytest
from pyspark.sql.functions import regexp_replace, trim

from delaylab.llm.language_id import (
    declared_language,
    identify_languages,
    filter_by_language,
    extract_visible_text,
)
from delaylab.llm.language_model import fit_language_model
from delaylab.sources.tables import load_table, create_local_table
from tests.llm.corpora import CONFLICTING_COLUMNS, documents, sort_rows

# Two synthetic languages that share the word "mono".
AA = "kala taka " * 20
BB = "seri ries " * 20
EITHER = "mono"
LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, AA + EITHER, "aa"),
        (2, BB + EITHER, "bb"),
        (3, BB, None),
        (None, None, "aa"),
    ]
    return fit_language_model(create_local_table(spark, rows, LABELLED_SCHEMA))


def test_accuracy_on_held_out_documents(spark):
    docs = load_table(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents"
    )
    fitted_model = fit_language_model(
        docs.filter("doc_id % 2 = 0"), samples_per_language=30
    )
    predictions = identify_languages(
        docs.filter("doc_id % 2 = 1"), fitted_model, ["lang"], address="source"
    )
    rows = predictions.collect()
    assert len(rows) == 500
    assert sum(row.language == row.lang for row in rows) >= 0.98 * len(rows)


def test_metadata_resolves_ambiguous_text_without_overriding_clear_text(spark, model):
    context_rows = [(None, AA, f"http://site{n}.xa/", "aa") for n in range(60)]
    context_rows += [(None, BB, f"http://site{n}.xb/", "bb") for n in range(30)]
    context_rows += [(None, BB, "https://user@News.Exile.xa:8080/page", None)] * 30
    cases = {
        ("suffix", EITHER, "new.xb", None): "bb",
        ("other suffix", EITHER, "new.xa", None): "aa",
        ("host over suffix", EITHER, "news.exile.xa", None): "bb",
        ("domain over suffix", EITHER, "shop.exile.xa", None): "bb",
        ("declaration", EITHER, None, "BB-Latn"): "bb",
        ("other declaration", EITHER, None, "aa"): "aa",
        ("unknown declaration", EITHER, "else.xb", "zz"): "bb",
        ("text over all", AA * 2000, "site1.xb", "bb"): "aa",
        ("no letters", "12 ## 34", "site1.xb", "bb"): None,
        ("another script", "пример текста " * 9, "site1.xa", "aa"): None,
        ("null", None, None, None): None,
    }
    schema = "name string, text string, url string, tag string"
    pages_df = create_local_table(spark, [*context_rows, *cases], schema)
    predictions = identify_languages(
        pages_df, model, ["name"], address="url", declared="tag"
    )
    actual = dict(
        predictions.dropna(subset="name").select("name", "language").collect()
    )
    assert actual == {case[0]: language for case, language in cases.items()}


def test_tie_resolves_to_first_language(spark, model):
    prediction = identify_languages(documents(spark, [(1, EITHER)]), model).first()
    assert (prediction.language, prediction.confidence) == (
        "aa",
        pytest.approx(0.5, abs=0.01),
    )


def test_extracts_visible_text_and_declared_language_from_html(spark):
    cases = {
        '<HTML id=x LANG="de-AT"><script>a="</p>"</script>1 < 2<!-- c -->&amp;b': (
            "1 < 2 b",
            "de",
        ),
        "<html><meta http-equiv='Content-Language' content='fr'><p lang=en>a<style>b": (
            "a",
            "fr",
        ),
        "<html xml:lang=es>": ("", "es"),
        "plain": ("plain", None),
        None: (None, None),
    }
    pages_df = create_local_table(spark, [(html,) for html in cases], "html string")
    text = trim(regexp_replace(extract_visible_text("html"), " +", " "))
    assert pages_df.select(text, declared_language("html")).collect() == list(
        cases.values()
    )


def test_language_filter_drops_rejected_documents_and_preserves_columns(spark, model):
    rows = [(1, AA), (1, AA), (None, AA), (None, "..."), (1, ""), (2, None), (3, BB)]
    filtered_df = filter_by_language(documents(spark, rows), model, languages=["aa"])
    assert sort_rows(filtered_df.collect()) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in rows[:3]
    )


def test_empty_training_set_or_input_detects_no_language(spark, model):
    empty_model = fit_language_model(create_local_table(spark, [], LABELLED_SCHEMA))
    assert identify_languages(documents(spark, [(1, AA)]), empty_model).first()[:3] == (
        1,
        None,
        0.0,
    )
    assert identify_languages(documents(spark, []), model).collect() == []
