"""Test held-out language identification accuracy, and signals that resolve ambiguous text in synthetic languages."""

import random

import pytest
from pyspark.sql import functions as F

from glidepath.llm import queries
from glidepath.llm.language import (
    extract_declared_language,
    fit_text_model,
    identify_languages,
    filter_identified_documents,
)
from glidepath.llm.sampling import sample_per_label
from glidepath.operators.rows import create_literal_df
from tests.llm.corpus import make_random_text

SYLLABLES = {"de": "sch ung ber eit", "fr": "eau oir que ieu"}
SHARED_WORD = "taxi"
DOCUMENT_SCHEMA = "doc_id bigint, text string, url string, declared string"


def _make_text(language, num_words=30, seed=0):
    return make_random_text(random.Random(seed), num_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        (f"{_make_text(language, seed=seed)} {SHARED_WORD}", language)
        for language in SYLLABLES
        for seed in range(30)
    ]
    training_rows += [(None, "de"), ("unlabelled", None)]
    return fit_text_model(
        create_literal_df(spark, training_rows, "text string, lang string")
    )


def test_metadata_resolves_ambiguous_text_without_overriding_clear_text(spark, model):
    unambiguous_rows = [(_make_text("de"), "https://a.one.example/x", "de")] * 20 + [
        (_make_text("fr"), "https://b.two.example/", "fr")
    ] * 20
    unambiguous_rows += [
        (_make_text(language), f"{n}.{language}-sites.example", None)
        for language in SYLLABLES
        for n in "klmnopqr"
    ]
    cases = {
        (SHARED_WORD, "HTTPS://www.A.one.example:8080/?q", None): "de",
        (SHARED_WORD, "https://b.two.example/page", None): "fr",
        (SHARED_WORD, "https://new.de-sites.example/", None): "de",
        (SHARED_WORD, "https://new.fr-sites.example/", None): "fr",
        (SHARED_WORD, "https://unseen.co.at/", None): "de",
        (SHARED_WORD, "https://unseen.fr/", None): "fr",
        (SHARED_WORD, "https://three.test/", "DE-ch"): "de",
        (SHARED_WORD, "https://four.test/", "fr"): "fr",
        (_make_text("fr"), "https://a.one.example/", "de"): "fr",
    }
    ambiguous_row = (SHARED_WORD, "https://five.test/", None)
    docs_df = create_literal_df(
        spark,
        [
            (doc_id, *row)
            for doc_id, row in enumerate([ambiguous_row, *cases, *unambiguous_rows])
        ],
        DOCUMENT_SCHEMA,
    )
    predictions = (
        identify_languages(docs_df, model, address="url", declared="declared")
        .orderBy("doc_id")
        .collect()
    )
    assert not predictions[0].accepted and predictions[0].confidence == pytest.approx(
        0.5, abs=0.05
    )
    assert [
        row.language for row in predictions[1 : len(cases) + 1] if row.accepted
    ] == list(cases.values())


def test_downweights_language_declared_by_all_pages(spark, model):
    unambiguous_rows = [
        (doc_id, _make_text(language), None, "de")
        for doc_id in range(1, 300)
        for language in SYLLABLES
    ]
    docs_df = create_literal_df(
        spark, [(0, SHARED_WORD, None, "de"), *unambiguous_rows], DOCUMENT_SCHEMA
    )
    predictions_df = identify_languages(docs_df, model, declared="declared")
    assert predictions_df.where("doc_id = 0").first().confidence < 0.55


def test_extracts_declared_language_from_html(spark):
    expected_by_html = {
        '<!doctype html><HTML class=x LANG = "de-AT">': "de-AT",
        "<html xml:lang='fr'><p lang=es>": "fr",
        '<html><meta content="es" http-equiv="Content-Language">': "es",
        "<html data-lang=it><p lang=es>": "",
    }
    pages_df = create_literal_df(
        spark, [(html,) for html in expected_by_html], "html string"
    )
    assert (
        dict(
            pages_df.select("html", extract_declared_language(F.col("html"))).collect()
        )
        == expected_by_html
    )


def test_handles_edge_case_inputs(spark, model):
    rejected = [
        (1, None),
        (2, ""),
        (3, "12 + 34"),
        (4, "совсем другой язык, которого модель не знает"),
    ]
    accepted = [
        (None, _make_text("fr")),
        (5, _make_text("de").upper()),
        (5, _make_text("de").upper()),
        (6, _make_text("de", 200_000)),
    ]
    docs_df = create_literal_df(
        spark, rejected + accepted, "doc_id bigint, text string"
    )
    docs_df = docs_df.selectExpr(
        "*", "IF(doc_id = 5, 'fr', NULL) AS lang", "string(NULL) AS source"
    )
    docs_df = docs_df.selectExpr("*", "7 AS language", "8 AS key")
    predictions = (
        identify_languages(
            docs_df, model, address="source", keep=["doc_id", "language"]
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.language for row in predictions] == [
        "fr",
        "und",
        "und",
        "und",
        "und",
        "de",
        "de",
        "de",
    ]
    assert [row.confidence for row in predictions[1:4]] == [0, 0, 0]

    filtered_df = filter_identified_documents(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert filtered_df.select("doc_id", "lang", "language").orderBy(
        "doc_id"
    ).collect() == [
        (doc_id, language, 7)
        for doc_id, language in [(None, "fr"), (5, "de"), (5, "de"), (6, "de")]
    ]
    assert filter_identified_documents(docs_df.limit(0), model).collect() == []
    assert (
        filter_identified_documents(docs_df, fit_text_model(docs_df.limit(0))).collect()
        == []
    )


def test_sample_size_is_capped_per_label_despite_duplicates(spark):
    labelled_df = spark.range(3000).selectExpr(
        "IF(id < 5, 'rare', 'common') AS label", "least(id, 2000) AS text"
    )
    labels, sample_df = sample_per_label(labelled_df, 50)
    assert labels == ["common", "rare"]
    assert dict(sample_df.groupBy("label").count().collect()) == {
        "common": 50,
        "rare": 5,
    }


def test_accuracy_on_held_out_documents(spark, data_dir):
    docs_df = queries.read_table(spark, data_dir, "documents")
    model = fit_text_model(docs_df.where("doc_id % 2 = 0"), sample_per_language=40)
    predictions_df = identify_languages(
        docs_df.where("doc_id % 2 = 1"), model, address="source", keep=["lang"]
    )
    assert (
        predictions_df.agg(F.avg(F.expr("int(accepted AND language = lang)"))).first()[
            0
        ]
        > 0.99
    )


def test_languages_query_labels_every_document_and_page(spark, data_dir):
    predictions = queries.languages(spark, data_dir).collect()
    url_languages = {
        row.page_id: row.url.split("/")[3]
        for row in queries.read_table(spark, data_dir, "pages").collect()
    }
    assert (
        len(predictions)
        == len(url_languages) + queries.read_table(spark, data_dir, "documents").count()
    )
    assert sum(
        row.language == url_languages.get(row.page_id) for row in predictions
    ) > 0.99 * len(url_languages)
