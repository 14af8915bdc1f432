"""Tests for language identification on synthetic pages. Markup, TLD and host priors resolve ambiguous text."""

import pytest
from pyspark.sql.functions import col, lit

from creditproof.llm import queries
from creditproof.llm.corpus import read_corpus
from creditproof.llm.language import (
    extract_document_evidence,
    identify_languages,
    extract_page_evidence,
    train_text_model,
)
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import make_documents, sample_rows

# Two synthetic languages that have one word in common.
GERMAN = "aba bab abb baa aab bba"
FRENCH = "xyx yxy xyy yxx xxy yyx"
EITHER = "hotel"


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        (1, f"{GERMAN} {EITHER}", "DE ", ""),
        (2, f"{FRENCH} {EITHER}", "fr", ""),
    ]
    return train_text_model(make_documents(spark, training_rows))


def predict_languages(spark, model, pages, **options):
    df = spark.createDataFrame(
        [(i, *page) for i, page in enumerate(pages)],
        "page_id long, url string, html string",
    )
    predictions = identify_languages(extract_page_evidence(df), model, **options)
    return [(row.language, row.kept) for row in sorted(predictions.collect())]


def test_accuracy_on_held_out_documents(spark, sample_dir):
    docs = read_corpus(spark, sample_dir)
    labels = {doc_id: lang for doc_id, _, lang, _ in sample_rows(sample_dir)}
    trained_model = train_text_model(docs.filter("doc_id % 2 = 0"), sample_size=200)
    predictions = identify_languages(
        extract_document_evidence(docs.filter("doc_id % 2 = 1")), trained_model
    ).collect()
    assert sum(
        row.kept and row.language == labels[row.doc_id] for row in predictions
    ) > 0.98 * len(predictions)


def test_query_covers_all_documents_and_pages(spark, sample_dir):
    actual = {
        (row.doc_id, row.page_id): row.language
        for row in queries.corpus_languages(spark, sample_dir).collect()
    }
    sql = """SELECT doc_id, NULL, lang FROM documents
        UNION ALL SELECT NULL, page_id, regexp_extract(url, '://[^/]*/(..)/', 1) FROM pages"""
    labels = {
        (doc_id, page_id): lang for doc_id, page_id, lang in run_sql(sample_dir, sql)[1]
    }
    assert actual.keys() == labels.keys()
    assert len(actual.items() & labels.items()) > 0.99 * len(labels)


def test_markup_and_tld_resolve_ambiguous_text_without_overriding_clear_text(
    spark, model
):
    cases = {
        ("x://a.one/", EITHER): ("de", False),
        ("x://b.two/", f"<HTML class=a LANG='fr-CA'>{EITHER}"): ("fr", True),
        ("x://c.three/", f"<html lang=de>{EITHER}"): ("de", True),
        ("x://d.fr:8080/", EITHER): ("fr", True),
        ("x://e.at/", EITHER): ("de", True),
        (
            "x://f.de/",
            f"<html lang=de><nav>{GERMAN}</nav><script>{GERMAN}</script><p>{FRENCH}",
        ): ("fr", True),
        ("x://g.lu/", f"<html lang=fr><!-- {FRENCH} -->{GERMAN}"): ("de", True),
        ("x://h.four/", GERMAN): ("de", True),
        ("x://i.five/", "это выдуманный текст на другом языке"): ("und", False),
        (None, None): ("und", False),
    }
    assert predict_languages(spark, model, cases) == list(cases.values())


@pytest.mark.usefixtures("without_broadcasts")
def test_host_prior_falls_back_to_domain_without_host_evidence(spark, model):
    known = (
        [("x://www.a.com/", FRENCH)] * 30
        + [("x://berlin.a.com/", GERMAN)] * 12
        + [("x://b.com/", GERMAN)] * 18
    )
    ambiguous = [
        (f"x://{host}/", EITHER)
        for host in ("www.a.com", "new.a.com", "berlin.a.com", "new.b.com")
    ]
    predictions = predict_languages(
        spark, model, ambiguous + known, accepted=["fr"], min_confidence=0.6
    )
    assert predictions[:4] == [("fr", True), ("fr", True), ("de", False), ("de", False)]


def test_handles_edge_case_rows(odd_docs):
    predictions = identify_languages(
        extract_document_evidence(odd_docs), train_text_model(odd_docs)
    )
    undetermined = [(doc_id, "und", 0.0, False) for doc_id in (1, 2, 3, None)]
    english = [(doc_id, "en", 1.0, True) for doc_id in (4, 5, 5, 5, None, 7)]
    assert_same_rows(
        [row[:4] for row in predictions.collect() if row.doc_id != 8],
        undetermined + english,
    )


def test_handles_empty_input_and_untrained_model(no_docs, odd_docs):
    untrained_model = train_text_model(no_docs)
    assert (
        identify_languages(
            extract_document_evidence(no_docs), untrained_model
        ).collect()
        == []
    )
    predictions = identify_languages(
        extract_document_evidence(odd_docs), untrained_model
    )
    assert {(row.language, row.kept) for row in predictions.collect()} == {
        ("und", False)
    }


def test_raises_on_too_many_labels(spark):
    with pytest.raises(ValueError, match="labels"):
        train_text_model(
            spark.range(300).select(
                col("id").cast("string").alias("lang"), lit("a").alias("text")
            )
        )
