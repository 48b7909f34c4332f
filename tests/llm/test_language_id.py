"""Tests for language identification from text, HTML and URL. The languages and hosts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicmill.llm import queries
from civicmill.llm.language_id import identify_languages, with_page_evidence
from civicmill.llm.language_profiles import learn_profiles
from tests.llm import corpora
from tests.llm.corpora import collect_by_key, documents, generate_text, collect_rows

LETTERS_BY_LANGUAGE = {"de": "aeibcdf", "fr": "aeilmnp"}
EVIDENCE_SCHEMA = "name string, host string, declared string, text string"


def generate_language_text(language: str, seed: int) -> str:
    return generate_text(seed, 40, LETTERS_BY_LANGUAGE[language])


def make_site_pages(
    host: str, language: str, declared_language: str | None = None, pages: int = 10
) -> list[tuple]:
    return [
        (
            f"{host}/{language}/{page}",
            host,
            declared_language,
            generate_language_text(language, page),
        )
        for page in range(pages)
    ]


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (language, generate_language_text(language, seed))
        for language in LETTERS_BY_LANGUAGE
        for seed in range(100, 130)
    ]
    return learn_profiles(
        spark.createDataFrame(
            [*rows, (None, "lost"), ("xx", None), ("yy", "123")],
            "lang string, text string",
        )
    )


def test_extracts_text_declared_language_and_host_from_pages(spark):
    pages = [
        (
            "https://WWW.a.fr:8/x",
            '<html class="x" LANG="FR-ca"><script>a="</p>"</script><nav>menu</nav><p>mot&amp;mot<!-- c -->',
        ),
        (
            "a.fr",
            "<html><meta content='de' http-equiv='Content-Language'><a hreflang=en>wort</a><style>open",
        ),
        (None, None),
    ]
    rows = with_page_evidence(
        spark.createDataFrame(pages, "url string, html string")
    ).collect()
    assert [
        (row.host, row.declared, row.text and row.text.split()) for row in rows
    ] == [
        ("www.a.fr", "fr", ["mot", "mot"]),
        (None, "de", ["wort"]),
        (None, None, None),
    ]


def test_metadata_determines_language_when_text_is_inconclusive(
    spark, profiles, either_join
):
    reference_pages = [
        *make_site_pages("a.fr", "fr", "fr"),
        *make_site_pages("b.fr", "fr", "fr"),
        *make_site_pages("www.french.com", "fr"),
        *make_site_pages("de.a.fr", "de"),
    ]
    reference_pages += [
        *make_site_pages("a.de", "de", "de"),
        *make_site_pages("b.de", "de", "de"),
        *make_site_pages("big.com", "de", pages=60),
        *make_site_pages("c.fr", "fr"),
    ]
    test_pages = [
        ("nothing", None, None, None),
        ("declared", None, "fr", "2024"),
        ("declared unknown", None, "ja", ""),
        ("suffix", "new.fr", None, ""),
        ("domain", "new.french.com", None, ""),
        ("host", "de.a.fr", None, ""),
        ("text", "a.de", "de", generate_language_text("fr", 77)),
    ]
    predictions = collect_by_key(
        identify_languages(
            spark.createDataFrame(reference_pages + test_pages, EVIDENCE_SCHEMA),
            profiles,
        ),
        "name",
    )
    assert [predictions[name]["language"] for name, *_ in test_pages] == [
        "de",
        "fr",
        "de",
        "fr",
        "fr",
        "de",
        "fr",
    ]
    assert [predictions[name]["text_language"] for name, *_ in test_pages] == [
        "und"
    ] * 6 + ["fr"]
    assert predictions["nothing"]["confidence"] == pytest.approx((90 + 1) / (131 + 2))


def test_language_declared_by_every_page_is_weak_evidence(spark, profiles):
    rows = [
        *make_site_pages("a.net", "de", "fr", 60),
        *make_site_pages("b.net", "fr", "fr", 30),
        ("asked", None, "fr", ""),
    ]
    assert (
        collect_by_key(
            identify_languages(spark.createDataFrame(rows, EVIDENCE_SCHEMA), profiles),
            "name",
        )["asked"]["language"]
        == "de"
    )


def test_page_is_excluded_from_its_own_host_evidence(spark, profiles):
    rows = [("alone", "only.example", None, "ae"), ("homeless", None, None, "ae")]
    predictions = collect_by_key(
        identify_languages(spark.createDataFrame(rows, EVIDENCE_SCHEMA), profiles),
        "name",
    )
    assert predictions["alone"]["confidence"] == pytest.approx(
        predictions["homeless"]["confidence"], abs=1e-5
    )


def test_assigns_language_to_all_edge_case_rows(spark, profiles):
    docs = corpora.with_conflicting_columns(
        documents(spark, corpora.make_edge_case_rows())
    )
    evidence = docs.withColumns(
        {
            "host": F.col("source"),
            "declared": F.lit(None),
            "language": F.lit("replaced"),
        }
    )
    rows = collect_rows(identify_languages(evidence, profiles))
    assert len(rows) == len(corpora.make_edge_case_rows()) and profiles.languages == (
        "de",
        "fr",
    )
    assert all(
        row["language"] in LETTERS_BY_LANGUAGE and 0.5 <= row["confidence"] <= 1
        for row in rows
    )
    corpora.assert_conflicting_columns_preserved(rows)


def test_handles_ties_and_empty_input_and_rejects_too_many_languages(spark, profiles):
    blank_page = spark.createDataFrame([("blank", None, None, None)], EVIDENCE_SCHEMA)
    assert identify_languages(blank_page, profiles).select(
        "language", "confidence"
    ).first() == ("de", 0.5)
    assert (
        identify_languages(blank_page.filter("name IS NULL"), profiles).collect() == []
    )
    assert (
        identify_languages(
            blank_page, learn_profiles(blank_page.withColumn("lang", F.lit("de")))
        )
        .first()
        .language
        == "und"
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        learn_profiles(
            spark.range(3).selectExpr("id AS lang", "'word' AS text"), max_languages=2
        )


def test_profiles_are_accurate_on_held_out_documents(spark, corpus_dir):
    docs = queries.read_table(spark, corpus_dir, "documents")
    held_out_docs = docs.filter("doc_id % 2 = 1").withColumns(
        {"host": F.col("source"), "declared": F.lit(None)}
    )
    predictions = collect_rows(
        identify_languages(held_out_docs, learn_profiles(docs.filter("doc_id % 2 = 0")))
    )
    assert np.mean([row["language"] == row["lang"] for row in predictions]) >= 0.98


def test_query_covers_pages_and_documents(spark, corpus_dir, corpus_texts):
    rows = collect_rows(queries.languages(spark, corpus_dir))
    pages = [row for row in rows if row["page_id"] is not None]
    assert sorted(row["doc_id"] for row in rows if row["page_id"] is None) == sorted(
        corpus_texts
    )
    assert len(pages) == len(corpora.read_rows(corpus_dir, "pages"))
    combined_accuracy, text_only_accuracy = (
        np.mean([row[name] == row["declared"] for row in pages])
        for name in ("language", "text_language")
    )
    assert combined_accuracy >= text_only_accuracy >= 0.9
