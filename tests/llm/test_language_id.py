"""Tests for language identification: held-out accuracy and the effect of each signal. All URLs are synthetic."""

import pytest

from fitloom.llm import queries
from fitloom.llm.language_id import identify_languages, identify_pages
from fitloom.llm.language_profiles import LanguageProfiles
from fitloom.llm.tables import DOCUMENTS, PAGES_TABLE
from fitloom.sources.tables import create_local_dataframe
from tests.support.tables import collect_rows

# Two symmetric synthetic languages, so that "mmm" is equally likely in both.
GERMAN = "aba bab abba mmm"
FRENCH = "xyx yxy xyyx mmm"
EITHER = "mmm"


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        ("de", GERMAN),
        ("FR-ca", FRENCH),
        (None, "ignored"),
        ("de", None),
        ("?", "ignored"),
    ]
    return LanguageProfiles(
        create_local_dataframe(spark, rows, "lang string, text string")
    )


def page(text, declared_lang=None):
    lang_attr = f" LANG='{declared_lang}'" if declared_lang else ""
    return f"<html{lang_attr}><script>{GERMAN} '</p>'</script><!-- {GERMAN} --><p title='aba'>{text}&aba;</p></html>"


def test_markup_host_domain_and_suffix_resolve_ambiguous_text(
    table, profiles, either_lookup
):
    background = [(f"http://site{n}.example.de/", GERMAN) for n in range(400)]
    background += [(f"https://site{n}.other.fr/", FRENCH) for n in range(350)]
    background += [("https://user@Paris.Amis.de:8080/x?y", FRENCH)] * 50
    cases = [
        ("http://new.de/", page(EITHER), "de"),
        ("new.fr./index", page(EITHER), "fr"),
        ("http://paris.amis.de", page(EITHER), "fr"),
        ("http://lyon.amis.de", page(EITHER), "fr"),
        ("http://paris.amis.de", page(GERMAN, "fr"), "de"),
        (None, page(EITHER, "fr-CH"), "fr"),
        ("not an address", page(EITHER, "DE"), "de"),
        (None, page(EITHER), None),
        ("http://10.0.0.1/", page(EITHER, "zz"), None),
        ("http://new.de/", page("qqq wvw kjk qwk " * 5, "de"), None),
        ("http://new.de/", None, None),
    ]
    rows = [(url, page(text), "-") for url, text in background] + cases
    actual = collect_rows(
        identify_pages(
            table("url string, html string, expected string", rows), profiles
        )
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert row["expected"] in (
            "-",
            row["language"] if row["accepted"] else None,
        ), row


def test_unreliable_language_tag_is_downweighted(table, profiles):
    rows = [(FRENCH, "de")] * 100 + [(GERMAN, None)] * 100 + [(EITHER, "de")]
    result_df = identify_languages(
        table("text string, tag string", rows), profiles, declared="tag"
    )
    assert result_df.filter(result_df.text == EITHER).first()["language"] == "fr"


def test_posterior_matches_manual_calculation(table, profiles):
    rows = [(GERMAN * 9, "a")] * 5 + [(FRENCH * 9, "b")] * 5 + [(f"{EITHER} " * 9, "a")]
    result_df = identify_languages(
        table("text string, site string", rows), profiles, host="site"
    )
    global_prior = (5.5 + 1) / (11 + 3)
    expected = (5 + 10 * global_prior) / (5 + 20 * global_prior)
    assert result_df.filter(result_df.text.startswith(EITHER)).first()[
        "confidence"
    ] == pytest.approx(expected)


def test_handles_edge_case_rows(documents, rows):
    docs = documents(rows).selectExpr("*", "if(doc_id = 15, 'xx', NULL) AS lang")
    actual = collect_rows(
        identify_languages(
            docs, LanguageProfiles(docs), host="host", declared="declared"
        )
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert row["a.b"] == "extra" and 0 <= row["confidence"] <= 1
        if not (row["text"] or "").strip():
            assert (row["language"], row["confidence"], row["accepted"]) == (
                "und",
                0,
                False,
            )
        if row["doc_id"] in (15, 100, 101):
            assert (row["language"], row["accepted"]) == ("xx", True)


def test_held_out_accuracy(spark, corpus_dir):
    docs = DOCUMENTS.read(spark, corpus_dir)
    result_df = identify_languages(
        docs.filter("doc_id >= 500"),
        LanguageProfiles(docs.filter("doc_id < 500")),
        host="source",
    )
    assert (
        result_df.selectExpr("avg(int(accepted AND language = lang))").first()[0] > 0.98
    )


def test_corpus_report(spark, corpus_dir):
    docs = DOCUMENTS.read(spark, corpus_dir).collect()
    pages = PAGES_TABLE.read(spark, corpus_dir).collect()
    expected = {(doc.doc_id, None, doc.lang) for doc in docs} | {
        (None, p.page_id, p.url.split("/")[3]) for p in pages
    }
    actual = queries.languages(spark, corpus_dir).collect()
    assert len(actual) == len(expected)
    assert sum(row.accepted and row[:3] in expected for row in actual) > 0.98 * len(
        actual
    )
