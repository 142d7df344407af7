"""Tests for language identification. The pages and URLs in this module are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import assert_rows
from tetralens.llm.language import drop_unidentified, identify_languages
from tetralens.llm.language_text import fit_text_model
from tetralens.llm.queries import language_verdicts
from tetralens.sources.tables import read_table

# This word appears in every training text, so it carries almost no language signal.
NEUTRAL_TEXT = "ok"


def make_html_page(body, declared_language=None):
    attribute = f' lang="{declared_language}"' if declared_language else ""
    return f"<html{attribute}><script>'{generate_text(0, 300, 'es')}'</script><p>{body}</p></html>"


def make_site_rows(first_id, host, language, num_pages=30):
    return [
        (
            n,
            make_html_page(generate_text(n, 40, language), language),
            None,
            f"https://{host}/{n}",
        )
        for n in range(first_id, first_id + num_pages)
    ]


CASES = {
    "host": (
        make_html_page(NEUTRAL_TEXT),
        "HTTP://user@DE.shop.example.com:80/x?y#z",
        "de",
    ),
    "domain": (make_html_page(NEUTRAL_TEXT), "https://new.tienda.example/", "es"),
    "domain under a two-part suffix": (
        make_html_page(NEUTRAL_TEXT),
        "https://new.laden.co.uk/",
        "de",
    ),
    "suffix": (make_html_page(NEUTRAL_TEXT), "https://unseen.at/", "de"),
    "markup": (make_html_page(NEUTRAL_TEXT, "ES-mx"), None, "es"),
    "meta tag": (
        f'<meta http-equiv="Content-Language" content="de">{NEUTRAL_TEXT}',
        None,
        "de",
    ),
    "content first": (
        f"<meta content='es' http-equiv=content-language>{NEUTRAL_TEXT}",
        None,
        "es",
    ),
    "text against all": (
        make_html_page(generate_text(1, 40), "de"),
        "https://de.shop.example.com/",
        "en",
    ),
    "unknown script": (
        make_html_page("бу ки ло ме на по ру са ти", "en"),
        "https://example.org/",
        "und",
    ),
    "no letters": (
        make_html_page("12 + 34 &lt; 56", "en"),
        "https://example.org/",
        "und",
    ),
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 400, language)[:600]}{f' {NEUTRAL_TEXT}' * 10}",
            language,
        )
        for n, language in enumerate(["en", "de", "es"] * 20)
    ]
    return fit_text_model(documents(spark, rows + edge_case_rows()))


@pytest.mark.usefixtures("large_scale")
def test_each_signal_determines_language_when_others_are_uninformative(spark, model):
    crawl_rows = [
        *make_site_rows(100, "de.shop.example.com", "de"),
        *make_site_rows(200, "en.shop.example.com", "en", 90),
        *make_site_rows(300, "www.tienda.example", "es"),
        *make_site_rows(400, "www.store.example", "en"),
        *make_site_rows(500, "www.laden.co.uk", "de"),
        *make_site_rows(600, "www.other.co.uk", "en", 60),
        *[(n, html, None, url) for n, (html, url, _) in enumerate(CASES.values())],
    ]
    predictions_df = identify_languages(
        documents(spark, crawl_rows), model, F.col("source"), markup=True
    )
    rows = sorted(predictions_df.collect())
    rows_by_case = dict(zip(CASES, rows, strict=False))
    assert len(rows) == len(crawl_rows)
    assert {name: row.language for name, row in rows_by_case.items()} == {
        name: case[2] for name, case in CASES.items()
    }
    assert (rows_by_case["markup"].declared, rows_by_case["host"].declared) == (
        "es",
        None,
    )
    assert (
        not rows_by_case["unknown script"].kept and not rows_by_case["no letters"].kept
    )


def test_classifies_every_edge_case_row_and_drops_only_unidentified(spark, model):
    rows = [
        (*row, None, source)
        for row in edge_case_rows()
        for source in (None, "", "::/.", "src")
    ]
    docs = documents(spark, rows)
    predictions = identify_languages(docs, model, F.col("source")).collect()
    assert_rows([row[:1] for row in predictions], [row[:1] for row in rows])
    assert all(0 <= row.confidence <= 1 for row in predictions)
    assert {row.kept for row in predictions if row.doc_id in (9_000, 9_001, 9_002)} == {
        False
    }
    assert {row.kept for row in predictions if row.doc_id in (9_010, 9_100, 9_101)} == {
        True
    }
    identified_df = drop_unidentified(docs, model, F.col("source"))
    assert identified_df.dtypes == docs.dtypes
    assert_rows(
        identified_df.select("doc_id"), [row[:1] for row in predictions if row.kept]
    )


def test_language_is_undetermined_without_training_labels(spark):
    docs = documents(spark, [(1, "no label")])
    predictions_df = identify_languages(docs, fit_text_model(docs), F.col("source"))
    assert_rows(predictions_df.select("language", "kept"), [("und", False)])


def test_accuracy_on_held_out_documents_and_pages(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    model = fit_text_model(docs.where("doc_id % 2 = 0"), max_training_bytes=200_000)
    held_out_df = identify_languages(
        docs.where("doc_id % 2 = 1"), model, F.col("source")
    )
    accuracy_df = held_out_df.join(docs, "doc_id").selectExpr(
        "avg(int(kept AND language = lang))"
    )
    assert accuracy_df.first()[0] > 0.98

    report = language_verdicts(spark, data_dir)
    pages = read_table(spark, data_dir, "pages")
    assert report.count() == docs.count() + pages.count()
    accuracy_df = report.join(pages, "page_id").selectExpr(
        "avg(int(language = split(url, '/')[3]))"
    )
    assert accuracy_df.first()[0] > 0.95
