"""Tests for individual language ID signals and held-out accuracy. URLs are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from spokeflow.llm import language_id, queries
from spokeflow.llm.addresses import extract_domain, extract_host, extract_suffix
from tests.comparison import assert_rows_equal
from tests.llm.made_up import make_df, random_text

# A word that is equally frequent in both synthetic languages.
NEUTRAL_TEXT = "qqq"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = {
        lang: random_text(rng, 9_000, lang).encode()[:40_000].decode(errors="ignore")
        for lang in ("en", "de")
    }
    rows = [
        (0, f"{text} {f'{NEUTRAL_TEXT} ' * 50}", lang) for lang, text in texts.items()
    ]
    return language_id.train_language_model(
        make_df(spark, [*rows, (1, "zzz", None), (2, None, "en")])
    )


def test_extracts_host_domain_and_suffix_from_urls(spark):
    expected = [
        (
            "HTTP://me@WWW.Example.co.uk.:80/a.b",
            "www.example.co.uk",
            "example.co.uk",
            "co.uk",
        ),
        ("//a.b.example.de?x=y.z", "a.b.example.de", "example.de", "de"),
        ("http://intranet/", "intranet", "intranet", ""),
        ("not an address", None, None, None),
    ]
    urls = spark.createDataFrame([row[:1] for row in expected], ["url"])
    host = extract_host(F.col("url"))
    assert_rows_equal(
        urls.select("url", host, extract_domain(host), extract_suffix(host)), expected
    )


def test_page_metadata_determines_language_only_for_ambiguous_text(spark, model, rng):
    host_languages = {
        "blog.one.test": "de",
        "www.two.test": "en",
        "three.test": "en",
        "four.test": "en",
    }
    rows = [
        (-1, f"http://{host}/", random_text(rng, 30, lang))
        for host, lang in [*host_languages.items()] * 10
    ]
    rows += [
        (-1, f"http://{subdomain}.one.test/", random_text(rng, 30, "de"))
        for subdomain in "abc"
    ]
    cases = [
        (None, NEUTRAL_TEXT, "en"),
        ("http://blog.one.test/", NEUTRAL_TEXT, "de"),
        ("http://shop.one.test/", NEUTRAL_TEXT, "de"),
        ("http://example.de/", NEUTRAL_TEXT, "de"),
        (None, f'<html lang="DE-at">{NEUTRAL_TEXT}', "de"),
        ("http://blog.one.test/", f"<html lang=de>{random_text(rng, 30)}", "en"),
        (None, f"<nav>{random_text(rng, 90)}</nav>{random_text(rng, 20, 'de')}", "de"),
        (
            "http://three.test/",
            "<html lang=en>Это совсем другой язык и другое письмо",
            "und",
        ),
        ("http://three.test/", None, "und"),
        ("http://three.test/", "<html <meta " * 50_000, "und"),
    ]
    rows += [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)]
    predictions = language_id.identify_pages(
        make_df(spark, rows, "pages"), model
    ).filter("page_id >= 0")
    assert_rows_equal(
        predictions.select("page_id", "language"), enumerate(lang for *_, lang in cases)
    )


def test_drops_only_documents_with_unidentified_language(spark, model, rng):
    identified_rows = [
        (1, random_text(rng, 50_000)),
        *[(2, random_text(rng, 8, "de"), None, "src")] * 2,
        (None, random_text(rng, 9)),
    ]
    unidentified_rows = [
        (3, None),
        (4, ""),
        (5, "12 + 3"),
        (6, "これは別の言語です", "en", "src"),
    ]
    assert_rows_equal(
        language_id.drop_unidentified(
            make_df(spark, identified_rows + unidentified_rows), model
        ),
        make_df(spark, identified_rows),
    )


def test_accuracy_on_held_out_documents_and_all_pages(spark, sample_dir):
    predictions = queries.languages(spark, sample_dir)
    labelled = predictions.join(
        queries.read_table(spark, sample_dir, "documents"), "doc_id"
    )
    held_out = labelled.filter(queries.is_held_out())
    assert held_out.selectExpr("avg(int(language = lang AND kept))").first()[0] >= 0.99
    pages = predictions.filter("page_id IS NOT NULL")
    assert pages.selectExpr("avg(int(text_language = declared))").first()[0] >= 0.99
