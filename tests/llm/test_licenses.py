"""Tests for exact and fuzzy matching of license names and notices in synthetic documents."""

from spokeflow.llm.license_templates import NOTICES, FULL_NOTICES, standard_templates
from spokeflow.llm.licenses import find_licenses
from tests.comparison import assert_rows_equal
from tests.llm.made_up import alphanumeric, make_df, random_text


def test_notice_matches_as_single_span_despite_insertions_and_deletions(spark, rng):
    notice = dict(NOTICES)["mit"]
    reworded = notice.replace("any person", "any natural or legal person").replace(
        "associated ", ""
    )
    texts = [
        f"{random_text(rng, 20_000)} {reworded.upper()}. {random_text(rng, 5)}",
        f"{notice} {notice}",
        notice[: len(notice) // 2],
        " ".join(reversed(notice.split(", "))),
        "Licensed under CC BY-NC 4.0. All rights\nreserved.",
        None,
    ]
    spans_by_doc = dict(
        find_licenses(make_df(spark, list(enumerate(texts))), standard_templates(spark))
        .select("doc_id", "spans")
        .collect()
    )
    word_count = len(alphanumeric(notice))
    assert [(*span[:3], span.coverage, span.text) for span in spans_by_doc[0]] == [
        (
            20_000,
            20_000 + word_count + 1,
            "mit",
            (word_count - 1) / word_count,
            reworded.upper(),
        )
    ]
    assert [span[:2] for span in spans_by_doc[1]] == [
        (0, word_count - 1),
        (word_count, 2 * word_count - 1),
    ]
    assert spans_by_doc[2] == spans_by_doc[3] == spans_by_doc[5] == []
    assert [span.label for span in spans_by_doc[4]] == [
        "cc-by-nc",
        "all-rights-reserved",
    ]


def test_finds_all_occurrences_of_exact_templates(spark, rng):
    texts = [rng.choices("ab", k=rng.randrange(30)) for _ in range(30)]
    phrases = ["a", "a a", "a b a", "b a b a b", "a a a a a a"]
    rows = [
        *((phrase, phrase, None) for phrase in phrases * 2),
        ("x", "...", 1.0),
        (None, "b", 1.0),
    ]
    templates = spark.createDataFrame(
        rows, "label string, template string, min_coverage double"
    )
    matches_df = find_licenses(
        make_df(spark, list(enumerate(map("-".join, texts)))), templates
    )
    expected = [
        (doc_id, start, phrase)
        for doc_id, words in enumerate(texts)
        for start in range(len(words))
        for phrase in phrases
        if " ".join(words[start:]).startswith(phrase)
    ]
    spans = matches_df.selectExpr("doc_id", "inline(spans)")
    assert_rows_equal(spans.select("doc_id", "first_word", "label"), expected)


def test_full_notices_and_paragraphs_are_fully_covered_with_correct_label(spark):
    cases = [
        (label, text)
        for label, notice in FULL_NOTICES.items()
        for text in (notice, *notice.split("\n\n"))
    ]
    docs = make_df(spark, [(doc_id, text) for doc_id, (_, text) in enumerate(cases)])
    rows = sorted(find_licenses(docs, standard_templates(spark)).collect())
    assert FULL_NOTICES.keys() == dict(NOTICES).keys()
    for row, (label, _) in zip(rows, cases, strict=True):
        covered_positions = {
            pos
            for span in row.spans
            for pos in range(span.first_word, span.last_word + 1)
        }
        assert covered_positions == set(range(row.n_words))
        assert {span.label for span in row.spans} == {label}


def test_detects_reworded_clause_without_preamble_or_license_name(spark):
    texts = [
        "The above copyright notice and this permission notice must be included in all copies or "
        "large portions of the Software.",
        "For more information, please refer to http://example.org/",
    ]
    matches_df = find_licenses(
        make_df(spark, list(enumerate(texts))), standard_templates(spark)
    )
    assert_rows_equal(
        matches_df.select("doc_id", "spans.label"), [(0, ["mit"]), (1, [])]
    )
