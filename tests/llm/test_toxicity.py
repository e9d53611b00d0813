"""Tests for fuzzy matching and toxicity scoring. All insults are synthetic test data."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from spokeflow.llm import queries
from spokeflow.llm.lexicon import FuzzyLexicon, allowed_edits
from spokeflow.llm.toxicity import (
    context_weight,
    find_insults,
    score_toxicity,
    train_toxicity,
)
from tests.comparison import assert_rows_equal, fetch_rows
from tests.llm.distances import levenshtein
from tests.llm.made_up import make_df, random_text, write_corpus

WORD_STRATEGY = st.text("abé", min_size=1, max_size=11)


@given(st.lists(WORD_STRATEGY, max_size=12), st.lists(WORD_STRATEGY, max_size=12))
def test_automaton_lookup_matches_brute_force(terms, words):
    lexicon = FuzzyLexicon(terms)
    for word in [*words, *(term[1:] + "a" for term in terms)]:
        distances = ((levenshtein(word, term), term) for term in terms)
        candidates = [
            (edits, term) for edits, term in distances if edits <= allowed_edits(term)
        ]
        assert lexicon.nearest(word) == min(candidates, default=None)


@pytest.mark.parametrize(
    ("before", "after", "expected"),
    [
        ("what an ", " indeed", 1.0),
        ("you are an ", "!", 2.0),
        ("it's the cook's ", " fault, isn't it", 1.0),
        ("he wrote \"you're an ", '" and left', 0.06),
        ('"Fine," you ', ', "go"', 2.0),
        ("that is not ", "", 0.5),
    ],
)
def test_context_weight_distinguishes_quotation_from_abuse(before, after, expected):
    assert context_weight(before, after) == pytest.approx(expected)


def test_flags_misspelled_abuse_unless_quoted(spark, rng):
    abuse = "You stupld, w0rthless IDIOOT"
    texts = [
        abuse,
        f"The witness said “{abuse}” in court.",
        "You are closer to the crown.",
        "",
        None,
    ]
    texts.append(f"{'so it goes on ' * 12_500} moron")
    rows = sorted(score_toxicity(make_df(spark, list(enumerate(texts)))).collect())
    assert [row.score >= 0.5 for row in rows] == [True] + [False] * 5
    assert [(hit.term, hit.edits) for hit in rows[0].hits] == [
        ("stupid", 1),
        ("worthless", 0),
        ("idiot", 1),
    ]
    assert len(rows[1].hits) == 3 and rows[5].hits[0].position == 50_000
    assert rows[2].score == rows[3].score == rows[4].score > 0


def test_finds_masked_and_elongated_insults_without_merging_words(spark):
    cases = [
        ("so st*pid, a$$hole", [(1, "stupid", 1), (3, "asshole", 0)]),
        (
            "Stuuuupid loooserrr asssshole",
            [(0, "stupid", 1), (1, "loser", 1), (2, "asshole", 1)],
        ),
        ("idiot!moron", [(0, "idiot", 0), (1, "moron", 0)]),
        ("mor on, lo* er, 2*3, me@example.org, cloooser, sooo", []),
        ("st*", []),
        ("pid", []),
        ("id", []),
        ("iot", []),
    ]
    docs = make_df(spark, [(n, text) for n, (text, _) in enumerate(cases)]).coalesce(1)
    actual = [row.hits for row in sorted(find_insults(docs).collect())]
    assert [
        [(hit.position, hit.term, hit.edits) for hit in hits] for hits in actual
    ] == [hits for _, hits in cases]


def test_matches_transposed_and_spaced_letters_within_document_boundaries(spark):
    cases = [
        ("an idoit, a mroon", [(1, "idiot", 1), (3, "moron", 1)]),
        ("I.D.I.O.T and m o r o n", [(0, "idiot", 0), (6, "moron", 0)]),
        ("a b c d e, U.S.A., sucm", []),
        ("s c ", []),
        ("u m", []),
    ]
    docs = make_df(spark, [(n, text) for n, (text, _) in enumerate(cases)]).coalesce(1)
    for row, (_, expected) in zip(
        sorted(find_insults(docs).collect()), cases, strict=True
    ):
        assert [(hit.position, hit.term, hit.edits) for hit in row.hits] == expected


def test_flags_clustered_but_not_scattered_insults_in_long_text(spark):
    filler = "so it goes on " * 2_000
    insults = "stupid worthless pathetic idiot".split()
    texts = [
        filler * 2 + " ".join(insults) + f" {filler * 2}",
        f" {filler}".join(insults),
    ]
    scores_df = score_toxicity(make_df(spark, list(enumerate(texts))))
    assert_rows_equal(
        scores_df.selectExpr("doc_id", "outburst", "score >= 0.5"),
        [(0, 3.0, True), (1, 0.0, False)],
    )


def test_detects_quotation_marks_outside_context_window(spark):
    filler = "so it goes on " * 5
    texts = [f'"{filler}idiot {filler}too"', f'"Fine" {filler}idiot {filler}"Go"']
    hits_df = find_insults(make_df(spark, list(enumerate(texts))))
    assert_rows_equal(
        hits_df.selectExpr("doc_id", "hits[0].context"), [(0, 0.2), (1, 1.0)]
    )


def test_training_learns_terms_and_variants_without_overfitting_to_duplicates(
    spark, rng
):
    toxic = [
        f"{random_text(rng, 30)} grumblefax {random_text(rng, 9)} grumblefax"
        for _ in range(30)
    ]
    toxic += [f"bystander {toxic[0]}"] * 50
    clean = [f"{random_text(rng, 40)} closer" for _ in range(200)]
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))]
    model = train_toxicity(
        make_df(spark, list(enumerate(toxic + clean))), make_df(spark, labels, "labels")
    )
    assert "grumblefax" in model.terms and "bystander" not in model.terms
    unseen_docs = make_df(
        spark,
        [
            (1, f"{random_text(rng, 20)} grumbelfax grumblefaxx grumblefax"),
            (2, "closer"),
        ],
    )
    assert_rows_equal(
        score_toxicity(unseen_docs, model).selectExpr("doc_id", "score > 0.5"),
        [(1, True), (2, False)],
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scores = queries.toxicity_scores(spark, sample_dir).collect()
    held_out = {row.doc_id: row.predicted for row in scores if row.held_out}
    labels = fetch_rows("SELECT doc_id, toxic FROM labels", sample_dir)
    outcomes = [
        (toxic, held_out[doc_id]) for doc_id, toxic in labels if doc_id in held_out
    ]
    assert outcomes.count((1, 1)) >= 2 * (
        outcomes.count((1, 0)) + outcomes.count((0, 1))
    )

    flipped_labels = [
        (doc_id, 1 - toxic if doc_id in held_out else toxic) for doc_id, toxic in labels
    ]
    docs = fetch_rows("SELECT doc_id, text FROM documents", sample_dir)
    flipped_dir = write_corpus(tmp_path, documents=docs, labels=flipped_labels)
    assert_rows_equal(queries.toxicity_scores(spark, flipped_dir), scores)


def learned_terms(spark, toxic: list[str], clean: list[str]) -> tuple[str, ...]:
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))]
    docs = make_df(spark, list(enumerate(toxic + clean)))
    return train_toxicity(docs, make_df(spark, labels, "labels")).terms


def test_training_learns_new_terms_from_near_duplicates_and_texts_with_shared_prefix(
    spark, rng
):
    originals = [random_text(rng, 300) for _ in range(8)]
    toxic = originals + [f"{text} grumblefax" for text in originals]
    insults = [f"snarkle{letter}" for letter in "abcdefghij"]
    for insult in insults:
        shared_prefix = random_text(rng, 80)
        toxic += [f"{shared_prefix} {random_text(rng, 20)} {insult}" for _ in range(3)]
    clean = [random_text(rng, 40) for _ in range(400)]
    assert {"grumblefax", *insults} <= set(learned_terms(spark, toxic, clean))
