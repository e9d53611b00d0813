"""Tests for contamination detection and positional index search, with a brute-force reference."""

import pytest

from spokeflow.llm.decontamination import compute_contamination
from spokeflow.llm.positional_index import build_index, open_index, search
from tests.comparison import assert_rows_equal
from tests.llm.made_up import make_df


def find_minimal_spans(
    words: list[str], terms: list[str], slop: int
) -> list[tuple[int, int]]:
    def contains_terms(first: int, last: int) -> bool:
        remaining_words = iter(words[first : last + 1])
        return all(term in remaining_words for term in terms)

    spans = ((a, b) for a in range(len(words)) for b in range(a, a + len(terms) + slop))
    return [
        (a, b)
        for a, b in spans
        if contains_terms(a, b)
        and not contains_terms(a + 1, b)
        and not contains_terms(a, b - 1)
    ]


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_index_search_matches_brute_force(spark, rng, tmp_path, slop):
    texts = [
        rng.choices("abcde", [8, 4, 2, 1, 1], k=rng.randrange(40)) for _ in range(60)
    ]
    phrases = [rng.choices("abcdef", k=rng.randint(1, 5)) for _ in range(60)]
    build_index(
        make_df(spark, list(enumerate(map(", ".join, texts)))), f"{tmp_path}/index", 300
    )
    phrases_df = spark.createDataFrame(
        [*enumerate(phrases), (98, []), (99, None)],
        "phrase_id long, terms array<string>",
    )
    expected = [
        (phrase_id, doc_id, *span)
        for phrase_id, terms in enumerate(phrases)
        for doc_id, words in enumerate(texts)
        for span in find_minimal_spans(words, terms, slop)
    ]
    assert_rows_equal(
        search(open_index(spark, f"{tmp_path}/index"), phrases_df, slop), expected
    )


def test_merges_overlapping_windows_and_matches_short_items_in_full(spark, tmp_path):
    docs = [
        (1, "x A b, c-d x e f x b c d"),
        (2, "a b"),
        (3, "c e"),
        (None, "g"),
        (5, None),
        (5, None),
    ]
    items = [(7, "a b c d"), (7, "a b c d"), (8, "E F!"), (None, "g"), (9, "")]
    index = build_index(make_df(spark, docs).coalesce(1), f"{tmp_path}/index")
    assert_rows_equal(
        compute_contamination(
            index, make_df(spark, items, "benchmark"), window_words=3
        ),
        [
            (1, 12, 9, [(1, 4), (6, 7), (9, 11)], [7, 8]),
            (2, 2, 0, [], []),
            (3, 2, 0, [], []),
            (None, 1, 1, [(0, 0)], []),
            *[(5, 0, 0, [], [])] * 2,
        ],
    )
