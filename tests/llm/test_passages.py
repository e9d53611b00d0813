"""Tests for chaining and alignment against quadratic references, and for passage detection."""

import time
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from spokeflow.llm.chaining import (
    GAP_COST,
    Match,
    align_chain,
    chain_scores,
    edit_distance,
    find_best_extension,
    can_extend_to,
)
from spokeflow.llm.passages import (
    _aligned,
    _first_occurrences,
    _minimizers,
    remove_passages,
    repeated_passages,
)
from spokeflow.llm.queries import read_table
from spokeflow.operators.skew import HOT_KEY_SETTING
from tests.comparison import assert_rows_equal, fetch_rows
from tests.conditions import LARGE_CLUSTER
from tests.llm.distances import levenshtein, smith_waterman_matches
from tests.llm.made_up import make_df, random_text, tokens, random_words

MATCHES_STRATEGY = st.lists(
    st.builds(Match, st.integers(0, 99), st.integers(0, 99), st.integers(1, 20))
)


@given(MATCHES_STRATEGY.map(sorted))
def test_fenwick_tree_chain_scores_match_brute_force(matches):
    expected = []
    for current in matches:
        gains = [0]
        for previous, score in zip(matches, expected):
            gaps = (
                current.start - previous.start,
                current.source_start - previous.source_start,
            )
            if min(gaps) >= previous.length:
                gains.append(score - GAP_COST * (sum(gaps) - 2 * previous.length))
        expected.append(current.length + max(gains))
    assert chain_scores(matches, overlap=0)[0] == pytest.approx(expected)


@given(st.text("abc", max_size=12), st.text("abc", max_size=12), st.integers(0, 6))
def test_wavefront_edit_distance_matches_levenshtein(a, b, limit):
    distance = levenshtein(a, b)
    assert edit_distance(a, b, limit) == (distance if distance <= limit else None)


def test_repeated_passages_are_found_at_exact_offsets_and_removed(spark, rng):
    exact = random_text(rng, 50)
    too_short = random_text(rng, 49)
    fuzzy = random_words(rng, 120)
    edited = [
        *fuzzy[:30],
        "put",
        "in",
        *fuzzy[30:60],
        *fuzzy[63:90],
        "changed",
        *fuzzy[91:],
    ]
    halves = [random_text(rng, 26), random_text(rng, 26)]
    prefix = random_text(rng, 30_000)
    texts = [
        f"{exact} one {too_short} two {' '.join(fuzzy)}",
        f"{prefix} {exact.upper()}\nend",
        f"three {too_short} four",
        f"five {' '.join(edited)} six",
        *halves,
        " ".join(halves),
        f"seven {' '.join(halves)}",
        "la " * 30,
        "la " * 50,
        "eight " + "la " * 50,
        f"{random_text(rng, 60)} " * 2,
        None,
    ]
    docs = make_df(spark, [*enumerate(texts), (3, texts[3]), (None, exact)])
    passages_df = repeated_passages(docs)
    assert_rows_equal(
        passages_df,
        [
            (1, 30_000, 30_049, 0, 0, 49, 50, 0),
            (3, 1, 119, 0, 101, 220, 116, 6),
            (7, 1, 52, 6, 0, 51, 52, 0),
            (10, 1, 50, 9, 0, 49, 50, 0),
        ],
    )
    trimmed = {
        1: (f"{prefix} end", 50),
        3: ("five six", 119),
        7: ("seven ", 52),
        10: ("eight ", 50),
    }
    expected = [
        (n, *trimmed.get(n, (text or "", 0)))
        for n, text in docs.select("doc_id", "text").collect()
    ]
    assert_rows_equal(remove_passages(docs, passages_df), expected)


def test_sample_passages_cover_all_brute_force_window_matches(spark, sample_dir):
    words_by_doc = {
        n: tokens(text)
        for n, text in sorted(
            fetch_rows("SELECT doc_id, text FROM documents", sample_dir)
        )
    }
    first_doc_by_window = {}
    repeated = set()
    covered = set()
    for doc_id, words in words_by_doc.items():
        for start in range(len(words) - 49):
            if (
                first_doc_by_window.setdefault(tuple(words[start : start + 50]), doc_id)
                != doc_id
            ):
                repeated.update((doc_id, pos) for pos in range(start, start + 50))
    for row in repeated_passages(read_table(spark, sample_dir, "documents")).collect():
        duplicate = words_by_doc[row.doc_id][row.first_word : row.last_word + 1]
        source = words_by_doc[row.source_doc_id][
            row.source_first_word : row.source_last_word + 1
        ]
        assert row.source_doc_id < row.doc_id and 50 <= row.n_matched <= len(duplicate)
        assert edit_distance(duplicate, source, row.n_edits) is not None
        covered.update(
            (row.doc_id, pos) for pos in range(row.first_word, row.last_word + 1)
        )
    assert repeated and repeated <= covered


def test_finds_passage_when_third_document_contains_all_its_seeds(spark, rng):
    passages = [random_words(rng, 50) for _ in range(10)]
    texts = [
        " ".join(words)
        for passage in passages
        for words in (passage[1:-1], ["first", *passage], ["a", "second", *passage])
    ]
    expected = [
        (3 * n + 2, 2, 51, 3 * n + 1, 1, 50, 50, 0) for n in range(len(passages))
    ]
    assert_rows_equal(
        repeated_passages(make_df(spark, list(enumerate(texts)))), expected
    )


@pytest.mark.parametrize(("min_words", "seed_words"), [(50, 10), (12, 6), (8, 2)])
def test_finds_all_repeated_windows_in_spliced_and_periodic_texts(
    spark, rng, min_words, seed_words
):
    texts = [
        random_words(rng, 2 * min_words),
        ["la"] * min_words,
        ["to", "and", "fro"] * seed_words,
    ]
    for _ in range(400):
        slice_starts = (
            (words, rng.randrange(len(words))) for words in rng.choices(texts, k=3)
        )
        fragments = (
            words[start : start + rng.randint(1, min_words + 5)]
            for words, start in slice_starts
        )
        texts.append(
            [
                word
                for fragment in fragments
                for word in fragment * rng.choice([1, 1, 2, 5])
            ]
        )
    docs = make_df(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    )
    covered = {
        (row.doc_id, pos)
        for row in repeated_passages(docs, min_words, seed_words).collect()
        for pos in range(row.first_word, row.last_word + 1)
    }
    first_doc_by_window, uncovered_counts = {}, []
    for doc_id, words in enumerate(texts):
        for start in range(len(words) - min_words + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + min_words]), doc_id
                )
                != doc_id
            ):
                uncovered_counts.append(
                    sum((doc_id, start + i) not in covered for i in range(min_words))
                )
    assert max(uncovered_counts) < seed_words


def apply_random_edits(rng, passage: list[str], edit_rate: float) -> list[str]:
    """Return a copy with a substitution, deletion or insertion at `edit_rate` of its positions."""
    edited = list(passage)
    for pos in sorted(
        rng.sample(range(len(edited)), round(edit_rate * len(edited))), reverse=True
    ):
        edited[pos : pos + 1] = rng.choice([["changed"], [], [edited[pos], "added"]])
    return edited


def make_padded_documents(spark, rng, passages: list[list[str]]):
    """Build one document per passage, padded with 30 random words on each side."""
    texts = (
        " ".join([*random_words(rng, 30), *passage, *random_words(rng, 30)])
        for passage in passages
    )
    return make_df(spark, list(enumerate(texts)))


def test_finds_all_edited_passages_found_by_smith_waterman(spark, rng):
    passages, expected = [], set()
    for source_id in range(0, 600, 2):
        original = random_words(rng, rng.randint(55, 100))
        passages += [
            original,
            apply_random_edits(rng, original, rng.uniform(0.05, 0.1)),
        ]
        if smith_waterman_matches(*passages[-2:]) >= 50:
            expected.add((source_id + 1, source_id))
    pairs_df = repeated_passages(make_padded_documents(spark, rng, passages)).select(
        "doc_id", "source_doc_id"
    )
    assert (
        len(expected) > 250 and expected - set(map(tuple, pairs_df.collect())) == set()
    )


def test_finds_passage_from_single_seed(spark, rng):
    original = random_words(rng, 78)
    edit_positions = {*range(4, 35, 5), *range(43, 78, 5)}
    edited = [
        "changed" if pos in edit_positions else word
        for pos, word in enumerate(original)
    ]
    passages_df = repeated_passages(
        make_padded_documents(spark, rng, [original, edited])
    )
    assert_rows_equal(passages_df, [(1, 30, 107, 0, 30, 107, 64, 14)])


def test_extension_prefilter_has_no_false_negatives(rng):
    for _ in range(2_000):
        prefix, seed, suffix = (
            random_words(rng, 60),
            random_words(rng, 5),
            random_words(rng, 60),
        )
        edited_prefix, edited_suffix = (
            apply_random_edits(rng, words, rng.random()) for words in (prefix, suffix)
        )
        a = prefix + seed + suffix
        b = edited_prefix + seed + edited_suffix
        match = Match(60, len(edited_prefix), 5)
        [alignment] = align_chain([match], a, b)
        assert can_extend_to(match, a, b, alignment.matched)
    assert not can_extend_to(
        Match(60, 60, 5), a, random_words(rng, 60) + seed + random_words(rng, 60), 50
    )


def test_finds_edited_passage_when_its_lines_first_occur_in_other_documents(spark, rng):
    lines = [(random_words(rng, 35), random_words(rng, 35)) for _ in range(20)]
    texts = [
        " ".join(words) for a, b in lines for words in (a, b, a + b, [*a, "x", *b])
    ]
    expected = [(n + 3, 0, 70, n + 2, 0, 69, 70, 1) for n in range(0, len(texts), 4)]
    assert_rows_equal(
        repeated_passages(make_df(spark, list(enumerate(texts)))), expected
    )


@pytest.mark.parametrize("settings", [{}, LARGE_CLUSTER])
def test_seed_pairs_identify_source_among_long_texts_with_shared_lines(
    spark, rng, configure, settings
):
    configure(settings)
    passages = []
    for _ in range(20):
        a = random_words(rng, 35)
        b = random_words(rng, 35)
        partial_matches = [
            a,
            b,
            a + b[:10],
            a[-10:] + b,
            b + a,
            a + random_words(rng, 25) + b,
        ]
        passages += [*partial_matches, a + b, [*a, "x", *b]]
    expected = [
        (n + 7, 30, 100, n + 6, 30, 99, 70, 1) for n in range(0, len(passages), 8)
    ]
    assert_rows_equal(
        repeated_passages(make_padded_documents(spark, rng, passages)), expected
    )


def test_minimizers_are_computed_once_per_text(spark, rng, monkeypatch):
    texts_processed = spark.sparkContext.accumulator(0)

    def minimizers_spy(grams, bounds, window):
        texts_processed.add(len(bounds) - 1)
        return _minimizers(grams, bounds, window)

    monkeypatch.setattr("spokeflow.llm.passages._minimizers", minimizers_spy)
    passages = [random_words(rng, 50) for _ in range(100)] * 2
    assert repeated_passages(make_padded_documents(spark, rng, passages)).count() == 100
    assert len(passages) <= texts_processed.value < 1.1 * len(passages)


@pytest.mark.parametrize("hot_rows", [20, 10**9])
def test_common_passage_has_single_source_across_batches_and_tasks(
    spark, rng, configure, hot_rows
):
    configure(
        {HOT_KEY_SETTING: hot_rows, "spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    )
    passage = random_text(rng, 50)
    ids = range(-(2**63), 2**63, 2**54)
    docs = make_df(spark, [(n, f"before{n} {passage} after{n}") for n in reversed(ids)])
    assert_rows_equal(
        repeated_passages(docs), [(n, 1, 50, ids[0], 1, 50, 50, 0) for n in ids[1:]]
    )


def test_shuffle_files_are_cleaned_up_without_garbage_collection(spark, rng):
    local_dirs = (
        spark.sparkContext._jsc.env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    docs = make_padded_documents(spark, rng, [random_words(rng, 50)] * 2)
    existing_files = list_shuffle_files()
    passages_df = repeated_passages(docs)
    deadline = time.monotonic() + 5
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files() - existing_files == set()
    assert not [name for name in spark.conf.getAll if "fileCleanup" in name]
    assert_rows_equal(passages_df, [(1, 30, 79, 0, 30, 79, 50, 0)])


def test_chain_is_aligned_once_after_seed_tables_are_deleted(
    spark, rng, monkeypatch, tmp_path
):
    scratch_tables, chain_counts = set(), []

    def aligned_spy(chains, min_words):
        scratch_tables.update(
            path.name.rpartition("-")[0] for path in tmp_path.glob("*/*")
        )
        chain_counts.append(chains.count())
        return _aligned(chains, min_words)

    monkeypatch.setattr(
        "spokeflow.sources.scratch._shared_root", lambda _: str(tmp_path)
    )
    monkeypatch.setattr("spokeflow.llm.passages._aligned", aligned_spy)
    passage = random_text(rng, 60)
    docs = make_df(spark, [(n % 2, f"{passage} end{n}") for n in range(6)] * 2)
    assert_rows_equal(repeated_passages(docs), [(1, 0, 59, 0, 0, 59, 60, 0)])
    assert chain_counts == [1, 0]
    assert "chains" in scratch_tables and not scratch_tables & {"window-seeds", "pairs"}


def test_hot_seeds_are_resolved_without_one_row_per_occurrence(
    spark, rng, configure, monkeypatch
):
    row_counts = []

    def first_occurrences_spy(seeds):
        row_counts.append(seeds.count())
        return _first_occurrences(seeds)

    configure({HOT_KEY_SETTING: 20})
    monkeypatch.setattr(
        "spokeflow.llm.passages._first_occurrences", first_occurrences_spy
    )
    passage = random_text(rng, 50)
    docs = make_df(spark, [(n, passage) for n in range(1_000)]).repartition(4)
    assert_rows_equal(
        repeated_passages(docs), [(n, 0, 49, 0, 0, 49, 50, 0) for n in range(1, 1_000)]
    )
    hot_row_count, _ = row_counts
    assert 0 < hot_row_count < 1_000


def test_extension_stops_at_unrelated_words_without_trying_edits():
    comparisons = []

    class TrackedWord(int):
        __hash__ = int.__hash__

        def __eq__(self, other):
            comparisons.append(other)
            return super().__eq__(other)

    a, b = (
        [TrackedWord(n) for n in (1, 2, 3, *range(start, start + 100))]
        for start in (100, 200)
    )
    assert find_best_extension(a, b) == (3, 3, 0)
    assert len(comparisons) == 4


@pytest.mark.parametrize(("changed", "expected"), [(7, (67, 67, 7)), (8, (0, 0, 0))])
def test_extension_tolerates_up_to_seven_consecutive_substitutions(changed, expected):
    suffix = list(range(60))
    assert (
        find_best_extension([-1] * changed + suffix, [-2] * changed + suffix)
        == expected
    )
