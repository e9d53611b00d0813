"""Tests for min-max hash deduplication against brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from spokeflow.llm import near_dedup
from spokeflow.llm.near_dedup import MinMaxHash, drop_near_duplicates, near_duplicates
from tests.comparison import assert_rows_equal
from tests.llm.made_up import (
    replace_random_words,
    make_df,
    random_text,
    tokens,
    random_words,
)


def brute_force_duplicate_groups(texts: list[str]) -> list[tuple]:
    tokenized = map(tokens, texts)
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [(n, len(shingles[n]), label, n == label) for n, label in enumerate(labels)]


def test_groups_near_similarity_threshold_match_brute_force(spark, rng, monkeypatch):
    monkeypatch.setattr(near_dedup, "SHELF_DOCUMENTS", 4)
    original = random_text(rng, 120)
    shared_prefix = random_text(rng, 60)
    sliding_words = random_words(rng, 400)
    texts = [replace_random_words(rng, original, rng.randint(2, 4)) for _ in range(150)]
    texts += [f"{shared_prefix} {random_text(rng, 25)}" for _ in range(60)]
    texts += [
        " ".join(sliding_words[start : start + 74]) for start in range(0, 300, 10)
    ]
    rng.shuffle(texts)
    expected = brute_force_duplicate_groups(texts)
    assert 70 < sum(is_canonical for *_, is_canonical in expected) < 190
    assert_rows_equal(
        near_duplicates(make_df(spark, list(enumerate(texts))), tile_members=8),
        expected,
    )


def test_dedup_treats_identical_rows_alike_and_keeps_null_ids_and_blank_texts(spark):
    retained = [
        (1, "a b"),
        (1, "a b"),
        (None, "a b"),
        (3, ""),
        (4, None),
        (5, " "),
        (6, "a b c"),
    ]
    assert_rows_equal(
        drop_near_duplicates(make_df(spark, [*retained, *[(2, "A\tB")] * 2])),
        make_df(spark, retained),
    )


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash(rng):
    def estimate_jaccard(words: list[str]) -> float:
        hasher = MinMaxHash(shingle_words=1, permutations=20, seed=rng.randrange(2**32))
        texts = pa.array([" ".join(words[:2]), " ".join(words[1:])])
        first, second = hasher.signatures(*hasher.shingle_sets(texts))
        return (first == second).mean()

    estimates = [
        estimate_jaccard([f"w{3 * n + i}" for i in range(3)]) for n in range(600)
    ]
    assert np.mean(estimates) == pytest.approx(1 / 3, abs=0.01)
    assert np.var(estimates) < 0.7 * (1 / 3 * 2 / 3) / 40


def test_pairs_at_threshold_share_lsh_bucket_and_pass_signature_filter(rng):
    hasher = MinMaxHash()
    word_lists = [random_words(rng, 84) for _ in range(2_000)]
    texts = pa.array(
        [
            " ".join(window)
            for words in word_lists
            for window in (words[:74], words[10:])
        ]
    )
    signatures = hasher.signatures(*hasher.shingle_sets(texts))
    buckets = hasher.buckets(signatures)
    assert (buckets[::2] == buckets[1::2]).any(axis=1).all()
    assert (signatures[::2] == signatures[1::2]).sum(
        axis=1
    ).min() >= hasher.least_agreement
    assert hasher.miss_probability(0.75) < 1e-7
