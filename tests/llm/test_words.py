"""Tests for vectorized tokenization against plain Python splitting."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from spokeflow.llm.words import (
    ALPHANUMERIC,
    NON_BLANK,
    Words,
    slice_by_size,
    gram_hashes,
)
from tests.llm.made_up import alphanumeric, tokens

TEXTS_STRATEGY = st.lists(
    st.text("aAbZ9_.É霧 \n\x0b\x00 ", max_size=30), min_size=1, max_size=6
)


@given(TEXTS_STRATEGY)
def test_tokenization_of_sliced_array_matches_reference(texts):
    column = pa.array(["before", *texts])[1:]
    for pattern, tokenize in ((NON_BLANK, tokens), (ALPHANUMERIC, alphanumeric)):
        words = Words(column, pattern)
        vocabulary, codes = words.encoded()
        actual = [
            vocabulary.take(doc_codes)
            for doc_codes in np.split(codes, words.bounds[1:-1])
        ]
        assert actual == [pa.array(tokenize(text), pa.binary()) for text in texts]


@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_hashes_are_equal_iff_ngrams_are_equal(texts, k):
    words = Words(pa.array(texts), NON_BLANK)
    hashes, _ = gram_hashes(words.hashes(), words.bounds, k)
    ngrams = [
        tuple(doc_words[i : i + k])
        for doc_words in map(tokens, texts)
        for i in range(len(doc_words) - k + 1)
    ]
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_slice_by_size_respects_limit_and_keeps_oversized_items():
    slices = list(slice_by_size(np.array([2, 3, 9, 0, 5, 1]), 5))
    assert slices == [slice(0, 2), slice(2, 3), slice(3, 5), slice(5, 6)]
