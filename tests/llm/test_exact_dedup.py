"""Tests for block-based exact deduplication, validated against full-text comparison."""

import time

from itertools import product

import pytest

from spokeflow.llm.exact_dedup import (
    _split_into_blocks,
    drop_exact_duplicates,
    exact_duplicates,
    assign_text_ids,
)
from tests.comparison import assert_rows_equal
from tests.conditions import LOW_HOT_KEY_THRESHOLD
from tests.llm.made_up import make_df


@pytest.mark.parametrize("settings", [{}, LOW_HOT_KEY_THRESHOLD])
def test_text_ids_match_iff_normalized_texts_match(spark, configure, settings):
    configure(settings)
    base_texts = [
        "".join(letters)
        for length in range(8)
        for letters in product("aé", repeat=length)
    ]
    texts = [*base_texts, *map(" ".join, base_texts)]
    id_rows = assign_text_ids(
        make_df(spark, list(enumerate(texts))), block_bytes=3
    ).collect()
    pairs = {(row.identity, texts[row.doc_id].replace(" ", "")) for row in id_rows}
    assert len(id_rows) == len(texts)
    assert len(pairs) == len({identity for identity, _ in pairs}) == len(base_texts)


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (1, "ab"),
        (None, "a b"),
        (3, "a b"),
        (2, "a\nb"),
        (2, "a\nb"),
        (2, "other"),
        (7, None),
        (8, " "),
    ]
    docs = make_df(spark, rows)
    assert_rows_equal(
        exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept"),
        [
            *[(doc_id, 2, 5, doc_id == 2) for doc_id in (1, None, 3, 2)],
            *[(2, 2, 1, True), (7, 8, 2, False), (8, 8, 2, True)],
        ],
    )
    assert_rows_equal(
        drop_exact_duplicates(docs),
        make_df(spark, [(2, "a\nb"), (2, "other"), (8, " ")]),
    )


def test_large_text_is_not_copied_per_block(spark):
    docs = spark.range(1).selectExpr(
        "id AS doc_id", "repeat(concat('abc', id), 4000000) AS text"
    )
    start_time = time.monotonic()
    totals = _split_into_blocks(docs, 256).selectExpr(
        "count(*)", "max(n_blocks)", "sum(length(value))"
    )
    assert_rows_equal(totals, [(62_500, 62_500, 16_000_000)])
    # Copying the full text for each block would move 1 TB of data.
    assert time.monotonic() - start_time < 30
