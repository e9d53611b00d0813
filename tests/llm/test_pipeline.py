"""Tests that each pipeline stage removes exactly the bad records it targets."""

from collections import Counter

import pytest

from corpus_pipeline import STAGES
from spokeflow.llm.queries import read_table
from spokeflow.sources.scratch import materialize
from tests.comparison import assert_rows_equal
from tests.conditions import LARGE_CLUSTER
from tests.llm.made_up import replace_random_words, make_df, random_text, write_corpus


def test_each_stage_processes_previous_stage_output(spark, rng, tmp_path):
    benchmark_text = random_text(rng, 12)
    languages = ["en", "de"] * 10
    clean_rows = [
        (n, random_text(rng, 100, lang), lang, lang) for n, lang in enumerate(languages)
    ]
    bad_rows = [
        (100, "404 - 500 ... !!!", "en", "en"),
        (101, clean_rows[0][1].replace(" ", "\n"), "en", "en"),
        (102, replace_random_words(rng, clean_rows[2][1], 2), "en", "en"),
        (103, f"{random_text(rng, 80)} {benchmark_text}", "en", "en"),
    ]
    data_dir = write_corpus(
        tmp_path, documents=clean_rows + bad_rows, benchmark=[(1, benchmark_text)]
    )
    docs = read_table(spark, data_dir, "documents")
    for completed_stages, (name, stage) in enumerate(STAGES[:-1], 1):
        docs = materialize(stage(spark, docs, data_dir), name)
        assert_rows_equal(
            docs, make_df(spark, clean_rows + bad_rows[completed_stages:])
        )

    sampled_words = Counter()
    for chunk in STAGES[-1][1](spark, docs, data_dir).collect():
        sampled_words[chunk.source] += len(chunk.text.split())
    assert sampled_words == {"de": 2_000, "en": 1_000}


@pytest.mark.parametrize(
    ("name", "settings"),
    [("language_id", LARGE_CLUSTER), ("near_dedup", {}), ("decontamination", {})],
)
def test_keeps_clean_row_when_bad_row_with_same_id_is_dropped(
    spark, configure, rng, tmp_path, name, settings
):
    configure(settings)
    benchmark_text = random_text(rng, 12)
    clean_rows = [
        (doc_id, random_text(rng, 100), "en", "web") for doc_id in (1, 2, 2, None, None)
    ]
    clean_rows.append(clean_rows[1])
    bad_rows_by_stage = {
        "language_id": [(2, "404"), (None, None)],
        "near_dedup": [(2, replace_random_words(rng, clean_rows[0][1], 1))],
        "decontamination": [
            (2, benchmark_text),
            (None, f"{random_text(rng, 9)} {benchmark_text}"),
        ],
    }
    data_dir = write_corpus(
        tmp_path,
        documents=clean_rows + bad_rows_by_stage[name],
        benchmark=[(1, benchmark_text)],
    )
    filtered_df = dict(STAGES)[name](
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    assert_rows_equal(filtered_df, make_df(spark, clean_rows))
