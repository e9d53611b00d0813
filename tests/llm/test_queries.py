"""Tests for all corpus queries on sample, edge-case and empty tables, using any reference SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

import corpus_pipeline
from spokeflow.llm import queries
from tests.comparison import assert_matches_sql, fetch_rows
from tests.conditions import LARGE_CLUSTER

REFERENCE_SQL = {
    queries.archive_pages: queries.ARCHIVE_PAGES_SQL,
    queries.benchmark_contamination: queries.BENCHMARK_CONTAMINATION_SQL,
    queries.near_duplicate_groups: queries.NEAR_DUPLICATE_GROUPS_SQL,
    queries.license_mentions: queries.BASE_LICENSE_PHRASES_SQL,
    queries.exact_duplicate_groups: queries.EXACT_DUPLICATE_GROUPS_SQL,
}
# Each query returns one row per row of the listed input tables, if any are listed.
ROW_COUNT_TABLES = {
    corpus_pipeline.run: [],
    queries.near_duplicate_groups: ["documents"],
    queries.languages: ["documents", "pages"],
    queries.archive_pages: ["pages"],
    queries.benchmark_contamination: ["documents"],
    queries.main_texts: ["pages"],
    queries.toxicity_scores: ["documents"],
    queries.source_mix: ["documents"],
    queries.license_mentions: ["documents"],
    queries.exact_duplicate_groups: ["documents"],
    queries.repeated_passages: [],
}
SCENARIOS = {
    "odd_at_scale": ("odd_corpus", LARGE_CLUSTER),
    "sample": ("sample_dir", {}),
    "unkeyed": ("unkeyed_corpus", {}),
    "empty": ("empty_corpus", {}),
}


def _check(spark: SparkSession, query, condition: str, data_dir: str) -> None:
    session = spark.newSession()
    for setting, value in SCENARIOS[condition][1].items():
        session.conf.set(setting, value)
    result_df = query(session, data_dir)
    if query in REFERENCE_SQL and condition != "unkeyed":
        assert_matches_sql(
            result_df.drop("labels", "score"), REFERENCE_SQL[query], data_dir
        )
    elif ROW_COUNT_TABLES[query]:
        counts = (
            fetch_rows(f"SELECT count(*) FROM {name}", data_dir)[0][0]
            for name in ROW_COUNT_TABLES[query]
        )
        assert len(result_df.collect()) == sum(counts)
    else:
        assert bool(result_df.collect()) == (condition != "empty")


@pytest.fixture(scope="module")
def outcomes(request, spark) -> Iterator[dict[tuple, Future]]:
    """Run the selected checks concurrently, since small queries spend most of their time waiting."""
    pool, futures = ThreadPoolExecutor(6), {}
    for item in request.session.items:
        if "outcomes" in item.fixturenames:
            query, condition = (
                item.callspec.params[name] for name in ("query", "condition")
            )
            data_dir = request.getfixturevalue(SCENARIOS[condition][0])
            futures[query, condition] = pool.submit(
                _check, spark, query, condition, data_dir
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("condition", SCENARIOS)
@pytest.mark.parametrize("query", ROW_COUNT_TABLES, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(outcomes, query, condition):
    outcomes[query, condition].result()
