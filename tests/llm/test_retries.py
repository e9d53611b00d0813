"""Tests that results are unchanged when tasks fail after emitting output, as on executor loss."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import TaskContext

from spokeflow.llm import queries
from tests.comparison import assert_rows_equal

# Queries whose tasks run Python code, where a failure can be injected.
QUERIES = (
    queries.near_duplicate_groups,
    queries.repeated_passages,
    queries.languages,
    queries.benchmark_contamination,
    queries.toxicity_scores,
    queries.main_texts,
    queries.archive_pages,
    queries.license_mentions,
)


def test_results_are_unchanged_when_every_first_attempt_fails(
    spark, odd_corpus, monkeypatch, tmp_path
):
    def run_queries() -> list[list]:
        with ThreadPoolExecutor(len(QUERIES)) as pool:
            return list(
                pool.map(lambda query: query(spark, odd_corpus).collect(), QUERIES)
            )

    dataframe_cls = type(spark.range(0))
    marker_dir = str(tmp_path)
    original_map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            task_context = TaskContext.get()
            if task_context.attemptNumber() == 0:
                open(f"{marker_dir}/{task_context.stageId()}", "w").close()
                raise RuntimeError("stopped on purpose")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    baseline = run_queries()
    monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)
    for actual, expected in zip(run_queries(), baseline, strict=True):
        assert_rows_equal(actual, expected)
    assert len(list(tmp_path.iterdir())) > len(QUERIES)
