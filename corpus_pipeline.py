"""From raw documents to shuffled training shards, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory. Every stage but the last filters ``docs`` and preserves all of its
columns. All stages process texts of any length without truncation and return no rows for empty input.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR NEW_FOLDER``.
"""

import argparse
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from spokeflow.llm import decontamination, exact_dedup, language_id, mixing, near_dedup
from spokeflow.llm.queries import read_table, weighted_mix
from spokeflow.sources.scratch import materialize, workspace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or match none of the corpus's labelled languages.

    Null and empty texts are dropped. A null ``lang`` or ``source`` is allowed, and duplicate rows
    are kept or dropped together.
    """
    return language_id.drop_unidentified(docs, language_id.train_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose texts are identical ignoring whitespace.

    Keeps the longest, breaking ties by smallest id. Null text is treated as empty, and fully
    duplicated rows are reduced to one.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, at 75% similarity on five-word shingles.

    Keeps the smallest id. Rows with no words or a null id are retained; duplicate rows are kept or
    dropped together.
    """
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item in ``sf_dir``.

    Shorter items must match in full. Null and empty texts are retained; duplicate rows are kept or
    dropped together.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the text chunks of the standard data mix, each with its shard and position.

    A null source is treated as a separate source, texts with no words produce no chunks, and
    duplicate rows are counted separately.
    """
    return mixing.build_mixed_texts(docs, weighted_mix(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_quotes),
    ("mixing", mix_into_shards),
]


@contextmanager
def _run_stages(spark: SparkSession, sf_dir: str) -> Iterator[DataFrame]:
    """Yield the final stage's result. The intermediate output it reads is deleted on exit."""
    *filter_stages, (_, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark, "corpus") as scratch:
        for name, stage in filter_stages:
            docs = scratch.store(stage(spark, docs, sf_dir), name)
        yield last_stage(spark, docs, sf_dir)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    with _run_stages(spark, sf_dir) as mix_df:
        return materialize(mix_df, "mix")


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("new_folder", help="receives the mix as Parquet")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    with _run_stages(spark, args.data_dir) as mix_df:
        mix_df.write.parquet(args.new_folder)


if __name__ == "__main__":
    main()
