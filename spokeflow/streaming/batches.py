"""Helpers for reading file streams and processing all available micro-batches."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from spokeflow.schemas import ARRIVAL_SCHEMA
from spokeflow.sources.versioned import Batch

log = logging.getLogger(__name__)

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that discovers files recursively, regardless of their age."""
    # By default Spark ignores files a week older than the newest, so it can miss late copies.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_arrivals(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream typed arrivals from the Parquet files under ``path``."""
    return file_stream_reader(spark, ARRIVAL_SCHEMA, files_per_batch).parquet(path)


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, count: int | None
) -> Iterator[None]:
    """Temporarily override the shuffle partition count. A stream retains its initial count."""
    if count in (None, int(spark.conf.get(_PARTITIONS_SETTING))):
        yield
        return
    original_count = spark.conf.get(_PARTITIONS_SETTING, None)
    spark.conf.set(_PARTITIONS_SETTING, count)
    try:
        yield
    finally:
        if original_count is None:
            spark.conf.unset(_PARTITIONS_SETTING)
        else:
            spark.conf.set(_PARTITIONS_SETTING, original_count)


def process_available_batches(
    stream: DataFrame,
    checkpoint: str,
    batch_handler: Callable[[DataFrame, Batch], object],
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> None:
    """Call ``batch_handler`` on each available micro-batch, blocking until all are processed.

    The :class:`Batch` is unique per micro-batch and stable across replays. A streaming aggregation
    writes files for every state partition in every batch, so lower ``state_partitions`` when the
    state is small. It defaults to the session's shuffle partition count.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, Batch(query_id, batch_id))
        log.info(
            "Wrote batch %d of the stream with the checkpoint %s", batch_id, checkpoint
        )

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    with _override_shuffle_partitions(stream.sparkSession, state_partitions):
        query = writer.trigger(availableNow=True).foreachBatch(process_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
