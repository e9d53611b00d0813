"""Apply a function to Arrow batches with bounded memory usage."""

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024**2

Batches = Iterable[pa.RecordBatch]


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Batches],
    schema: pa.Schema | StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with small batches, releasing unused worker memory after each one.

    Spark defaults to 64 MB batches, and several copies are held outside the JVM heap. This sets the
    session's batch size to ``BATCH_BYTES`` unless one is already configured.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))

    def process_batches(batches: Batches) -> Batches:
        for batch in func(batches):
            pa.default_memory_pool().release_unused()
            yield batch

    spark_schema = (
        from_arrow_schema(schema) if isinstance(schema, pa.Schema) else schema
    )
    return df.mapInArrow(process_batches, spark_schema)
