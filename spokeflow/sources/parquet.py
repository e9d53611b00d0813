"""Parquet folder reads and atomic batch writes."""

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokeflow.functions.names import quoted
from spokeflow.sources.folders import Folder


def scan_parquet(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: str | StructType | None = None,
    recursive: bool = False,
) -> DataFrame:
    """Read Parquet files from one or more paths.

    Folders named ``column=value`` become partition columns, which enables partition pruning.
    With ``recursive``, partition discovery is disabled and all subfolders are read.

    With a schema, the result has exactly its columns: no footers are read for planning, an empty
    folder or path list gives an empty DataFrame, and columns missing from a file are read as null.
    """
    paths = [path] if isinstance(path, str) else list(path)
    reader = spark.read.option("recursiveFileLookup", recursive)
    if schema is None:
        return reader.parquet(*paths)
    read_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    df = reader.schema(read_schema).parquet(*paths)
    return (
        df
        if df.columns == read_schema.names
        else df.select(*map(quoted, read_schema.names))
    )


def batch_folder(spark: SparkSession, path: str, batch_id: str) -> Folder:
    """Return the folder for a batch. Plain Parquet readers see it as a ``batch`` partition."""
    return Folder(spark, f"{path}/batch={quote(batch_id, safe='')}")


def append_batch(
    df: DataFrame, path: str, batch_id: str, partition_by: Sequence[str] = ()
) -> bool:
    """Append a batch atomically, or do nothing and return ``False`` if it already exists."""
    target = batch_folder(df.sparkSession, path, batch_id)
    if target.is_complete():
        return False
    with target.publishing() as staging_folder:
        df.write.partitionBy(*partition_by).parquet(staging_folder.path)
    return True


def write_by_outcome(
    df: DataFrame, path: str, outcomes: Sequence[str]
) -> dict[str, str]:
    """Write rows to a new folder partitioned by ``outcome``, in a single pass.

    Returns each outcome's partition path. All are published atomically and exist even if empty.
    """
    with Folder(df.sparkSession, path).publishing() as staging_folder:
        df.write.partitionBy("outcome").parquet(staging_folder.path)
        for outcome in outcomes:
            (staging_folder / f"outcome={outcome}").create()
    return {outcome: f"{path}/outcome={outcome}" for outcome in outcomes}
