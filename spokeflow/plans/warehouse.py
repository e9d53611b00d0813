"""Incrementally load published snapshots into a warehouse table."""

from posixpath import basename

from pyspark.sql import SparkSession

from spokeflow.sources.catalog import validate_target, save_table
from spokeflow.sources.jdbc import open_over_jdbc, save_over_jdbc
from spokeflow.sources.snapshots import list_snapshots, read_snapshots


def load_new_snapshots(
    spark: SparkSession,
    base_path: str,
    table: str,
    location: str | None = None,
    jdbc_url: str | None = None,
    **jdbc_properties: str,
) -> list[str]:
    """Append complete snapshots not yet in the warehouse table and return their names.

    Load state is tracked by the table's ``snapshot_name`` column, so callers need not specify a
    snapshot, missed nightly loads are backfilled, and retries are idempotent.
    """
    validate_target(jdbc_url, location, jdbc_properties)
    existing_df = read_snapshots(spark, [])
    if jdbc_url:
        existing_df = open_over_jdbc(existing_df, jdbc_url, table, jdbc_properties)
    elif spark.catalog.tableExists(table):
        existing_df = spark.table(table)
    loaded = {
        name for (name,) in existing_df.select("snapshot_name").distinct().collect()
    }
    missing = [
        path
        for path in list_snapshots(spark, base_path)
        if basename(path) not in loaded
    ]
    if missing and jdbc_url:
        save_over_jdbc(
            read_snapshots(spark, missing), jdbc_url, table, "append", jdbc_properties
        )
    elif missing:
        save_table(read_snapshots(spark, missing), table, location)
    return [basename(path) for path in missing]
