"""Catalog tables: external tables over files, and warehouse tables."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokeflow.functions.names import quoted, sql_text
from spokeflow.sources.curated import validate_write_mode
from spokeflow.sources.folders import Folder
from spokeflow.sources.jdbc import save_over_jdbc
from spokeflow.sources.scratch import create_scratch_folder
from spokeflow.sources.snapshots import read_snapshot

# Spark matches CSV columns by position. These options make a header mismatch an error.
CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "escape": '"',
    "recursiveFileLookup": "true",
}


def _ensure_database_exists(spark: SparkSession, table: str) -> None:
    *database, _ = table.split(".")
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(*database)}")


def _schema_signature(schema: StructType) -> list[tuple[str, str]]:
    return [(field.name.lower(), field.dataType.simpleString()) for field in schema]


def _describe_table(spark: SparkSession, table: str) -> dict[str, str]:
    description_df = spark.sql(f"DESCRIBE TABLE EXTENDED {quoted(*table.split('.'))}")
    return {row.col_name: row.data_type for row in description_df.collect()}


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: str,
    format: str = "csv",
    **options: str,
) -> None:
    """Register files as the external table ``database.table``, or refresh it if it exists.

    The database is created if missing. An existing table with a different location or schema is
    never replaced; ``ValueError`` is raised instead. CSV files are read with ``CSV_OPTIONS``
    unless overridden by ``options``.
    """
    location = Folder(spark, path).path
    table_schema = StructType.fromDDL(schema)
    _ensure_database_exists(spark, name)
    if not spark.catalog.tableExists(name):
        defaults = CSV_OPTIONS if format.lower() == "csv" else {}
        user_keys = {key.lower() for key in options}
        options |= {
            key: value
            for key, value in defaults.items()
            if key.lower() not in user_keys
        }
        spark.catalog.createTable(name, location, format, table_schema, **options)
        return
    same_location = (
        Folder(spark, _describe_table(spark, name).get("Location", "/")).path
        == location
    )
    if not same_location or _schema_signature(
        spark.table(name).schema
    ) != _schema_signature(table_schema):
        raise ValueError(
            f"{name} already exists with another location or other columns"
        )
    spark.catalog.refreshTable(name)


def unregister_table(spark: SparkSession, name: str) -> None:
    """Drop an external table from the catalog without deleting its files."""
    if not spark.catalog.tableExists(name):
        return
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(
            f"{name} is not an external table; dropping it would delete its data"
        )
    spark.sql(f"DROP TABLE {quoted(*name.split('.'))}")


def scan_catalog(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a table or view by name."""
    return spark.table(quoted(database, table))


def _overwrite_table(df: DataFrame, table: str) -> None:
    """Write to a new location and repoint the table, because Spark's overwrite deletes first."""
    details = _describe_table(df.sparkSession, table)
    if (
        details.get("Provider", "").lower() != "parquet"
        or "# Partition Information" in details
    ):
        raise ValueError(
            f"{table} cannot be replaced safely: it is no unpartitioned Parquet table"
        )
    base_location = re.sub(
        r"(-load-[0-9a-f]{32})?/*$", "", details["Location"], count=1
    )
    location = f"{base_location}-load-{uuid.uuid4().hex}"
    df.write.parquet(location)
    name = quoted(*table.split("."))
    df.sparkSession.sql(f"ALTER TABLE {name} SET LOCATION {sql_text(location)}")


def save_table(
    df: DataFrame, table: str, location: str | None = None, mode: str = "append"
) -> None:
    """Append to or overwrite a catalog table, creating it (at ``location``) if missing."""
    validate_write_mode(mode)
    spark = df.sparkSession
    _ensure_database_exists(spark, table)
    if not spark.catalog.tableExists(table):
        writer = df.write.format("parquet")
        (writer.option("path", location) if location else writer).saveAsTable(table)
        return
    expected = _schema_signature(spark.table(table).schema)
    actual = _schema_signature(df.schema)
    if sorted(expected) != sorted(actual):
        raise ValueError(f"columns {actual} do not match those of {table}: {expected}")
    df = df.select(*(quoted(name) for name, _ in expected))
    if mode == "append":
        df.write.insertInto(table)
    else:
        _overwrite_table(df, table)


def validate_target(
    jdbc_url: str | None, location: str | None, jdbc_properties: dict
) -> None:
    if jdbc_url and location:
        raise ValueError("a location applies only to a table in Spark's catalog")
    if jdbc_properties and not jdbc_url:
        raise ValueError(
            f"connection properties need a jdbc_url: {sorted(jdbc_properties)}"
        )


def load_table(
    spark: SparkSession,
    path: str,
    table: str,
    jdbc_url: str | None = None,
    location: str | None = None,
    mode: str = "append",
    **jdbc_properties: str,
) -> None:
    """Load a snapshot folder into a warehouse table in append or overwrite mode.

    The target is a Spark catalog table, or a table in the database at ``jdbc_url``. In both cases
    it is created if missing, and a snapshot with different columns is rejected. A rejected or
    failed ``overwrite`` leaves the existing rows intact.
    """
    validate_write_mode(mode)
    validate_target(jdbc_url, location, jdbc_properties)
    snapshot_df = read_snapshot(spark, path, schema=None)
    if jdbc_url is None:
        save_table(snapshot_df, table, location, mode)
    else:
        save_over_jdbc(snapshot_df, jdbc_url, table, mode, jdbc_properties)


def query_external(spark: SparkSession, path: str, view: str, sql: str) -> DataFrame:
    """Query a snapshot in place by registering it as the temporary view ``view``."""
    read_snapshot(spark, path, schema=None).createOrReplaceTempView(view)
    return spark.sql(sql)


@contextmanager
def scratch_database(spark: SparkSession) -> Iterator[str]:
    """Yield the name of a temporary database that is dropped on exit.

    DataFrames over its external tables stay readable afterwards, since the files remain.
    """
    name = f"spokeflow_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {sql_text(create_scratch_folder(spark, 'database').path)}"
    )
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")
