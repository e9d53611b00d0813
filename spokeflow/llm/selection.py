"""Helpers for filtering documents by an operator's results."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.operators.skew import lookup_join
from spokeflow.sources.scratch import materialize

_MIN_SURROGATE_ID = 2**62


def filter_by_keys(
    docs: DataFrame, keys: Sequence[Column], lookup: DataFrame, how: str
) -> DataFrame:
    """Return rows whose ``keys`` are (``left_semi``) or are not (``left_anti``) in ``lookup``.

    ``lookup`` is a materialized table. Each input row is packed into a struct so its column names
    cannot collide with the join columns.
    """
    keyed = docs.select(*keys, F.struct("*")).toDF(*lookup.columns, "row")
    return lookup_join(keyed, lookup, lookup.columns, how).select("row.*")


def _with_surrogate_ids(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a ``doc_id`` that distinguishes rows with equal ``given_id`` but different ``columns``.

    One variant keeps the original id; the others get a hash-based surrogate above the normal id
    range. The duplicate check scans only the ids, so no text is read when they are all unique.
    """
    dup_ids = materialize(
        df.groupBy("given_id").count().filter("count > 1"), "repeated-ids"
    )
    if dup_ids.isEmpty():
        return df.withColumn("doc_id", F.col("given_id"))
    row_hash = F.xxhash64("given_id", *columns, *map(F.isnull, columns))
    dup_groups = lookup_join(df, dup_ids, ["given_id"], uses="count").groupBy(
        "given_id", "count"
    )
    min_hashes = materialize(
        dup_groups.agg(F.min(row_hash).alias("holder")), "id-holders"
    )
    surrogate_id = F.shiftrightunsigned(row_hash, 2) + _MIN_SURROGATE_ID
    return lookup_join(df, min_hashes, ["given_id"], "left", uses="count").withColumn(
        "doc_id",
        F.when(row_hash != F.col("holder"), surrogate_id).otherwise(F.col("given_id")),
    )


def drop_rejected(
    docs: DataFrame, columns: Sequence[str], reject_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Drop the rows whose ``doc_id`` is returned by ``reject_fn``, preserving all columns.

    ``reject_fn`` receives the ``columns`` to evaluate, the original id as ``given_id``, and a
    ``doc_id`` that disambiguates distinct rows with duplicate or null ids. This prevents a row from
    being dropped just because it shares an id with a rejected row.
    """
    given_id = F.col("doc_id").cast("long").alias("given_id")
    df = _with_surrogate_ids(
        docs.select(given_id, *columns, F.struct("*").alias("row")), columns
    )
    rejected_ids = (
        reject_fn(df.select("doc_id", "given_id", *columns)).select("doc_id").distinct()
    )
    filtered = lookup_join(
        df, materialize(rejected_ids, "rejected"), ["doc_id"], "left_anti"
    )
    return filtered.select("row.*")
