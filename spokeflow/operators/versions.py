"""Deduplication and version resolution for duplicate and corrected trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.names import quoted
from spokeflow.schemas import TRIP_KEY
from spokeflow.sources.scratch import materialize

# Sort columns for versions of the same trip; greater values are newer.
VERSION_ORDER = ("received_at", "arrival_id")
HAS_TRIP_KEY = " AND ".join(f"{name} IS NOT NULL" for name in TRIP_KEY)
FINGERPRINT = ("long_hash", "short_hash")


def count_copies(df: DataFrame) -> DataFrame:
    """Return distinct rows with their count in ``copies``. Nulls compare equal, as do NaNs."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def with_fingerprint(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the ``FINGERPRINT`` columns, a 96-bit hash to shuffle instead of the full content."""
    quoted_cols = [quoted(name) for name in columns]
    # Spark's hash functions skip nulls, so hash each column's null flag as well.
    hash_args = ", ".join([*quoted_cols, *(f"isnull({name})" for name in quoted_cols)])
    hashes = (F.expr(f"{hash_func}({hash_args})") for hash_func in ("xxhash64", "hash"))
    return df.withColumns(dict(zip(FINGERPRINT, hashes, strict=True)))


def trip_keys(df: DataFrame) -> DataFrame:
    """Return the distinct trip keys with no null fields, materialized for lookup joins."""
    return materialize(
        df.filter(HAS_TRIP_KEY).select(*TRIP_KEY).distinct(), "trip-keys"
    )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] = TRIP_KEY,
    order_by: Sequence[str] = VERSION_ORDER,
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    Uses an aggregate rather than a ranking window, so each task shuffles one row per key regardless
    of how many versions the key has.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_cols)).alias("latest")
    )
    return latest.select(*keys, "latest.*").select(*df.columns)
