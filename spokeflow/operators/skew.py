"""Hot key detection and skew-tolerant joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from spokeflow.functions.names import quoted

BROADCAST_SETTING = "spark.spokeflow.maxBroadcastBytes"
HOT_KEY_SETTING = "spark.spokeflow.hotKeyRows"
DEFAULT_BROADCAST_BYTES = 16 * 1024**2

MIN_HOT_KEY_ROWS = 500
MAX_HOT_KEYS = 2_000
MAX_SALTS = 8_192
_ROW_OVERHEAD_BYTES = 32


def _payload_bytes(field: StructField) -> str:
    name = quoted(field.name)
    if isinstance(field.dataType, StringType | BinaryType):
        return f"8 + coalesce(octet_length({name}), 0)"
    if isinstance(field.dataType, ArrayType | MapType):
        return f"8 + coalesce(8 * size({name}) + octet_length(to_json({name})), 0)"
    if isinstance(field.dataType, StructType):
        return f"{8 + 8 * len(field.dataType)} + coalesce(octet_length(to_json({name})), 0)"
    return "8"


def _broadcast_limit(spark: SparkSession) -> int:
    """Return ``BROADCAST_SETTING`` if set, else the default (-1 if auto-broadcast is disabled)."""
    broadcast_disabled = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    default = -1 if broadcast_disabled else DEFAULT_BROADCAST_BYTES
    return int(spark.conf.get(BROADCAST_SETTING, str(default)))


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to check whether its uncompressed size is within the broadcast limit."""
    limit = _broadcast_limit(df.sparkSession)
    row_bytes = " + ".join([f"{_ROW_OVERHEAD_BYTES}L", *map(_payload_bytes, df.schema)])
    return (
        limit >= 0
        and df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0] <= limit
    )


def shuffle_partition_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salt_count(spark: SparkSession) -> int:
    """Return the number of salt values per hot key."""
    return min(4 * shuffle_partition_count(spark), MAX_SALTS)


def hot_key_threshold(spark: SparkSession, total_rows: int = 0) -> int:
    """Return the row count above which a key is hot.

    Unless ``HOT_KEY_SETTING`` is set, this is the average row count per shuffle partition, with a
    minimum of ``MIN_HOT_KEY_ROWS``.
    """
    default = max(MIN_HOT_KEY_ROWS, total_rows // shuffle_partition_count(spark))
    return int(spark.conf.get(HOT_KEY_SETTING, str(default)))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], weight_col: str | None = None
) -> Column | None:
    """Return a predicate that matches hot keys, or ``None`` if there are none.

    For sampled or aggregated input, ``weight_col`` holds the number of rows each row represents.
    The predicate embeds the hashes of at most ``MAX_HOT_KEYS`` keys. Any other key is within the
    threshold or has less than ``1 / MAX_HOT_KEYS`` of the rows, and is not split across tasks.
    """
    spark = df.sparkSession
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    row_count = (F.sum(weight_col) if weight_col else F.count("*")).alias("size")
    key_counts = df.groupBy(F.expr(f"{key_hash} AS key_hash")).agg(row_count)
    candidates = key_counts.filter(F.col("size") > hot_key_threshold(spark))
    top_keys = candidates.orderBy(F.desc("size"), "key_hash").take(MAX_HOT_KEYS)
    if not top_keys:
        return None
    threshold = hot_key_threshold(spark, df.agg(row_count).first().size)
    hot_hashes = ", ".join(
        f"{key.key_hash}L" for key in top_keys if key.size > threshold
    )
    return F.expr(f"{key_hash} IN ({hot_hashes})") if hot_hashes else None


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on columns of the same name, treating null keys as equal, as ``groupBy`` does."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(right_keys[key])}" for key in keys
    )
    joined = left.join(right.withColumnsRenamed(right_keys), F.expr(condition), how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, right_keys[key]) for key in keys}
        )
    return joined.drop(*right_keys.values())


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    is_hot: Column | None,
    how: str = "inner",
    unique: str | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting keys that match ``is_hot`` to spread them across tasks."""
    if is_hot is None:
        return null_safe_join(facts, lookup, keys, how)
    num_salts = F.when(is_hot, salt_count(facts.sparkSession)).otherwise(1)
    # Salting by input partition rather than by content also spreads exact duplicates.
    salt_source = F.xxhash64(unique) if unique else F.spark_partition_id()
    salted_facts = facts.withColumn("_salt", F.pmod(salt_source, num_salts).cast("int"))
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return null_safe_join(salted_facts, salted_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    uses: str | None = None,
    unique: str | None = None,
) -> DataFrame:
    """Join a large, possibly skewed fact table to a lookup table with few rows per key.

    A lookup within the size limit is broadcast, which avoids shuffling the facts. A larger one
    uses a shuffle join with hot keys salted. The size check scans the lookup, so pass a stored or
    materialized table. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    ``uses`` optionally names a lookup column of fact counts per key, to avoid recounting them.
    ``unique`` optionally names a column that identifies fact rows, for finer-grained salting.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined with how={how!r}")
    if fits_broadcast(lookup):
        return null_safe_join(facts, F.broadcast(lookup), keys, how)
    is_hot = find_hot_keys(lookup, keys, uses) if uses else find_hot_keys(facts, keys)
    return salted_join(facts, lookup, keys, is_hot, how, unique)
