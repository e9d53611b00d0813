"""Exact-size stratified sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.operators.skew import lookup_join
from spokeflow.operators.versions import FINGERPRINT, count_copies, with_fingerprint
from spokeflow.sources.scratch import materialize

_COPIES_PER_CHUNK = 10_000
_BUCKETS = 2_048


def _explode_copies(counts: DataFrame) -> DataFrame:
    """Invert :func:`count_copies`, adding ``copy_no``. Large groups are split across tasks."""
    chunk_size = _COPIES_PER_CHUNK
    num_partitions = counts.sparkSession.sparkContext.defaultParallelism
    small_groups = counts.filter(f"copies <= {chunk_size}").withColumn(
        "chunk", F.lit(1).cast("bigint")
    )
    large_groups = counts.filter(f"copies > {chunk_size}").withColumn(
        "chunk", F.expr(f"explode(sequence(1, copies, {chunk_size}))")
    )
    chunks = small_groups.union(large_groups.repartition(num_partitions, "chunk"))
    copy_no = F.expr(
        f"explode(sequence(chunk, least(copies, chunk + {chunk_size - 1})))"
    )
    return chunks.withColumn("copy_no", copy_no).drop("copies", "chunk")


def _cutoffs(bucketed: DataFrame, strata: Sequence[str], one_in: int) -> DataFrame:
    """Find the bucket where each stratum reaches its quota, and how many rows to take from it."""
    stratum_window = Window.partitionBy(*strata)
    return (
        bucketed.groupBy(*strata, "bucket")
        .count()
        .withColumn("size", F.sum("count").over(stratum_window))
        .withColumn("through", F.sum("count").over(stratum_window.orderBy("bucket")))
        .withColumn("quota", F.expr(f"(size + {one_in - 1}) DIV {one_in}"))
        .filter("through >= quota AND through - count < quota")
        .selectExpr(
            *strata,
            "bucket AS last_bucket",
            "quota - (through - count) AS from_last_bucket",
            "size / quota AS sample_weight",
        )
    )


def _sample_fingerprints(
    counts: DataFrame, strata: Sequence[str], one_in: int, seed: int
) -> DataFrame:
    """Return the sampled row count (``drawn``) and ``sample_weight`` per selected fingerprint.

    Each copy gets a seeded hash (``ticket``), and the lowest hashes in each stratum are selected.
    To avoid sorting the whole stratum, a histogram locates the bucket where the quota is reached,
    and only that bucket is truncated.
    """
    # The buckets cover twice the sampling fraction. All higher hashes go to one overflow bucket,
    # which only small strata ever sample from.
    scaled_hash = (F.col("ticket") / 2.0**64 + 0.5) * (max(one_in / 2, 1) * _BUCKETS)
    bucketed = (
        _explode_copies(counts)
        .withColumn("ticket", F.xxhash64(F.lit(seed), *FINGERPRINT, "copy_no"))
        .withColumn("bucket", F.least(F.floor(scaled_hash), F.lit(_BUCKETS)))
    )
    cutoffs = materialize(_cutoffs(bucketed, strata, one_in), "cutoffs")
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*strata, "bucket").orderBy("ticket")
    )
    return (
        lookup_join(bucketed, cutoffs, strata)
        .filter("bucket <= last_bucket")
        .withColumn("place", rank_in_bucket)
        .filter("bucket < last_bucket OR place <= from_last_bucket")
        .groupBy(*FINGERPRINT, "sample_weight")
        .agg(F.count("*").alias("drawn"))
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of each stratum's ``n`` rows, adding ``sample_weight``.

    Sampling operates on fingerprints of the row content, so it is independent of input order and
    partitioning, and avoids shuffling the full input rows.
    """
    if one_in < 1:
        raise ValueError(f"one_in must be at least 1, not {one_in}")
    hashed = with_fingerprint(df, df.columns)
    counts = materialize(
        count_copies(hashed.select(*strata, *FINGERPRINT)), "fingerprints"
    )
    sample_counts = materialize(
        _sample_fingerprints(counts, strata, one_in, seed), "winners"
    )
    grouped = lookup_join(hashed, sample_counts, FINGERPRINT).groupBy(
        *df.columns, "sample_weight"
    )
    return _explode_copies(grouped.agg(F.max("drawn").alias("copies"))).drop("copy_no")
