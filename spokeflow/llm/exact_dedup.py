"""Exact deduplication by deterministic block naming, using only DataFrame operations.

Texts are split into fixed-size blocks, which are sorted to assign each distinct block a unique
integer id (its ``name``). Adjacent ids are then paired and the pairs assigned ids in the same way,
until a single id represents each text (Karp, Miller and Rosenberg, "Rapid identification of
repeated patterns in strings, trees and arrays", 1972). Hashes only determine which task sorts a
value, so a collision can never merge two texts. The texts are shuffled once; each later level
shuffles only integers, and half as many as the previous level.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.llm.selection import filter_by_keys
from spokeflow.operators.skew import (
    find_hot_keys,
    lookup_join,
    salt_count,
    shuffle_partition_count,
)
from spokeflow.sources.scratch import Workspace, materialize, workspace

BLOCK_BYTES = 1024
WHITESPACE = " \t\n\x0b\x0c\r"

_BUCKETS_PER_TASK = 64
_HOT_BLOCK_SAMPLING = 16
# ``variant`` distinguishes different texts that share a ``doc_id``.
_DOCUMENT_COLUMNS = ("doc_id", "variant", "n_chars", "n_blocks")


def remove_whitespace(text: str = "text") -> Column:
    """Remove ASCII whitespace and return UTF-8 bytes for comparison. Null is treated as empty."""
    non_null_text = F.coalesce(text, F.lit(""))
    return reduce(F.replace, map(F.lit, WHITESPACE), non_null_text).cast("binary")


def row_key() -> list[Column]:
    """Return the join key (``doc_id``, ``variant``) for a document's deduplication result."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("variant"),
    ]


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Explode each text into one ``value`` row per block. An empty text has one empty block."""
    n_chars = F.coalesce(F.length("text"), F.lit(0)).alias("n_chars")
    texts_df = docs.select(*row_key(), n_chars, remove_whitespace().alias("bytes"))
    n_blocks = F.expr(
        f"greatest(1, (length(bytes) + {block_bytes - 1}L) div {block_bytes})"
    )
    split_expr = f"transform(sequence(0, n_blocks - 1), i -> substr(whole, i * {block_bytes} + 1, {block_bytes}))"
    # Each read of a binary column copies it. Count blocks before exploding and slice them from a
    # lambda variable; otherwise the cost is quadratic in the text length.
    blocks_expr = f"transform(array(bytes), whole -> {split_expr})[0]"
    return texts_df.withColumn("n_blocks", n_blocks).selectExpr(
        *_DOCUMENT_COLUMNS,
        "1L AS repeats",
        f"posexplode({blocks_expr}) AS (place, value)",
    )


def _build_hot_block_predicate(docs: DataFrame, block_bytes: int) -> Column | None:
    """Build a predicate for hot blocks. It only mitigates skew, so a sampled estimate is enough."""
    sample_df = docs.sample(1 / _HOT_BLOCK_SAMPLING, seed=0)
    weighted_df = _split_into_blocks(sample_df, block_bytes).withColumn(
        "weight", F.lit(_HOT_BLOCK_SAMPLING)
    )
    return find_hot_keys(weighted_df, ["value"], "weight")


def _assign_value_ids(
    values_df: DataFrame, has_hot_keys: bool, scratch: Workspace
) -> DataFrame:
    """Replace ``value`` with an integer id, ``name``, that is unique to each distinct value.

    Values are hashed into buckets, and ids are derived from the bucket and the rank within it. A
    ``hot`` value is salted across buckets; one representative row per bucket (``witness``) is then
    used to resolve its ids to the smallest one.
    """
    spark = values_df.sparkSession
    n_buckets = _BUCKETS_PER_TASK * shuffle_partition_count(spark)
    salt = F.when(
        F.col("hot"), F.pmod(F.xxhash64("doc_id", "place"), F.lit(salt_count(spark)))
    )
    bucketed_df = values_df.withColumn(
        "lane", F.pmod(F.xxhash64("value", salt), F.lit(n_buckets))
    )
    bucket_window = Window.partitionBy("lane").orderBy("value")
    is_first_occurrence = F.rank().over(bucket_window) == F.row_number().over(
        bucket_window
    )
    ranked_df = bucketed_df.withColumns(
        {
            "name": F.dense_rank().over(bucket_window).cast("long") * n_buckets
            + F.col("lane"),
            "witness": F.when(F.col("hot") & is_first_occurrence, F.col("value")),
        }
    )
    ids_df = scratch.store(ranked_df.drop("value", "lane"), "names")
    if not has_hot_keys:
        return ids_df.drop("witness")
    representatives_df = ids_df.filter("witness IS NOT NULL")
    canonical_ids_df = representatives_df.selectExpr(
        "name", "min(name) OVER (PARTITION BY witness) AS agreed"
    )
    joined_df = ids_df.drop("witness").join(canonical_ids_df, "name", "left")
    return joined_df.withColumn("name", F.coalesce("agreed", "name")).drop("agreed")


def _pair_adjacent_blocks(ids_df: DataFrame) -> DataFrame:
    """Pair each block at an even position with the next. A pair is hot only if both blocks are."""
    left, right = (f"max(if(place % 2 = {parity}, name, -1))" for parity in (0, 1))
    pairs_df = ids_df.groupBy(*_DOCUMENT_COLUMNS, F.expr("place div 2 AS pair")).agg(
        F.expr(f"named_struct('left', {left}, 'right', {right}) AS value"),
        F.expr("sum(if(place % 2 = 0, repeats, 0)) AS repeats"),
        F.bool_and("hot").alias("hot"),
    )
    return pairs_df.withColumnRenamed("pair", "place")


def assign_text_ids(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Assign each document an ``identity`` that uniquely identifies its text, ignoring whitespace.

    Identities are only comparable within a single call. Rows with the same id and text collapse
    into one document and are counted in its ``repeats``.
    """
    if block_bytes < 1:
        raise ValueError(f"block_bytes must be positive, not {block_bytes}")
    docs = docs.select("doc_id", "text")
    is_hot = _build_hot_block_predicate(docs, block_bytes)
    has_hot_keys = is_hot is not None
    with workspace(docs.sparkSession, "block-names") as scratch:
        blocks_df = _split_into_blocks(docs, block_bytes).withColumn(
            "hot", is_hot if has_hot_keys else F.lit(False)
        )
        ids_df = _assign_value_ids(blocks_df, has_hot_keys, scratch)
        max_blocks = ids_df.agg(F.max("n_blocks")).first()[0] or 1
        root_dfs, blocks_per_id = [ids_df.filter("n_blocks = 1")], 1
        while blocks_per_id < max_blocks:
            ids_df = _assign_value_ids(
                _pair_adjacent_blocks(ids_df.filter(f"n_blocks > {blocks_per_id}")),
                has_hot_keys,
                scratch,
            )
            blocks_per_id *= 2
            root_dfs.append(ids_df.filter(f"n_blocks <= {blocks_per_id}"))
        # Ids from different levels can collide, so include n_blocks, which determines the level.
        identity = F.struct("n_blocks", "name").alias("identity")
        all_roots_df = reduce(DataFrame.unionByName, root_dfs)
        roots_by_doc = all_roots_df.groupBy("doc_id", "variant", "n_chars", identity)
        return materialize(
            roots_by_doc.agg(F.sum("repeats").alias("repeats")), "identities"
        )


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group exact duplicates and flag the document to keep from each group.

    Returns ``doc_id``, ``variant``, ``repeats``, ``keep_id``, ``group_size`` and ``kept`` for each
    document. Texts are compared ignoring ASCII whitespace; null, empty and blank texts form one
    group. Each group keeps the text with the most code points, breaking ties by smallest id, nulls
    last. Rows with the same id and text are reported once but all count towards ``group_size``.
    Different texts with the same id are evaluated separately. There is no limit on text length.
    """
    identities_df = assign_text_ids(docs, block_bytes)
    sort_key = (
        "struct(-n_chars AS shortness, doc_id IS NULL AS unnamed, doc_id, variant)"
    )
    groups_df = identities_df.groupBy("identity").agg(
        F.expr(f"min({sort_key}) AS best"), F.sum("repeats").alias("group_size")
    )
    duplicate_groups_df = materialize(groups_df.filter("group_size > 1"), "copies")
    return lookup_join(
        identities_df, duplicate_groups_df, ["identity"], "left", uses="group_size"
    ).selectExpr(
        "doc_id",
        "variant",
        "repeats",
        "if(best IS NULL, doc_id, best.doc_id) AS keep_id",
        "coalesce(group_size, 1L) AS group_size",
        "best IS NULL OR (best.doc_id <=> doc_id AND best.variant = variant) AS kept",
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Keep one row of ``docs`` per :func:`exact_duplicates` group, preserving all columns."""
    duplicates_df = exact_duplicates(docs, block_bytes).filter(
        "NOT kept OR repeats > 1"
    )
    affected_df = materialize(
        duplicates_df.select("doc_id", "variant", "kept"), "affected"
    )
    unaffected_df = filter_by_keys(
        docs, row_key(), affected_df.drop("kept"), "left_anti"
    )
    repeated_keys_df = affected_df.filter("kept").drop("kept")
    if repeated_keys_df.isEmpty():
        return unaffected_df
    repeated_rows_df = filter_by_keys(docs, row_key(), repeated_keys_df, "left_semi")
    row = F.struct("*")
    deduplicated_df = repeated_rows_df.groupBy(*row_key()).agg(
        F.min_by(row, F.to_json(row)).alias("row")
    )
    return unaffected_df.union(deduplicated_df.select("row.*"))
