"""Near-duplicate detection by min-max hashing.

Each permutation of the shingle hashes yields two signature values, its minimum and its maximum
(Ji, Li, Yan, Tian and Zhang, "Min-max hash for Jaccard similarity", 2013). Each value matches
between two sets with probability equal to their Jaccard similarity. The two values are sampled
without replacement, so the estimate is unbiased and has lower variance than plain MinHash with
twice as many permutations.

Documents that match on a signature band share an LSH bucket. Only the connected components are
needed, so a bucket is never expanded into all its pairs:

1. Identical shingle sets are deduplicated to one representative.
2. Each bucket's pivot is compared with its members, which resolves a duplicate cluster of any size.
3. Buckets that still span several components are split into tiles. In each tile, members outside
   the largest component are compared with the others by signature, and candidates are verified.

Full sets are compared one shard at a time. A shard (the ``shelf`` column) holds a few hundred
documents that share a pivot, and a probe document is compared with all of them in one index lookup.
Candidate pairs are therefore never materialized as rows, and redundant edges are not emitted.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.batches import map_batches
from spokeflow.llm.selection import drop_rejected
from spokeflow.llm.words import (
    NON_BLANK,
    Words,
    to_list_array,
    to_binary_array,
    slice_by_size,
    chunks,
    flatten_binary_array,
    encoded_texts,
    fold_hashes,
    gram_hashes,
    sizes_to_offsets,
    concat_ranges,
)
from spokeflow.operators.graph import connected_components
from spokeflow.operators.skew import find_hot_keys, lookup_join, salted_join
from spokeflow.sources.scratch import Workspace, materialize, workspace

TILE_MEMBERS = 512
SHELF_DOCUMENTS = 128
SHARD_SHINGLES = 500_000

_EDGES_PER_BATCH = 10_000
_SAFETY_DEVIATIONS = 5
_SHINGLES_IN_CACHE = 65_536
_SHINGLE_SET_COLUMNS = ("doc_id", "shingles")
_TILE_FIELDS = ("doc_id", "component_id", "shelf", "is_main", "block", "opposite")


@dataclass(frozen=True)
class MinMaxHash:
    """Min-max hashing scheme. By default, 1 in 10 million pairs at 75% similarity share no band."""

    shingle_words: int = 5
    threshold_percent: int = 75
    permutations: int = 150
    band_values: int = 5
    seed: int = 0

    def __post_init__(self):
        if min(self.shingle_words, self.permutations, self.band_values) < 1:
            raise ValueError(
                "shingle_words, permutations and band_values must be positive"
            )
        if self.permutations % self.band_values:
            raise ValueError("permutations must be a multiple of band_values")
        if not 0 < self.threshold_percent <= 100:
            raise ValueError("threshold_percent must be from 1 to 100")

    @property
    def values(self) -> int:
        return 2 * self.permutations

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching signature values for a pair to be worth verifying."""
        threshold = self.threshold_percent / 100
        stddev = math.sqrt(self.values * threshold * (1 - threshold))
        return max(1, math.floor(self.values * threshold - _SAFETY_DEVIATIONS * stddev))

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with the given Jaccard similarity share no band."""
        return (1 - similarity**self.band_values) ** (self.values // self.band_values)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes and the per-text offsets."""
        words = Words(texts, NON_BLANK)
        hashes = words.hashes()
        ngrams, offsets = gram_hashes(hashes, words.bounds, self.shingle_words)
        sets = []
        for row, count in enumerate(words.counts):
            if 0 < count < self.shingle_words:
                shingles = fold_hashes(
                    hashes[words.bounds[row] : words.bounds[row + 1], None]
                )
            else:
                shingles = np.sort(ngrams[offsets[row] : offsets[row + 1]])
            sets.append(
                np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )
            )
        return np.concatenate(sets), sizes_to_offsets(
            [len(shingles) for shingles in sets]
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's minima under all permutations, then its maxima, or zeros if empty."""
        factors, shifts = np.random.RandomState(self.seed).randint(
            2**32, size=(2, self.permutations), dtype=np.uint32
        )
        sizes = np.diff(offsets)
        non_empty_rows = np.flatnonzero(sizes)
        extrema = np.zeros((2, self.permutations, len(sizes)), np.uint32)
        for chunk in slice_by_size(sizes[non_empty_rows], _SHINGLES_IN_CACHE):
            rows = non_empty_rows[chunk]
            keys = shingles[offsets[rows[0]] : offsets[rows[-1] + 1]].astype(np.uint32)
            starts = offsets[rows] - offsets[rows[0]]
            for i, (factor, shift) in enumerate(zip(factors | 1, shifts, strict=True)):
                permuted = keys * factor + shift
                extrema[0, i, rows] = np.minimum.reduceat(permuted, starts)
                extrema[1, i, rows] = np.maximum.reduceat(permuted, starts)
        return np.ascontiguousarray(extrema.reshape(self.values, -1).T)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band. A band has only minima or only maxima, so its values are independent."""
        bands = signatures.reshape(len(signatures), -1, self.band_values)
        band_ids = np.broadcast_to(np.arange(1, bands.shape[1] + 1), bands.shape[:2])
        return fold_hashes([band_ids, *bands.transpose(2, 0, 1)]).view(np.int64)


def compute_signatures(docs: DataFrame, scheme: MinMaxHash = MinMaxHash()) -> DataFrame:
    """Compute ``n_shingles``, a shingle set ``digest``, ``buckets`` and a ``sketch`` for each row.

    The sketch holds the lowest byte of each signature value.
    """

    def hash_batches(batches):
        for chunk in chunks(batches):
            shingles, offsets = scheme.shingle_sets(chunk["text"])
            signatures = scheme.signatures(shingles, offsets)
            buckets = scheme.buckets(signatures)
            rows = np.arange(len(offsets))
            shingle_sets = np.split(shingles, offsets[1:-1])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "digest": [
                        hashlib.sha256(hashes).digest() for hashes in shingle_sets
                    ],
                    "buckets": to_list_array(buckets.ravel(), rows * buckets.shape[1]),
                    "sketch": to_binary_array(
                        signatures.astype(np.uint8).ravel(), rows * scheme.values
                    ),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>, sketch binary"
    return map_batches(encoded_texts(docs), hash_batches, schema)


def _build_shingle_sets(texts: DataFrame, scheme: MinMaxHash) -> DataFrame:
    def shingle_batches(batches):
        for chunk in chunks(batches):
            shingle_sets = to_binary_array(*scheme.shingle_sets(chunk["text"]))
            yield chunk.select(["doc_id", "shelf"]).append_column(
                "shingles", shingle_sets
            )

    return map_batches(
        texts, shingle_batches, "doc_id long, shelf long, shingles binary"
    )


class _ShingleIndex:
    """An inverted index that intersects a probe with all shingle sets of a shard in one lookup."""

    def __init__(self, documents: Iterable[tuple[int, np.ndarray]]):
        ids, shingle_sets = zip(*documents, strict=True)
        self._ids = np.array(ids)
        self._sizes = np.array([len(hashes) for hashes in shingle_sets])
        self._groups = np.arange(len(ids))
        shingles = np.concatenate(shingle_sets)
        order = np.argsort(shingles)
        self._shingles, self._owners = (
            shingles[order],
            np.repeat(self._groups, self._sizes)[order],
        )

    def link(self, probe: np.ndarray, threshold_percent: int) -> list[int]:
        """Return one document id per connected group that matches ``probe``, merging the groups."""
        first, last = (
            np.searchsorted(self._shingles, probe, side) for side in ("left", "right")
        )
        overlap = np.bincount(
            self._owners[concat_ranges(first, last - first)], minlength=len(self._ids)
        )
        union = self._sizes + len(probe) - overlap
        groups = np.unique(
            self._groups[(100 * overlap >= threshold_percent * union) & (overlap > 0)]
        )
        if len(groups) > 1:
            self._groups[np.isin(self._groups, groups)] = groups[0]
        return self._ids[groups].tolist()


def _verify_candidates(
    probes: DataFrame, shingle_sets: DataFrame, threshold_percent: int, work: Workspace
) -> DataFrame:
    """Return edges connecting each probe (``doc_id``, ``shelf``) to its matches in that shard."""

    def generate_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        rows = (
            (
                (replica_id, is_probe),
                (doc_id, np.frombuffer(shingles.as_py(), np.uint64)),
            )
            for batch in batches
            for replica_id, is_probe, doc_id, shingles in zip(
                *(column.to_pylist() for column in batch.columns[:3]),
                batch[3],
                strict=True,
            )
        )
        for (_, is_probe), group in groupby(rows, itemgetter(0)):
            if not is_probe:
                index = _ShingleIndex(map(itemgetter(1), group))
                continue
            for _, (doc_id, shingles) in group:
                yield from (
                    (doc_id, x)
                    for x in index.link(shingles, threshold_percent)
                    if x != doc_id
                )

    def verify_batches(batches):
        for edges in batched(generate_edges(batches), _EDGES_PER_BATCH):
            yield pa.record_batch(list(np.array(edges).T), ["src", "dst"])

    probes = work.store(probes.distinct(), "probes")
    probe_counts = work.store(probes.groupBy("doc_id").count(), "probing")
    probe_sets = lookup_join(
        shingle_sets.drop("shelf"), probe_counts, ["doc_id"], "left_semi"
    )
    probes_with_sets = salted_join(
        probes, probe_sets, ["doc_id"], find_hot_keys(probe_counts, ["doc_id"], "count")
    )
    # Replicate hot shards so that each replica handles a bounded number of probes.
    replica_counts = probes.groupBy("shelf").agg(
        F.count("*").alias("n"),
        F.ceil(F.count("*") / SHELF_DOCUMENTS).alias("sittings"),
    )
    replica_counts = work.store(replica_counts, "sittings")
    index_rows = lookup_join(shingle_sets, replica_counts, ["shelf"]).selectExpr(
        "shelf",
        "explode(sequence(0, sittings - 1)) AS turn",
        "false AS is_probe",
        *_SHINGLE_SET_COLUMNS,
    )
    probe_rows = lookup_join(
        probes_with_sets, replica_counts, ["shelf"], uses="n"
    ).selectExpr(
        "shelf",
        "pmod(xxhash64(shelf, doc_id), sittings)",
        "true",
        *_SHINGLE_SET_COLUMNS,
    )
    rows = index_rows.union(probe_rows).selectExpr(
        "xxhash64(shelf, turn) AS sitting", "is_probe", *_SHINGLE_SET_COLUMNS
    )
    sorted_rows = rows.repartition("sitting").sortWithinPartitions(
        "sitting", "is_probe"
    )
    return work.store(
        map_batches(sorted_rows, verify_batches, "src long, dst long"), "links"
    )


def _bucket_members(distinct_sets: DataFrame, work: Workspace) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and the bucket's ``pivot`` for buckets with multiple sets."""
    entries = distinct_sets.select("doc_id", F.explode("buckets").alias("bucket"))
    sizes = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("n")
    )
    shared_buckets = work.store(sizes.filter("n > 1"), "buckets")
    return work.store(
        lookup_join(entries, shared_buckets, ["bucket"], uses="n").drop("n"), "members"
    )


def _assign_shards(
    members: DataFrame, signatures: DataFrame, work: Workspace
) -> DataFrame:
    """Return each member's shard and ``sketch``. Members of a shard share their smallest pivot."""
    doc_pivots = members.groupBy("doc_id").agg(F.min("pivot").alias("pivot"))
    doc_pivots = work.store(
        doc_pivots.join(signatures.select("doc_id", "n_shingles", "sketch"), "doc_id"),
        "homes",
    )
    n_shards = F.greatest(
        F.count("*") / SHELF_DOCUMENTS, F.sum("n_shingles") / SHARD_SHINGLES
    )
    sizes = doc_pivots.groupBy("pivot").agg(
        F.ceil(n_shards).alias("shelves"), F.count("*").alias("n")
    )
    with_shard_counts = lookup_join(
        doc_pivots,
        work.store(sizes.filter("shelves > 1"), "sizes"),
        ["pivot"],
        "left",
        "n",
    )
    shard = F.xxhash64("pivot", F.pmod(F.xxhash64("doc_id"), "shelves"))
    return work.store(
        with_shard_counts.select("doc_id", shard.alias("shelf"), "sketch"), "shelves"
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = lookup_join(df, components, ["doc_id"], "left")
    return labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _find_unresolved_members(
    members: DataFrame, components: DataFrame, work: Workspace
) -> DataFrame:
    """Return the members of multi-component buckets, with the largest component as ``main``."""
    labelled = _with_component(members.select("bucket", "doc_id"), components)
    component_sizes = labelled.groupBy("bucket", "component_id").agg(
        F.count("*").alias("size")
    )
    buckets = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("size", "component_id")).alias("main"), F.sum("size").alias("n")
    )
    unresolved_buckets = work.store(buckets.filter("main.size < n"), "buckets")
    return lookup_join(labelled, unresolved_buckets, ["bucket"], uses="n")


def _build_tiles(members: DataFrame, tile_members: int) -> DataFrame:
    """Split each bucket into bounded-size tiles that cover all its cross-component pairs.

    The main component's blocks come last and are not paired with each other, so the cost of a large
    duplicate cluster with a few outliers is linear in its size.
    """
    n_other_blocks = F.ceil((F.col("n") - F.col("main.size")) / tile_members)
    n_main_blocks = F.ceil(F.col("main.size") / tile_members)
    is_main = F.col("component_id") == F.col("main.component_id")
    doc_hash = F.xxhash64("doc_id")
    block = F.when(is_main, n_other_blocks + F.pmod(doc_hash, n_main_blocks)).otherwise(
        F.pmod(doc_hash, n_other_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_main, n_other_blocks).otherwise(n_other_blocks + n_main_blocks) - 1,
    )
    assignments = members.withColumns(
        {"is_main": is_main, "block": block, "opposite": F.explode(paired_blocks)}
    )
    tiles = assignments.groupBy(
        "bucket", F.least("block", "opposite"), F.greatest("block", "opposite")
    )
    member = F.struct(*_TILE_FIELDS, "sketch")
    return tiles.agg(F.collect_list(member).alias("members")).select("members")


def _find_candidate_shards(tiles: DataFrame, scheme: MinMaxHash) -> DataFrame:
    """Find the shards that contain a candidate match for each member outside the main component."""

    def generate_candidates(batches):
        for batch in batches:
            members = batch["members"].flatten()
            ids, components, shards, is_main, blocks, paired_blocks = (
                np.asarray(members.field(name)) for name in _TILE_FIELDS
            )
            sketches = np.frombuffer(
                flatten_binary_array(members.field("sketch"))[0], np.uint8
            )
            sketches = sketches.reshape(-1, scheme.values)
            offsets = sizes_to_offsets(batch["members"].value_lengths().to_numpy())
            candidates = set()
            for tile in map(slice, offsets, offsets[1:]):
                for row in tile.start + np.flatnonzero(~is_main[tile]):
                    should_compare = components[tile] != components[row]
                    should_compare &= blocks[tile] == paired_blocks[row]
                    should_compare &= is_main[tile] | (ids[tile] < ids[row])
                    other_rows = tile.start + np.flatnonzero(should_compare)
                    n_matches = (sketches[other_rows] == sketches[row]).sum(
                        axis=1, dtype=np.int32
                    )
                    candidate_shards = shards[
                        other_rows[n_matches >= scheme.least_agreement]
                    ]
                    candidates.update(
                        (ids[row], shard) for shard in set(candidate_shards.tolist())
                    )
            if candidates:
                yield pa.record_batch(
                    list(np.array(list(candidates)).T), ["doc_id", "shelf"]
                )

    return map_batches(tiles, generate_candidates, "doc_id long, shelf long")


def _merge_components(
    components: DataFrame, edges: DataFrame, work: Workspace
) -> DataFrame:
    """Recompute the connected components (``doc_id``, ``component_id``) after adding ``edges``."""
    merged = connected_components(edges.union(components))
    return work.store(merged.selectExpr("node AS doc_id", "component_id"), "components")


def near_duplicates(
    docs: DataFrame, scheme: MinMaxHash = MinMaxHash(), tile_members: int = TILE_MEMBERS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Words are runs of non-whitespace characters, with A-Z lowercased. A text's shingle set holds all
    its distinct shingles, regardless of length; a text shorter than one shingle counts as a single
    shingle. Two documents are connected if the Jaccard similarity of their full sets is at or above
    the threshold. ``component_id`` is the smallest id in the connected component, and that document
    is kept. Null and blank texts have empty sets; like rows with a null id, they match nothing and
    are kept. Rows with the same id belong to the same component.
    """
    with workspace(docs.sparkSession, "near-duplicates") as work:
        signatures = work.store(compute_signatures(docs, scheme), "signatures")
        eligible = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        digest_groups = eligible.groupBy("digest").agg(
            F.min("doc_id").alias("component_id"), F.count("*").alias("n")
        )
        duplicate_groups = work.store(digest_groups.filter("n > 1"), "classes")
        duplicates = lookup_join(
            eligible.select("doc_id", "digest"), duplicate_groups, ["digest"], uses="n"
        )
        duplicates = work.store(
            duplicates.filter("doc_id != component_id").distinct(), "copies"
        )
        distinct_sets = lookup_join(
            eligible, duplicates, ["doc_id", "digest"], "left_anti"
        )

        members = _bucket_members(distinct_sets, work)
        shards = _assign_shards(members, eligible, work)
        doc_shards = work.store(shards.select("doc_id", "shelf").distinct(), "places")
        texts = lookup_join(encoded_texts(docs), doc_shards, ["doc_id"])
        shingle_sets = work.store(_build_shingle_sets(texts, scheme), "sets")
        pivots = members.filter("pivot != doc_id").join(doc_shards, "doc_id")
        probes = pivots.selectExpr("pivot AS doc_id", "shelf")
        edges = _verify_candidates(probes, shingle_sets, scheme.threshold_percent, work)
        components = _merge_components(
            duplicates.select("doc_id", "component_id"), edges, work
        )

        tiles = _build_tiles(
            _find_unresolved_members(members, components, work).join(shards, "doc_id"),
            tile_members,
        )
        edges = _verify_candidates(
            _find_candidate_shards(tiles, scheme),
            shingle_sets,
            scheme.threshold_percent,
            work,
        )
        if not edges.isEmpty():
            components = _merge_components(components, edges, work)

        labelled = _with_component(
            signatures.select("doc_id", "n_shingles"), components
        )
        return materialize(
            labelled.withColumn("kept", F.expr("doc_id <=> component_id")), "near"
        )


def drop_near_duplicates(
    docs: DataFrame, scheme: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return the rows of ``docs`` that ``near_duplicates`` keeps, with all their columns.

    Different texts with the same id are treated as separate documents. One of them is ranked by
    that id, and the others rank after all ids below 2**62.
    """

    def find_duplicates(df: DataFrame) -> DataFrame:
        return near_duplicates(df.filter("given_id IS NOT NULL"), scheme).filter(
            "NOT kept"
        )

    return drop_rejected(docs, ["text"], find_duplicates)
