"""A positional inverted index over a corpus, with phrase and proximity search.

The corpus is split into segments of a few megabytes of whole documents, and words are numbered
consecutively within each segment. The index is a Parquet table with one row per segment and term,
holding the term's posting list. One extra row per segment, with a null term, stores its document
offsets. Building the index needs no shuffle, and even the most frequent term's posting lists are
bounded by the segment size.

A search routes each phrase only to the segments that contain its rarest term. In each segment, the
posting lists of its terms are shifted by their offsets in the phrase and intersected, rarest first.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.llm.batches import map_batches
from spokeflow.llm.words import (
    ALPHANUMERIC,
    Words,
    to_list_array,
    to_binary_array,
    slice_by_size,
    chunks,
    flatten_binary_array,
    encoded_texts,
    sizes_to_offsets,
    concat_ranges,
)
from spokeflow.operators.skew import lookup_join
from spokeflow.sources.scratch import materialize

SEGMENT_BYTES = 4 * 1024**2
INDEX_SCHEMA = (
    "segment long, term binary, frequency long, positions binary, doc_ids array<long>"
)

_MATCH_COLUMNS = ("phrase_id", "doc_id", "first_word", "last_word")
_CANDIDATES_PER_BATCH = 500_000


def _encode_terms(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    words = Words(texts, ALPHANUMERIC)
    return words.bounds, *words.encoded()


def _sort_positions_by_term(term_ids: np.ndarray) -> np.ndarray:
    """Return all positions, sorted by term ID and then by position."""
    keys = term_ids.astype(np.int64)
    keys <<= 32
    keys |= np.arange(len(term_ids), dtype=np.uint32)
    keys.sort()
    return keys.astype(np.uint32)


def build_index(
    docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Index every word of every row, write the index to the new directory ``path``, and return it.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A null text
    has no words. A segment ends after ``segment_bytes`` or at the end of its Arrow batch, but never
    splits a text. Duplicate rows are all indexed.
    """

    def build_batch(
        segment_id: int, terms: pa.Array, positions, bounds, doc_ids: pa.Array
    ):
        return pa.record_batch(
            {
                "segment": np.full(len(terms), segment_id),
                "term": terms,
                "frequency": np.diff(bounds),
                "positions": to_binary_array(positions.astype("<u4"), bounds),
                "doc_ids": doc_ids,
            }
        )

    def index_segment(
        segment_id: int, chunk: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        doc_starts, terms, term_ids = _encode_terms(chunk["text"])
        doc_ids = to_list_array(chunk["doc_id"], np.array([0, len(chunk)]))
        metadata_bounds = sizes_to_offsets([len(doc_starts)])
        yield build_batch(
            segment_id, pa.nulls(1, pa.binary()), doc_starts, metadata_bounds, doc_ids
        )
        bounds = sizes_to_offsets(np.bincount(term_ids))
        yield build_batch(
            segment_id,
            terms,
            _sort_positions_by_term(term_ids),
            bounds,
            pa.nulls(len(terms), doc_ids.type),
        )

    def index_partition(batches):
        first_segment_id = TaskContext.get().partitionId() << 32
        for segment_id, chunk in enumerate(
            chunks(batches, segment_bytes), first_segment_id
        ):
            yield from index_segment(segment_id, chunk)

    postings = map_batches(encoded_texts(docs), index_partition, INDEX_SCHEMA)
    postings.write.option("parquet.enable.dictionary", "false").parquet(path)
    return open_index(docs.sparkSession, path)


def open_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(path)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``n_words`` for every indexed row."""

    def unpack_word_counts(batches):
        for batch in batches:
            for doc_ids, doc_starts in zip(
                batch["doc_ids"], batch["positions"], strict=True
            ):
                word_counts = np.diff(np.frombuffer(doc_starts.as_py(), "<u4")).astype(
                    np.int64
                )
                yield pa.record_batch(
                    {"doc_id": doc_ids.values, "n_words": word_counts}
                )

    metadata = index.filter("term IS NULL").select("doc_ids", "positions")
    return map_batches(metadata, unpack_word_counts, "doc_id long, n_words long")


class _Segment:
    """The posting lists that a search needs from one segment, stored as one sorted array of keys."""

    def __init__(self, rows: pa.Table):
        metadata = rows.filter(pc.is_null(rows["term"]))
        self.doc_ids = metadata["doc_ids"][0].values
        self.doc_starts = np.frombuffer(metadata["positions"][0].as_py(), "<u4").astype(
            np.int64
        )
        postings = rows.filter(pc.is_valid(rows["term"]))
        self.terms = postings["term"].combine_chunks()
        packed, byte_bounds = flatten_binary_array(
            postings["positions"].combine_chunks()
        )
        self.positions = np.frombuffer(packed, "<u4")
        self.bounds = byte_bounds // 4
        self.sizes = np.diff(self.bounds)
        # Space the key ranges far apart so that a lookup past the end of a posting list cannot match.
        keys = (
            np.repeat(np.arange(len(self.terms)), self.sizes) << 36
        ) + self.positions
        self._keys = np.concatenate([[-(2**61)], keys, [2**61]])

    def at_or_after(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._keys, (term_ids << 36) + positions)
        return self._keys.take(indices, mode="clip") - (term_ids << 36)

    def at_or_before(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._keys, (term_ids << 36) + positions, "right") - 1
        return self._keys.take(indices, mode="clip") - (term_ids << 36)

    def intersect(
        self, phrases: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase indices and starts where every term is within ``slop`` of its offset."""
        by_frequency = np.argsort(self.sizes[phrases], axis=1, kind="stable")
        rarest_terms = phrases[np.arange(len(phrases)), by_frequency[:, 0]]
        phrase_idx = np.repeat(np.arange(len(phrases)), self.sizes[rarest_terms])
        occurrences = self.positions[
            concat_ranges(self.bounds[rarest_terms], self.sizes[rarest_terms])
        ]
        starts = occurrences - by_frequency[phrase_idx, 0]
        for offsets in by_frequency.T[1:]:
            expected = starts + offsets[phrase_idx]
            nearest = self.at_or_after(
                phrases[phrase_idx, offsets[phrase_idx]], expected - slop
            )
            phrase_idx = phrase_idx[nearest <= expected + slop]
            starts = starts[nearest <= expected + slop]
        return phrase_idx, starts

    def spans(self, phrases: np.ndarray, slop: int) -> np.ndarray:
        """Return the phrase index, first and last position of each minimal match, as three rows."""
        length = phrases.shape[1]
        phrase_idx, starts = self.intersect(phrases, slop)
        if slop == 0:
            return np.stack([phrase_idx, starts, starts + length - 1])
        # Scan forward from each candidate start to the earliest end, then back to the latest start.
        phrase_idx = np.repeat(phrase_idx, slop + 1)
        starts = np.subtract.outer(starts, np.arange(slop + 1)).ravel()
        last = starts - 1
        for term_ids in phrases.T:
            last = self.at_or_after(term_ids[phrase_idx], last + 1)
            within_slop = last < starts + length + slop
            phrase_idx = phrase_idx[within_slop]
            starts = starts[within_slop]
            last = last[within_slop]
        first = last + 1
        for term_ids in phrases.T[::-1]:
            first = self.at_or_before(term_ids[phrase_idx], first - 1)
        return np.unique(np.stack([phrase_idx, first, last]), axis=1)


def _search_segment(rows: pa.Table, queries: pa.Table, slop: int) -> pa.Table:
    matches = [pa.table({name: pa.array([], pa.int64()) for name in _MATCH_COLUMNS})]
    if not len(queries):
        return matches[0]
    segment = _Segment(rows)
    terms = queries["terms"].combine_chunks()
    term_ids = (
        pc.index_in(terms.flatten(), segment.terms)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    lengths = terms.value_lengths().to_numpy()
    phrase_ids = queries["phrase_id"].to_numpy()
    for length in np.unique(lengths):
        phrases = term_ids[np.repeat(lengths == length, lengths)].reshape(-1, length)
        has_all_terms = (phrases >= 0).all(axis=1)
        phrases = phrases[has_all_terms]
        ids = phrase_ids[lengths == length][has_all_terms]
        candidate_counts = segment.sizes[phrases].min(axis=1) * (slop + 1)
        for batch_slice in slice_by_size(candidate_counts, _CANDIDATES_PER_BATCH):
            phrase_idx, first, last = segment.spans(phrases[batch_slice], slop)
            doc_idx = np.searchsorted(segment.doc_starts, first, "right") - 1
            offset = segment.doc_starts[doc_idx]
            columns = [
                ids[batch_slice][phrase_idx],
                segment.doc_ids.take(doc_idx),
                first - offset,
                last - offset,
            ]
            matches.append(
                pa.table(columns, _MATCH_COLUMNS).filter(
                    last < segment.doc_starts[doc_idx + 1]
                )
            )
    return pa.concat_tables(matches)


def search(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Return every match as ``phrase_id``, ``doc_id`` and zero-based ``first_word`` and ``last_word``.

    ``phrases`` is a materialized table with a unique ``phrase_id`` and an array of ``terms``; a null
    or empty array matches nothing. The terms must appear in order within one document, with at most
    ``slop`` intervening words in total. Matches may overlap, but none contains another.
    """
    if slop < 0:
        raise ValueError(f"slop must not be negative, not {slop}")
    phrases = phrases.select(
        F.col("phrase_id").cast("long"), F.col("terms").cast("array<binary>")
    )
    phrase_terms = phrases.select(
        "phrase_id", F.explode(F.array_distinct("terms")).alias("term")
    ).dropna()
    # The null term selects the metadata rows that list each segment's documents.
    metadata_key = index.sparkSession.range(1).select(F.lit(None).cast("binary"))
    query_terms = materialize(
        phrase_terms.select("term").union(metadata_key).distinct(), "terms"
    )
    postings = lookup_join(index, query_terms, ["term"], "left_semi")
    segment_terms = materialize(
        postings.select("segment", "term", "frequency").dropna(), "present"
    )

    term_counts = materialize(
        segment_terms.groupBy("term").agg(F.sum("frequency").alias("total")), "totals"
    )
    with_counts = lookup_join(phrase_terms, term_counts, ["term"], "left").fillna(
        0, ["total"]
    )
    rarest_terms = with_counts.groupBy("phrase_id").agg(
        F.min(F.struct("total", "term")).term.alias("term")
    )
    keyed_phrases = materialize(phrases.join(rarest_terms, "phrase_id"), "phrases")
    segment_queries = lookup_join(segment_terms, keyed_phrases, ["term"]).select(
        "segment", "phrase_id", "terms"
    )

    segments = (
        postings.drop("frequency")
        .groupBy("segment")
        .cogroup(segment_queries.groupBy("segment"))
    )
    schema = ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
    return segments.applyInArrow(
        lambda rows, queries: _search_segment(rows, queries, slop), schema
    )
