"""Finding and removing passages that documents repeat, exactly or with edits.

Seeds are word k-mers chosen as minimizers, so equal text gives equal seeds wherever it stands
(Roberts and others, "Reducing storage requirements for biological sequence comparison", 2004).
Each seed is joined to its first occurrence in the corpus alone: a passage in a million documents
gives a million matches, not their pairs. A document's matches with each source are chained, and
the words along the chains are fetched and aligned. A single seed is enough for a chain.

First occurrences can lead astray: all seeds of a passage may stand first in texts that have only
a part of it. So wherever a passage's length of words has only shared seeds, yet no one source has
them in a row, that whole window becomes a seed. The few such seeds that the first search has not
covered are searched in the same way, which leaves no exact repetition undetected. Edits spoil such
windows, so any two shared seeds within a passage's length become a seed as well. That leads to the
first text that has both about as far apart, whichever texts have them singly.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import batched, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.llm.batches import map_batches
from spokeflow.llm.chaining import (
    FLANK_WORDS,
    Match,
    align_chain,
    collinear_chains,
    can_extend_to,
    merge_seeds,
)
from spokeflow.llm.words import (
    NON_BLANK,
    Words,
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
from spokeflow.operators.skew import (
    find_hot_keys,
    lookup_join,
    salted_join,
    shuffle_partition_count,
)
from spokeflow.sources.scratch import (
    Workspace,
    materialize,
    short_lived_shuffles,
    workspace,
)

SEED_WORDS = 5
MIN_WORDS = 50

_MATCH_TYPE = pa.struct(dict.fromkeys(Match._fields, pa.int32()))
_CHAINS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "source_doc_id": pa.int64(),
        "matches": pa.list_(_MATCH_TYPE),
    }
)
_SPAN_COLUMNS = ("doc_id", "first_word", "last_word")
_PASSAGES_SCHEMA = pa.schema(
    dict.fromkeys(
        (
            *_SPAN_COLUMNS,
            *(f"source_{name}" for name in _SPAN_COLUMNS),
            "n_matched",
            "n_edits",
        ),
        pa.int64(),
    )
)
_WORD_BYTES = 4
_SEEDS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "seed": pa.int64(), "position": pa.int32()}
)
# One text in so many is used to route the seeds, which has no bearing on the result.
_ROUTING_STEP = 100
_SEEDS_PER_BUCKET = 250_000
_CHUNKS_PER_FLUSH = 8
# Edits may move the two seeds of a pair together or apart by so many words.
_PAIR_DRIFT = 5
_PAIRS_PER_BATCH = 200_000
# Within a batch, a place is a row's number in the upper bits and a position in so many lower ones.
_POSITION_BITS = 32


def _minimizers(grams: np.ndarray, bounds: np.ndarray, window: int) -> np.ndarray:
    """The places of the least hash, the first of equals, in each ``window`` k-mers of a text."""
    places = max(len(grams) - window + 1, 0)
    least = grams[:places].copy()
    offset = np.zeros(places, np.uint8)
    for shift in range(1, window):
        candidates = grams[shift : shift + places]
        np.maximum(offset, (candidates < least) * np.uint8(shift), out=offset)
        np.minimum(least, candidates, out=least)
    starts = concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - window + 1, 0))
    chosen = starts + offset[starts]
    return chosen[np.diff(chosen, prepend=-1) != 0]


def _chunk_seeds(
    chunk: pa.RecordBatch, seed_words: int, min_words: int
) -> pa.RecordBatch:
    words = Words(chunk["text"], NON_BLANK)
    grams, bounds = gram_hashes(words.hashes(), words.bounds, seed_words)
    chosen = _minimizers(grams, bounds, seed_words - 1)
    owners = np.searchsorted(bounds, chosen, "right") - 1
    seeds = grams[chosen].view(np.int64)
    positions = np.int32(chosen - bounds[owners])
    # Of one seed over and over, its first, its last and one per half passage are enough.
    repeats = (np.diff(seeds) == 0) & (np.diff(owners) == 0)
    is_near = np.diff(positions // (min_words // 2)) == 0
    kept = np.ones(len(seeds), bool)
    kept[1:-1] = ~(repeats[:-1] & repeats[1:] & is_near[:-1])
    kept &= words.counts[owners] >= min_words
    columns = [chunk["doc_id"].take(owners[kept]), seeds[kept], positions[kept]]
    return pa.record_batch(columns, schema=_SEEDS_SCHEMA)


def _extract_seeds(texts: DataFrame, seed_words: int, min_words: int) -> DataFrame:
    """``doc_id``, ``seed`` and ``position`` of the minimizers of texts that can hold a passage."""

    def pick(batches):
        for chunk in chunks(batches):
            yield _chunk_seeds(chunk, seed_words, min_words)

    return map_batches(texts, pick, _SEEDS_SCHEMA)


def _bucket_seeds(
    texts: DataFrame, seed_words: int, min_words: int, buckets: int, hot: list[int]
) -> DataFrame:
    """The columns of the seeds, packed into rows that each go to one ``bucket``.

    All occurrences of a seed share a bucket, unless it is ``hot``: then they are spread evenly.
    """

    def deal(batches):
        picked = (
            _chunk_seeds(chunk, seed_words, min_words) for chunk in chunks(batches)
        )
        for seeds in map(pa.concat_batches, batched(picked, _CHUNKS_PER_FLUSH)):
            keys = seeds["seed"].to_numpy()
            if hot:
                places = (
                    np.uint64(seeds[name].to_numpy()) for name in ("doc_id", "position")
                )
                keys = np.where(
                    np.isin(keys, hot), fold_hashes(places).view(np.int64), keys
                )
            numbers = (keys % buckets).astype(np.min_scalar_type(buckets))
            order, sizes = np.argsort(numbers, kind="stable"), np.bincount(numbers)
            filled = np.flatnonzero(sizes)
            bounds = sizes_to_offsets(sizes[filled])
            packed = [
                to_binary_array(column.to_numpy()[order], bounds)
                for column in seeds.columns
            ]
            yield pa.record_batch([filled, *packed], ["bucket", *_SEEDS_SCHEMA.names])

    return map_batches(
        texts, deal, "bucket long, doc_id binary, seed binary, position binary"
    )


def _first_occurrences(seeds: DataFrame) -> DataFrame:
    """Where each seed that several documents have stands first, and how many ``uses`` it has."""
    # One decimal holds both document and position, which keeps the aggregate a hashed one.
    place = F.expr("CAST(doc_id AS decimal(19)) * 2147483648 + position")
    groups = seeds.groupBy("seed").agg(
        F.min(place).alias("place"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("uses"),
    )
    firsts = groups.where("uses > 1").selectExpr(
        "seed",
        "uses",
        "last_doc_id",
        "(place - pmod(place, 2147483648)) div 2147483648 AS source_doc_id",
        "CAST(pmod(place, 2147483648) AS int) AS source_position",
    )
    return firsts.where("source_doc_id < last_doc_id").drop("last_doc_id")


def _find_hot_seed_sources(
    texts: DataFrame, seed_words: int, min_words: int, hot: list[int]
) -> pa.Table:
    """The first occurrences of the ``hot`` seeds, from the first and the last in each chunk."""

    def pick(batches):
        for chunk in chunks(batches):
            seeds = _chunk_seeds(chunk, seed_words, min_words)
            seeds = seeds.filter(pc.is_in(seeds["seed"], pa.array(hot)))
            seeds = seeds.sort_by(
                [(name, "ascending") for name in ("seed", "doc_id", "position")]
            )
            ends = _find_runs(
                np.arange(len(seeds)), np.diff(seeds["seed"].to_numpy()) == 0
            )
            yield seeds.take(np.union1d(*ends))

    return _first_occurrences(map_batches(texts, pick, _SEEDS_SCHEMA)).toArrow()


def _find_sources_by_join(seeds: DataFrame, firsts: DataFrame) -> DataFrame:
    """Where each seed that is among ``firsts`` stands, here and first."""
    shared = lookup_join(seeds, firsts.hint("shuffle_hash"), ["seed"], uses="uses")
    return shared.select("doc_id", "position", "source_doc_id", "source_position")


def _find_sources_by_bucket(
    bucketed: DataFrame, hot_firsts: pa.Table | None
) -> DataFrame:
    """Where each seed that several documents have stands, here and first, from a single shuffle."""

    def trace(bucket):
        doc_ids, seeds, positions = (
            np.frombuffer(
                flatten_binary_array(bucket[name].combine_chunks())[0],
                kind.to_pandas_dtype(),
            )
            for name, kind in zip(_SEEDS_SCHEMA.names, _SEEDS_SCHEMA.types, strict=True)
        )
        if hot_firsts is None:
            return trace_within(doc_ids, seeds, positions)
        ranks = pc.index_in(seeds, hot_firsts["seed"])
        is_hot = np.array(ranks.is_valid())
        firsts = hot_firsts.take(ranks.drop_null())
        known = {"doc_id": doc_ids[is_hot], "position": positions[is_hot]}
        known |= {name: firsts[name] for name in ("source_doc_id", "source_position")}
        others = trace_within(doc_ids[~is_hot], seeds[~is_hot], positions[~is_hot])
        return pa.concat_tables([pa.table(known), others]).combine_chunks()

    def trace_within(doc_ids, seeds, positions):
        order = np.argsort(seeds)
        first, last = _find_runs(np.arange(len(order)), np.diff(seeds[order]) == 0)
        first, sizes = first[first < last], (last - first + 1)[first < last]
        repeated = order[concat_ranges(first, sizes)]
        starts = sizes_to_offsets(sizes)[:-1]
        doc_ids = doc_ids[repeated]
        positions = positions[repeated]
        sources = np.repeat(np.minimum.reduceat(doc_ids, starts), sizes)
        in_source = np.where(doc_ids == sources, positions, np.iinfo(np.int32).max)
        traced = {
            "doc_id": doc_ids,
            "position": positions,
            "source_doc_id": sources,
            "source_position": np.repeat(np.minimum.reduceat(in_source, starts), sizes),
        }
        is_shared = np.repeat(np.maximum.reduceat(doc_ids, starts), sizes) > sources
        return pa.table(traced).filter(is_shared)

    schema = "doc_id long, position int, source_doc_id long, source_position int"
    return bucketed.groupBy("bucket").applyInArrow(trace, schema)


def _group_anchors_by_document(shared: DataFrame) -> DataFrame:
    anchor = F.struct("position", "source_doc_id", "source_position")
    return shared.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(anchor)).alias("anchors")
    )


def _find_anchors(
    texts: DataFrame, seed_words: int, min_words: int, work: Workspace
) -> DataFrame:
    """Per document, its ``anchors``: where each of its shared seeds stands, here and first.

    Most seeds occur once, so aggregating before the shuffle would shrink nothing. They are dealt to
    buckets, whose number grows with the texts. Those too frequent for one task go to all buckets,
    which are told where these few stand first.
    """
    sample = _extract_seeds(
        texts.sample(fraction=1 / _ROUTING_STEP, seed=0), seed_words, min_words
    )
    sample = work.store(
        sample.select("seed", F.lit(_ROUTING_STEP).alias("uses")), "sample"
    )
    buckets = shuffle_partition_count(texts.sparkSession)
    buckets += sample.count() * _ROUTING_STEP // _SEEDS_PER_BUCKET
    hot = []
    if (is_hot := find_hot_keys(sample, ["seed"], "uses")) is not None:
        hot = [row.seed for row in sample.where(is_hot).distinct().collect()]
    firsts = _find_hot_seed_sources(texts, seed_words, min_words, hot) if hot else None
    bucketed = _bucket_seeds(texts, seed_words, min_words, buckets, hot)
    return _group_anchors_by_document(_find_sources_by_bucket(bucketed, firsts))


def _document_chains(
    anchors: np.ndarray, seed_words: int, min_words: int
) -> Iterator[tuple[int, list[Match]]]:
    """Sources and chains from a document's sorted anchors (position, source, source position)."""
    by_source = defaultdict(list)
    for position, source, source_position in anchors.tolist():
        by_source[source].append((position, source_position))
    chains = [
        (source, chain)
        for source, seeds in by_source.items()
        for chain in collinear_chains(merge_seeds(seeds, seed_words), seed_words - 1)
    ]
    # Words that a long exact match explains need no second source.
    explained = bytearray(anchors[-1, 0] + seed_words)
    for source, chain in sorted(
        chains, key=lambda found: -sum([m.length for m in found[1]])
    ):
        if any([0 in explained[start : start + length] for start, _, length in chain]):
            for start, _, length in chain:
                if length >= min_words:
                    explained[start : start + length] = b"\1" * length
            yield source, chain


def _build_chains(anchors: DataFrame, seed_words: int, min_words: int) -> DataFrame:
    """The chains of each document's anchors in earlier documents, however short."""

    def chain(batches):
        for batch in batches:
            flat = np.column_stack(
                [field.to_numpy() for field in batch["anchors"].flatten().flatten()]
            )
            lists = np.split(
                flat, np.cumsum(batch["anchors"].value_lengths().to_numpy())[:-1]
            )
            rows = []
            for doc_id, own in zip(batch["doc_id"].to_pylist(), lists, strict=True):
                chains = _document_chains(own, seed_words, min_words)
                rows += [(doc_id, source, found) for source, found in chains]
            if rows:
                yield pa.record_batch(
                    list(zip(*rows, strict=True)), schema=_CHAINS_SCHEMA
                )

    foreign = anchors.withColumn(
        "anchors", F.filter("anchors", lambda own: own.source_doc_id != F.col("doc_id"))
    )
    return map_batches(foreign.where("size(anchors) > 0"), chain, _CHAINS_SCHEMA)


def _word_hashes(texts: DataFrame) -> DataFrame:
    def encode(batches):
        for chunk in chunks(batches):
            words = Words(chunk["text"], NON_BLANK)
            packed = to_binary_array(words.hashes().astype(np.uint32), words.bounds)
            yield pa.record_batch({"doc_id": chunk["doc_id"], "words": packed})

    return map_batches(texts, encode, "doc_id long, words binary")


def _group_texts_by_id(words: DataFrame, work: Workspace) -> DataFrame:
    """One row per id, the ``holder``, with the word hashes of its distinct ``texts``."""
    words = words.withColumnRenamed("doc_id", "holder")
    if words.groupBy("holder").count().where("count > 1").isEmpty():
        return words.select("holder", F.array("words").alias("texts"))
    merged = words.groupBy("holder").agg(F.collect_set("words").alias("texts"))
    return work.store(merged, "holders")


def _with_words(
    chains: DataFrame, holders: DataFrame, margin: int, is_hot: Column | None
) -> DataFrame:
    """Add each chain's words ``here`` and ``there``, with ``margin`` more at both ends.

    The source's stretch travels to the chain's own document, whose stretch is cut on the spot.
    Both joins read the same shuffle of ``holders``.
    """
    for side, prefix in (("there", "source_"), ("here", "")):
        origin = f"greatest(matches[0].{prefix}start - {margin}, 0)"
        end = f"element_at(matches, -1).{prefix}start + element_at(matches, -1).length + {margin}"
        stretch = f"substr(own, {origin} * {_WORD_BYTES} + 1, ({end} - {origin}) * {_WORD_BYTES})"
        cut = f"struct({origin} AS origin, array_max(transform(texts, own -> {stretch})) AS words)"
        asking = chains.withColumn("holder", F.col(f"{prefix}doc_id"))
        served = salted_join(asking, holders.hint("merge"), ["holder"], is_hot)
        chains = served.select(*chains.columns, F.expr(cut).alias(side))
    return chains


def _unpack_chains(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Per chain with words: both origins, its matches counted from those, and both stretches."""
    origins, stretches = (
        [np.array(batch[side].field(name)) for side in ("here", "there")]
        for name in ("origin", "words")
    )
    sizes = batch["matches"].value_lengths().to_numpy()
    fields = np.stack(batch["matches"].flatten().flatten())
    fields[:2] -= np.repeat(origins, sizes, axis=1)
    matches = map(Match._make, fields.T.tolist())
    for size, here, there, a, b in zip(
        *np.stack([sizes, *origins]).tolist(), *stretches, strict=True
    ):
        moved = list(islice(matches, size))
        yield here, there, moved, memoryview(a).cast("I"), memoryview(b).cast("I")


def _filter_viable_chains(
    chains: DataFrame, holders: DataFrame, min_words: int, is_hot: Column | None
) -> DataFrame:
    """All chains but the lone matches whose flanks prove that aligning them gives no passage."""

    def probe(batches):
        for batch in batches:
            kept = [
                can_extend_to(match, a, b, min_words)
                for _, _, [match], a, b in _unpack_chains(batch)
            ]
            yield batch.select(columns).filter(pa.array(kept, pa.bool_()))

    columns = chains.columns
    is_lone = F.expr(f"size(matches) = 1 AND matches[0].length < {min_words}")
    flanked = _with_words(chains.where(is_lone), holders, FLANK_WORDS, is_hot)
    return chains.where(~is_lone).union(map_batches(flanked, probe, chains.schema))


def _aligned(chains: DataFrame, min_words: int) -> DataFrame:
    def passages_of(batch: pa.RecordBatch) -> Iterator[tuple]:
        ids = (batch[name].to_numpy().tolist() for name in ("doc_id", "source_doc_id"))
        for doc_id, source_id, (here, there, *chain) in zip(
            *ids, _unpack_chains(batch), strict=True
        ):
            for found in align_chain(*chain):
                if found.matched >= min_words:
                    copy = (doc_id, here + found.start, here + found.end - 1)
                    source = (
                        source_id,
                        there + found.source_start,
                        there + found.source_end - 1,
                    )
                    yield *copy, *source, found.matched, found.edits

    def align(batches):
        for batch in batches:
            if rows := list(passages_of(batch)):
                yield pa.record_batch(
                    list(zip(*rows, strict=True)), schema=_PASSAGES_SCHEMA
                )

    return map_batches(chains, align, _PASSAGES_SCHEMA)


def _align_passages(
    chains: DataFrame, holders: DataFrame, min_words: int, work: Workspace
) -> DataFrame:
    """Fetch the words on both sides of each stored chain, and store what their alignment finds."""
    asked = chains.select(F.explode(F.array("doc_id", "source_doc_id")).alias("holder"))
    is_hot = find_hot_keys(asked, ["holder"])
    margin = 2 * min_words
    viable = _with_words(
        _filter_viable_chains(chains, holders, min_words, is_hot),
        holders,
        margin,
        is_hot,
    )
    return work.store(_aligned(viable, min_words), "passages")


def _flatten_positions(lists: pa.Array, field: str) -> np.ndarray:
    """The positions in a column of lists of structs, made to ascend from one row to the next."""
    rows = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    return (rows << _POSITION_BITS) + lists.flatten().field(field).to_numpy()


def _find_runs(
    places: np.ndarray, is_joined: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The first and last of each run of places; ``is_joined`` ties a place to the next."""
    is_cut = np.ones(len(places) + 1, bool)
    is_cut[1:-1] = ~is_joined
    return places[is_cut[:-1]], places[is_cut[1:]]


def _find_candidate_windows(
    anchors: DataFrame, seed_words: int, min_words: int
) -> DataFrame:
    """Per document, the ranges of ``starts`` of windows that may be in another document too.

    A window ``is_borrowed`` if all its seeds stand in earlier documents; any other can only be a
    first occurrence. Those within one exact match are left out, as that match reports them.
    """

    def windows_within(
        places: np.ndarray, is_joined: np.ndarray, margin: int
    ) -> np.ndarray:
        first, last = _find_runs(places, is_joined)
        first = first - np.minimum(margin, first % 2**_POSITION_BITS)
        return concat_ranges(
            first, np.maximum(last + seed_words + margin - min_words + 1 - first, 0)
        )

    def windows_over(anchored: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The windows that may have no other seeds, and those that lie in one exact match."""
        places, (steps, source_changes, source_steps) = anchored[0], np.diff(anchored)
        is_next = steps < seed_words
        same_source = source_changes == 0
        is_thinned = same_source & (source_steps == 0) & (steps <= min_words)
        return (
            windows_within(places, is_next | is_thinned, seed_words - 2),
            windows_within(places, is_next & same_source & (source_steps == steps), 0),
        )

    def doubt(batches):
        for batch in batches:
            places = _flatten_positions(batch["anchors"], "position")
            anchored = np.stack([places, *batch["anchors"].flatten().flatten()[1:]])
            is_foreign = (
                anchored[1] != batch["doc_id"].to_numpy()[places >> _POSITION_BITS]
            )
            shared, _ = windows_over(anchored)
            borrowed, matched = windows_over(anchored[:, is_foreign])
            for is_borrowed, windows in (
                (False, (shared, borrowed)),
                (True, (borrowed, matched)),
            ):
                starts = np.setdiff1d(*windows, assume_unique=True)
                first, last = _find_runs(starts, np.diff(starts) == 1)
                rows, positions = np.divmod(first, 2**_POSITION_BITS)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(rows),
                        "first": positions,
                        "size": last - first + 1,
                        "is_borrowed": np.full(len(rows), is_borrowed),
                    }
                )

    found = map_batches(
        anchors, doubt, "doc_id long, first long, size long, is_borrowed boolean"
    )
    starts = F.collect_list(F.struct("first", "size", "is_borrowed"))
    return found.groupBy("doc_id").agg(starts.alias("starts"))


def _group_spans_by_document(found: DataFrame) -> DataFrame:
    """The sorted ``spans`` of each document that has passages."""
    span = F.struct("first_word", (F.col("last_word") + 1).alias("end"))
    return found.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )


def _window_seeds(
    windows: DataFrame, spans: DataFrame, seed_words: int, min_words: int
) -> DataFrame:
    """A seed for each window of ``starts`` in ``words``, and whether it still ``is_open``.

    An open window is borrowed, and has a short seed's length of words outside all ``spans``.
    """

    def hash_windows(batches):
        for batch in batches:
            packed, byte_bounds = flatten_binary_array(batch["words"])
            words, bounds = np.frombuffer(packed, np.uint32), byte_bounds // _WORD_BYTES
            depth = np.zeros(len(words) + 1, np.int32)
            for field, change in (("first_word", 1), ("end", -1)):
                rows, positions = np.divmod(
                    _flatten_positions(batch["spans"], field), 2**_POSITION_BITS
                )
                np.add.at(
                    depth,
                    np.minimum(bounds[rows] + positions, bounds[rows + 1]),
                    change,
                )
            left_out = sizes_to_offsets(np.cumsum(depth) == 0)

            _, sizes, is_borrowed = map(np.array, batch["starts"].flatten().flatten())
            places = concat_ranges(_flatten_positions(batch["starts"], "first"), sizes)
            rows, positions = np.divmod(places, 2**_POSITION_BITS)
            has_room = positions + min_words <= np.diff(bounds)[rows]
            rows = rows[has_room]
            positions = positions[has_room]
            starts = bounds[rows] + positions
            is_uncovered = left_out[starts + min_words] - left_out[starts] >= seed_words
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "seed": fold_hashes(
                        words[starts + i] for i in range(min_words)
                    ).view(np.int64),
                    "position": np.int32(positions),
                    "is_open": is_uncovered & np.repeat(is_borrowed, sizes)[has_room],
                }
            )

    schema = "doc_id long, seed long, position int, is_open boolean"
    return map_batches(
        lookup_join(windows, spans, ["doc_id"], "left"), hash_windows, schema
    )


def _find_unresolved_anchors(
    seeds: DataFrame, min_words: int, work: Workspace
) -> DataFrame:
    """The anchors of the open ones among stored window seeds."""
    # Where one window recurs within half its length, the first and the last cover those between.
    nearby = seeds.where("is_open").groupBy(
        "doc_id", "seed", F.expr(f"position div {min_words // 2}")
    )
    ends = nearby.agg(
        F.expr("array_distinct(array(min(position), max(position))) AS ends")
    )
    asking = work.store(
        ends.select("doc_id", "seed", F.explode("ends").alias("position")), "open"
    )
    wanted = work.store(asking.select("seed").distinct(), "wanted")
    firsts = _first_occurrences(lookup_join(seeds, wanted, ["seed"], "left_semi"))
    return _group_anchors_by_document(
        _find_sources_by_join(asking, work.store(firsts, "seeds"))
    )


def _pair_seeds(
    anchors: DataFrame, spans: DataFrame, seed_words: int, min_words: int, asking: bool
) -> DataFrame:
    """A ``seed`` for each two nearby anchors and their rough distance; ``position`` and ``gap``.

    Pairs within one of the passages' ``spans``, or on one diagonal of a source, lead nowhere new.
    The ``asking`` ones have both anchors in earlier documents and one outside all passages. They
    come with every rough distance that they may have had before edits.
    """

    def pair(batches):
        for batch in batches:
            places = _flatten_positions(batch["anchors"], "position")
            positions, sources, origins = map(
                np.array, batch["anchors"].flatten().flatten()
            )
            doc_ids = batch["doc_id"].to_numpy()[places >> _POSITION_BITS]
            names = fold_hashes([sources, origins.astype(np.uint64)])
            shifts = origins - positions
            ends = np.maximum.accumulate(
                np.append(0, _flatten_positions(batch["spans"], "end"))
            )
            reached = ends[
                np.searchsorted(
                    _flatten_positions(batch["spans"], "first_word"), places, "right"
                )
            ]
            is_open = reached < places + seed_words
            is_foreign = sources != doc_ids
            reach = min_words if asking else min_words + _PAIR_DRIFT
            nearest = np.searchsorted(
                places, np.maximum(places, reached - seed_words), "right"
            )
            sizes = np.maximum(
                np.searchsorted(places, places + reach, "right") - nearest, 0
            )
            for part in slice_by_size(sizes, _PAIRS_PER_BATCH):
                a = np.repeat(np.arange(part.start, part.stop), sizes[part])
                b = concat_ranges(nearest[part], sizes[part])
                kept = (sources[a] != sources[b]) | (shifts[a] != shifts[b])
                if asking:
                    kept &= is_foreign[a] & is_foreign[b] & (is_open[a] | is_open[b])
                a, b = a[kept], b[kept]
                gaps = positions[b] - positions[a]
                for drift in (0, 2 * _PAIR_DRIFT) if asking else (_PAIR_DRIFT,):
                    distances = ((gaps + drift) // (2 * _PAIR_DRIFT)).astype(np.uint64)
                    seeds = fold_hashes([names[a], names[b], distances]).view(np.int64)
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids[a],
                            "seed": seeds,
                            "position": positions[a],
                            "gap": gaps,
                        }
                    )

    schema = "doc_id long, seed long, position int, gap int"
    return map_batches(lookup_join(anchors, spans, ["doc_id"], "left"), pair, schema)


def _pair_anchors(
    anchors: DataFrame,
    spans: DataFrame,
    seed_words: int,
    min_words: int,
    work: Workspace,
) -> DataFrame:
    """New anchors for the pairs that ``spans`` leave open, in the first document of each pair."""
    asking, offered = (
        _pair_seeds(anchors, spans, seed_words, min_words, asks)
        for asks in (True, False)
    )
    # One decimal holds document, position and gap, which keeps the aggregate a hashed one.
    gaps = min_words + _PAIR_DRIFT + 1
    size = gaps << _POSITION_BITS
    place = F.expr(f"CAST(doc_id AS decimal(19)) * {size} + (position * {gaps}L + gap)")
    firsts = offered.groupBy("seed").agg(
        F.min(place).alias("place"), F.count("*").alias("uses")
    )
    firsts = work.store(firsts, "pairs").hint("shuffle_hash")
    served = lookup_join(asking, firsts, ["seed"], uses="uses")
    served = served.withColumn("rest", F.pmod("place", F.lit(size)).cast("long"))
    served = served.withColumn("source_doc_id", F.expr(f"(place - rest) div {size}"))
    ends = served.where("source_doc_id < doc_id").selectExpr(
        "doc_id",
        "source_doc_id",
        f"""stack(2, position, int(rest div {gaps}),
            position + gap, int(rest div {gaps} + rest % {gaps})) AS (position, source_position)""",
    )
    return _group_anchors_by_document(ends)


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Leave out each passage that lies within another of the same document."""
    order = (
        "first_word",
        F.desc("last_word"),
        "n_edits",
        "source_doc_id",
        "source_first_word",
    )
    in_order = Window.partitionBy("doc_id").orderBy(*order)
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    marked = passages.withColumn("reached", F.max("last_word").over(earlier))
    return marked.where("reached IS NULL OR reached < last_word").drop("reached")


def repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, seed_words: int = SEED_WORDS
) -> DataFrame:
    """One row per passage that shares ``min_words`` or more words with a document of smaller id.

    Gives ``doc_id``, ``first_word`` and ``last_word`` (from 0), the same three of the ``source_``,
    ``n_matched`` and ``n_edits``. Words are runs of non-blank characters with A-Z lower-cased, over
    whole texts. Every exact repetition is found: of any ``min_words`` consecutive words that an
    earlier document has too, fewer than ``seed_words`` lie outside the reported passages. An edited
    passage is found through its unchanged runs: one of ``2 * seed_words - 2`` words always has a
    seed, one below ``seed_words`` never. It is aligned with the first document that has one of
    those seeds, and the first that has any two of them; it is missed if none of these holds it.

    Null and short texts, and rows without an id, have no passages. Rows with the same id are one
    document: they do not repeat each other, nor does a text repeat itself.
    """
    if not 2 <= seed_words <= min(min_words // 2, 256):
        raise ValueError(
            "seed_words must be from 2 to 256, and at most half of min_words"
        )
    texts = encoded_texts(docs).where("doc_id IS NOT NULL")
    with workspace(docs.sparkSession, "passages") as work, short_lived_shuffles(
        docs.sparkSession
    ):
        anchors = work.store(
            _find_anchors(texts, seed_words, min_words, work), "anchors"
        )
        doubtful = work.store(
            _find_candidate_windows(anchors, seed_words, min_words), "windows"
        )

        words = _word_hashes(
            lookup_join(texts, anchors.select("doc_id"), ["doc_id"], "left_semi")
        )
        words = work.store(words, "words")
        holders = _group_texts_by_id(words, work)
        chains = work.store(_build_chains(anchors, seed_words, min_words), "chains")
        found = _align_passages(chains, holders, min_words, work)

        with workspace(docs.sparkSession, "passage-seeds") as seeding:
            spans = seeding.store(_group_spans_by_document(found), "spans")
            windows = lookup_join(words, doubtful, ["doc_id"])
            windows = _window_seeds(windows, spans, seed_words, min_words)
            exact = _find_unresolved_anchors(
                seeding.store(windows, "window-seeds"), min_words, seeding
            )
            paired = _pair_anchors(anchors, spans, seed_words, min_words, seeding)
            chains = _build_chains(exact, min_words, min_words)
            chains = work.store(
                chains.union(_build_chains(paired, seed_words, min_words)), "chains"
            )
        found = found.union(_align_passages(chains, holders, min_words, work))
        return materialize(_drop_nested_passages(found), "passages")


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``doc_id``, the ``text`` without those passages, and ``n_removed`` words, for every row.

    A removed word takes the white space after it along. A null text comes back empty.
    """

    def cut(batches):
        for chunk in chunks(batches):
            words = Words(chunk["text"], NON_BLANK)
            kept_bytes = np.ones(len(words.data), bool)
            kept_words = np.ones(len(words.starts), bool)
            next_starts = np.append(words.starts[1:], len(words.data))
            for row, spans in enumerate(chunk["spans"].to_pylist()):
                for first, last in (
                    np.reshape(spans or (), (-1, 2)).astype(int) + words.bounds[row]
                ):
                    if first <= (last := min(last, words.bounds[row + 1] - 1)):
                        stop = min(next_starts[last], words.byte_bounds[row + 1])
                        kept_bytes[words.starts[first] : stop] = False
                        kept_words[first : last + 1] = False
            bounds = np.searchsorted(np.flatnonzero(kept_bytes), words.byte_bounds)
            texts = to_binary_array(
                np.frombuffer(words.data, np.uint8)[kept_bytes], bounds
            )
            removed = np.diff(
                np.searchsorted(np.flatnonzero(~kept_words), words.bounds)
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "text": texts, "n_removed": removed}
            )

    spans = passages.groupBy("doc_id").agg(
        F.collect_set(F.array("first_word", "last_word")).alias("spans")
    )
    marked = lookup_join(
        encoded_texts(docs), materialize(spans, "spans"), ["doc_id"], "left"
    )
    cleaned = map_batches(marked, cut, "doc_id long, text binary, n_removed long")
    return cleaned.withColumn("text", F.col("text").cast("string"))
