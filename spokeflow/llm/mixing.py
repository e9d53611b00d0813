"""Mix sources to target weights with a splitting tree, using only DataFrame operations.

Each source becomes a word stream (identified by the ``tape`` column): its documents in a seeded
order, repeated until the stream reaches the source's target word count. Streams are split into
blocks, which gives each source an exact block quota. A binary tree over the output shards divides
the quotas: each node samples its left child's blocks from its own without replacement, a
multivariate hypergeometric draw (Sanders, Lamm, Hübschle-Schneider, Schrade and Dachsbacher,
"Efficient parallel random sampling", 2018). Each shard then takes its range of a permutation of
each source's blocks and shuffles them locally. The result has the same distribution as a global
shuffle of all blocks, but the tree only processes counts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.llm.exact_dedup import row_key
from spokeflow.llm.words import NON_BLANK, word_count
from spokeflow.operators.ordered import Ordering, with_running_total
from spokeflow.operators.skew import (
    lookup_join,
    null_safe_join,
    shuffle_partition_count,
)
from spokeflow.sources.scratch import materialize

BLOCK_WORDS = 2048
SHARD_BLOCKS = 256
MAX_SOURCES = 100_000

_PERMUTATION_STEPS = 32
_LEVELS_PER_STAGE = 6
# Less than 1e-17 of a hypergeometric distribution's mass lies further from the mean than this
# multiple of (standard deviation + 2), which is below the resolution of the uniform variate.
_TAIL_DEVIATIONS = 10
_WORD_WITH_SPACING = rf"\s*+{NON_BLANK}\s*+"


@dataclass(frozen=True)
class Mix:
    """A mixing plan: how much of each document is sampled, and where it goes in the output.

    ``documents`` has one row per input row: ``doc_id``, ``source``, ``size``, ``source_size``,
    ``target`` and ``taken``. ``pieces`` has one row per document segment within a block:
    ``shard``, the block's ``position`` in that shard, ``block_offset``, ``doc_id``, ``variant``,
    ``source``, ``epoch``, ``first_word`` and ``n_words``.
    """

    documents: DataFrame
    pieces: DataFrame


def document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``source`` and ``size`` in words. A null text has size 0."""
    sizes = docs.select(
        *row_key(), "source", word_count("text", NON_BLANK).alias("size")
    )
    return materialize(sizes, "sizes")


def _compute_source_sizes(sizes: DataFrame) -> DataFrame:
    """Sum the sizes per source. Enforce ``MAX_SOURCES``, as tree nodes hold a count per source."""
    sources = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources"
    )
    if (count := sources.count()) > MAX_SOURCES:
        raise ValueError(
            f"{count} sources are more than {MAX_SOURCES}; mix coarser groups of them"
        )
    return sources


def assign_cyclic_weights(sizes: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign the weights in ``cycle`` to sources round-robin, in code point order, nulls last."""
    index = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(
        cycle
    )
    weight = F.get(F.lit([float(weight) for weight in cycle]), index)
    return _compute_source_sizes(sizes).select("source", weight.alias("weight"))


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Allocate ``total_share`` of all words by weight, capping each source at ``max_epochs``.

    Uses water-filling: sources saturate in order of capacity per unit weight. If the first few are
    saturated, the others split the remaining budget at a common rate per unit weight. The actual
    rate is the maximum of these candidate rates.
    """
    positive_weights = weights.filter("weight > 0 AND NOT isnan(weight)").groupBy(
        "source"
    )
    source_weights = positive_weights.agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = null_safe_join(
        _compute_source_sizes(sizes), source_weights, ["source"], "left"
    )
    sources = sources.fillna(0.0, ["weight"]).withColumn(
        "room", F.col("source_size") * max_epochs
    )
    asc_window = Window.orderBy(
        F.try_divide("room", "weight").asc_nulls_last(), "source"
    )
    first = Window.unboundedPreceding
    last = Window.unboundedFollowing
    budget = (
        F.sum("source_size").over(asc_window.rowsBetween(first, last)) * total_share
    )
    allocated = F.coalesce(
        F.sum("room").over(asc_window.rowsBetween(first, -1)), F.lit(0)
    )
    desc_window = Window.orderBy(
        F.try_divide("room", "weight").desc_nulls_first(), F.desc("source")
    )
    rate = F.try_divide(
        budget - allocated, F.sum("weight").over(desc_window.rowsBetween(first, 0))
    )
    max_rate = F.coalesce(
        F.max("rate").over(asc_window.rowsBetween(first, last)), F.lit(0.0)
    )
    target = F.least("room", F.col("weight") * max_rate).cast("double")
    return sources.withColumn("rate", rate).select(
        "source", "source_size", target.alias("target")
    )


def _let(value: Column, body) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _uniform(*keys: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)


def hypergeometric(
    total: Column, successes: Column, draws: Column, uniform: Column
) -> Column:
    """Sample a hypergeometric variate by inverting the CDF at ``uniform``.

    The result is the number of ``successes`` among ``draws`` items drawn from ``total`` without
    replacement.
    """
    p = successes / F.greatest(total, F.lit(1))
    variance = draws * p * (1 - p) * (total - draws) / F.greatest(total - 1, F.lit(1))
    tail_cutoff = _TAIL_DEVIATIONS * (F.sqrt(variance) + 2)
    low = F.greatest(
        F.lit(0), draws + successes - total, F.floor(draws * p - tail_cutoff)
    )
    high = F.least(successes, draws, F.ceil(draws * p + tail_cutoff))

    def accumulate_mass(target: Column) -> Column:
        """Sum the masses from ``low`` and count the values with cumulative mass <= ``target``."""

        def step(state: Column, value: Column) -> Column:
            mass = state.mass + F.exp(state.log_next)
            ratio = (successes - value) / (value + 1) * (draws - value)
            ratio = ratio / (total - successes - draws + value + 1)
            return F.struct(
                mass.alias("mass"),
                (state.log_next + F.log(ratio)).alias("log_next"),
                (state.passed + (mass <= target).cast("long")).alias("passed"),
            )

        initial_state = F.expr("struct(0D AS mass, 0D AS log_next, 0L AS passed)")
        return F.aggregate(F.sequence(low, high), initial_state, step)

    return _let(
        uniform * accumulate_mass(F.lit(0.0)).mass,
        lambda target: F.least(low + accumulate_mass(target).passed, high),
    )


def _sample_left_split(sample_size: Column, seed: int) -> Column:
    """Sample ``sample_size`` blocks from a node and count those in its first 0, 1, 2... streams.

    The cumulative count is initially known for zero streams and for all streams. Each step fills
    in the midpoint of every known interval with a hypergeometric draw that splits the interval's
    count between its two halves.
    """

    def get_cumulative_blocks(n_streams: Column) -> Column:
        return F.coalesce(
            F.get("tapes", F.least(n_streams, F.size("tapes")) - 1).upto, F.lit(0)
        )

    def bisect_intervals(counts: Column, stride: Column) -> Column:
        def with_midpoint(count: Column, index: Column) -> Column:
            low, middle, high = (
                get_cumulative_blocks((2 * index + step) * stride) for step in range(3)
            )
            params = F.struct(
                (high - low).alias("total"),
                (middle - low).alias("marked"),
                (F.get(counts, index + 1) - count).alias("drawn"),
                _uniform(
                    F.lit(seed), F.col("shard"), F.col("shards"), stride, index
                ).alias("luck"),
            )
            draw = _let(
                params, lambda p: hypergeometric(p.total, p.marked, p.drawn, p.luck)
            )
            is_last = index == F.size(counts) - 1
            return F.when(is_last, F.array(count)).otherwise(
                F.array(count, count + draw)
            )

        return F.flatten(F.transform(counts, with_midpoint))

    strides = "transform(sequence(length(bin(size(tapes) - 1)) - 1, 0), bit -> shiftleft(1, bit))"
    return F.aggregate(
        F.expr(strides),
        F.array(F.lit(0), sample_size).cast("array<long>"),
        bisect_intervals,
    )


def _split_nodes(nodes: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Split each multi-shard node in two. Each child keeps only streams with a positive quota."""
    left_shards = F.expr("shards div 2")
    sampled = nodes.withColumns(
        {
            "half": left_shards,
            "left": _sample_left_split(left_shards * shard_blocks, seed),
        }
    )
    left_quota = "(left[i + 1] - left[i])"
    children_expr = f"""inline(array(
        struct(shard, half AS shards, transform(tapes, (own, i) -> struct(
            own.tape, own.first, {left_quota} AS quota, left[i + 1] AS upto)) AS tapes),
        struct(shard + half AS shard, shards - half AS shards, transform(tapes, (own, i) -> struct(
            own.tape, own.first + {left_quota} AS first, own.quota - {left_quota} AS quota,
            own.upto - left[i + 1] AS upto)) AS tapes)))"""
    children = sampled.selectExpr(children_expr).filter("shards > 0")
    return children.withColumn(
        "tapes", F.filter("tapes", lambda stream: stream.quota > 0)
    )


def split_quotas(quotas: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Divide each stream's ``blocks`` among shards. All but the last get ``shard_blocks`` blocks.

    Returns ``shard``, ``tape`` (the stream id), ``first`` (the number of the stream's blocks in
    earlier shards) and ``quota`` (the number in this shard).
    """
    n_shards = -(-(quotas.agg(F.sum("blocks")).first()[0] or 0) // shard_blocks)
    streams = quotas.filter("blocks > 0").selectExpr(
        "tape",
        "0L AS first",
        "blocks AS quota",
        "sum(blocks) OVER (ORDER BY tape) AS upto",
    )
    root = streams.agg(F.sort_array(F.collect_list(F.struct("*"))).alias("tapes"))
    nodes = root.selectExpr("0L AS shard", f"{n_shards}L AS shards", "tapes")
    for level in range(1, max(n_shards - 1, 0).bit_length() + 1):
        nodes = _split_nodes(nodes, shard_blocks, seed)
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                min(2**level, shuffle_partition_count(quotas.sparkSession)), "shard"
            )
    return nodes.select("shard", F.inline("tapes")).drop("upto")


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map a single ``index`` through a keyed permutation of ``[0, size)``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which works for any size.
    """

    def swap_or_not(position: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, step), size) - position, size)
        should_swap = F.xxhash64(key, step, F.greatest(position, partner)) < 0
        return F.when(should_swap, partner).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_PERMUTATION_STEPS)), index, swap_or_not
    )


def _assign_blocks_to_shards(
    streams: DataFrame, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` and ``position`` to each ``block`` of each stream."""
    quotas = streams.select("tape", "blocks")
    shard_quotas = lookup_join(
        split_quotas(quotas, shard_blocks, seed), quotas, ["tape"], uses="blocks"
    )
    draws = shard_quotas.withColumn(
        "draw", F.expr("explode(sequence(first, first + quota - 1))")
    )
    block = permute_index(
        F.col("draw"), F.col("blocks"), F.xxhash64(F.lit(seed), "tape")
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(seed), "shard", "tape", "block"), "tape", "block"
    )
    assignments = draws.select("shard", "tape", block.alias("block"))
    return assignments.withColumn("position", F.row_number().over(shard_window) - 1)


def _assign_word_offsets(sizes: DataFrame, streams: DataFrame, seed: int) -> DataFrame:
    """Join each row to its source's stream and add ``start``, its word offset within an epoch."""
    hashed = sizes.withColumn("luck", F.xxhash64(F.lit(seed), "doc_id", "variant"))
    range_bits = (4 * shuffle_partition_count(sizes.sparkSession)).bit_length()
    sort_keys = ["luck", "doc_id", "variant"]
    # Duplicate rows would tie in the sort, so group them and then expand to consecutive offsets.
    grouped = hashed.groupBy("source", *sort_keys, "size").agg(
        F.count("*").alias("repeats")
    )
    ordering = Ordering(["source"], sort_keys, F.shiftright("luck", 64 - range_bits))
    end_offsets = with_running_total(
        grouped, ordering, F.col("size") * F.col("repeats"), "end"
    )
    rows = end_offsets.withColumn("repeat", F.expr("explode(sequence(1, repeats))"))
    offsets = rows.selectExpr(
        "doc_id", "variant", "source", "size", "end - repeat * size AS start"
    )
    return lookup_join(offsets, streams, ["source"], uses="source_size")


def _split_into_blocks(offsets: DataFrame, block_words: int) -> DataFrame:
    """Return one row for each stream block that a document overlaps in each epoch."""
    sampled = offsets.filter("size > 0 AND start < length")
    epochs = sampled.withColumn(
        "epoch", F.expr("explode(sequence(0, (length - 1 - start) div source_size))")
    ).withColumn("start", F.expr("start + epoch * source_size"))
    blocks = epochs.withColumn("end", F.expr("least(start + size, length)")).withColumn(
        "block",
        F.expr(
            f"explode(sequence(start div {block_words}, (end - 1) div {block_words}))"
        ),
    )
    segment_start = F.greatest("start", F.col("block") * block_words)
    return blocks.select(
        "tape",
        "block",
        (segment_start % block_words).alias("block_offset"),
        "doc_id",
        "variant",
        "source",
        "epoch",
        (segment_start - F.col("start")).alias("first_word"),
        (F.least("end", (F.col("block") + 1) * block_words) - segment_start).alias(
            "n_words"
        ),
    )


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
) -> Mix:
    """Plan a mix of the ``document_sizes`` rows according to ``weights`` (``source``, ``weight``).

    Each source contributes exactly its target, rounded down to a whole word, and no document
    appears more than ``max_epochs`` (rounded up) times. At most one document per source is
    truncated; long documents span several blocks. Null is treated as a regular source. Sources
    without a positive weight and texts without words contribute nothing. Duplicate rows count as
    separate documents. The plan depends on the seed and the rows, not on row order or partitioning.
    """
    if min(block_words, shard_blocks) < 1 or min(total_share, max_epochs) < 0:
        raise ValueError(
            "block and shard sizes must be positive, and shares not negative"
        )
    targets = compute_source_targets(
        sizes, weights, float(total_share), float(max_epochs)
    )
    numbered = targets.selectExpr(
        "*",
        "row_number() OVER (ORDER BY source NULLS LAST) - 1 AS tape",
        "floor(target) AS length",
        f"(floor(target) + {block_words - 1}) div {block_words} AS blocks",
    )
    streams = materialize(numbered, "tapes")
    offsets = materialize(_assign_word_offsets(sizes, streams, seed), "tape-places")
    assignments = _assign_blocks_to_shards(streams, shard_blocks, seed)
    segments = materialize(
        assignments.join(_split_into_blocks(offsets, block_words), ["tape", "block"]),
        "mix",
    )

    # Join segments back to their rows on the start offset, which also distinguishes duplicate rows.
    start = F.expr(
        f"block * {block_words} + block_offset - first_word - epoch * source_size"
    )
    joined = lookup_join(
        segments, streams.select("tape", "source_size"), ["tape"], uses="source_size"
    )
    sampled_counts = joined.groupBy(
        "tape", start.alias("start"), "doc_id", "variant"
    ).agg(F.sum("n_words").alias("taken"))
    documents = null_safe_join(
        offsets, sampled_counts, ["tape", "start", "doc_id", "variant"], "left"
    )
    report = documents.select(
        "doc_id", "source", "size", "source_size", "target", "taken"
    )
    return Mix(report.fillna(0, ["taken"]), segments.drop("tape", "block"))


def build_mixed_texts(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return a mix's segments with their ``text``, partitioned by shard and in reading order.

    Whitespace is preserved: concatenating a document's segments for one epoch reproduces its text.
    """
    join_keys = ("doc_id", "variant")
    segments = mix.pieces.select(
        *join_keys, F.struct(*mix.pieces.drop(*join_keys).columns).alias("piece")
    )
    # A single aggregation both joins texts to their segments and deduplicates the input rows.
    unioned = docs.select(*row_key(), "text").unionByName(
        segments, allowMissingColumns=True
    )
    joined = unioned.groupBy(*join_keys).agg(
        F.max("text").alias("text"), F.expr("array_agg(piece) AS pieces")
    )
    sampled = joined.filter("size(pieces) > 0")
    words = F.regexp_extract_all("text", F.lit(_WORD_WITH_SPACING), 0)
    segments_with_text = F.transform(
        "pieces",
        lambda segment: segment.withField(
            "text",
            F.array_join(F.slice("words", segment.first_word + 1, segment.n_words), ""),
        ),
    )
    # Explode a one-element array so the text is tokenized once rather than once per segment.
    tokenized = sampled.select(
        "doc_id", "pieces", F.explode(F.array(words)).alias("words")
    )
    exploded = tokenized.select("doc_id", F.inline(segments_with_text))
    return exploded.repartition("shard").sortWithinPartitions(
        "shard", "position", "block_offset"
    )
