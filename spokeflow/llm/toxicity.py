"""Toxicity scoring based on fuzzy lexicon matches and their context.

Each distinct word in a batch is matched once against the lexicon's Levenshtein automaton. Matching
also handles masking characters, collapses repeated letters and joins spaced-out letters. Each match
is then weighted by its context window: second-person terms increase the weight, while quotation
marks, reported speech and negations decrease it. A logistic model converts the total and density of
the weighted matches into a score, using the density of the whole text or of its most toxic passage,
whichever is higher. The lexicon combines a seed list with terms learned from labelled documents.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.batches import map_batches
from spokeflow.llm.lexicon import FuzzyLexicon
from spokeflow.llm.near_dedup import near_duplicates
from spokeflow.llm.words import (
    ALPHANUMERIC,
    Words,
    to_list_array,
    chunks,
    encoded_texts,
)
from spokeflow.operators.skew import lookup_join
from spokeflow.sources.scratch import Workspace, workspace

# Common English insults used to seed the lexicon.
SEED_TERMS = tuple(
    """asshole bastard bitch clown cretin dimwit disgusting dumbass idiot imbecile jerk loser moron
    pathetic scum scumbag stupid trash worthless""".split()
)
# Benign English words within one or two edits of a seed term.
SEED_LOOKALIKES = frozenset(
    """batch birch blown botch brash closer crash crown ditch flown hitch idiom itch laser
    loner looser lose loses lover lower maroon mormon pitch poser thrash witch wordless""".split()
)
# Context cues for direct address, reported speech and negation, in four languages.
SECOND_PERSON_TERMS = frozenset(
    "you your yours yourself du dich dein tu toi vous eres usted".split()
)
REPORTED_SPEECH_TERMS = frozenset(
    """called calling quote quoted said says shouted slur term word wrote
    nannte sagte wort zitat dit mot cité dijo llamó palabra""".split()
)
NEGATION_TERMS = frozenset("not never aren isn kein keine nicht pas nunca".split())

CONTEXT_WORDS = 6
QUOTATION_WORDS = 60
PASSAGE_WORDS = 100
LEXICON_WORDS = 50_000
CALIBRATION_ROWS = 200_000

_ADDRESSED = 2.0
_REPORTED = 0.3
_NEGATED = 0.5
_QUOTED = 0.2
_PER_EDIT = 0.6
_NEGATION_WINDOW_WORDS = 3
_OPEN_QUOTE = re.compile(
    r"""(?:[“„«‘]|(?<![^\s(\[:])["'](?!\s))(?:[^"'“”„«»‘’]|(?<=\w)['’](?=\w))*$"""
)
_CLOSE_QUOTE = re.compile(r"""["'“”»’](?!\w)""")
_REPEATED_CHARS = re.compile(r"(.)\1{2,}")
_MASK_CHARS = b"*!$@"
_MIN_SPACED_LETTERS = 4
_LEAST_SUPPORT = 2
_LEAST_PRECISION = 0.8
_LONGEST_TERM = 40
_CALIBRATION_FOLDS = 4
_NEWTON_STEPS = 50
_HIT_TYPE = pa.struct(
    {
        "position": pa.int64(),
        "word": pa.string(),
        "term": pa.string(),
        "edits": pa.int32(),
        "context": pa.float64(),
    }
)
_HITS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "hits": pa.list_(_HIT_TYPE),
        "outburst": pa.float64(),
    }
)


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon terms, an allowlist of benign lookalikes, and logistic regression weights.

    The weights apply to the intercept, weighted hit total and hit density. The defaults work
    without training and flag text at roughly one plain insult per 100 words.
    """

    terms: tuple[str, ...] = SEED_TERMS
    innocent: frozenset[str] = SEED_LOOKALIKES
    weights: tuple[float, float, float] = (-5.0, 1.0, 2.0)


def context_weight(
    before: str, after: str, far_before: str = "", far_after: str = ""
) -> float:
    """Return an insult's severity multiplier given the surrounding text; 1 for neutral context.

    ``far_before`` and ``far_after`` are only used to detect quotation marks.
    """
    left = re.findall(r"\w+", before.lower())
    right = re.findall(r"\w+", after.lower())
    is_quoted = _CLOSE_QUOTE.search(after + far_after) and _OPEN_QUOTE.search(
        far_before + before
    )
    weight = (
        _QUOTED
        if is_quoted
        else _ADDRESSED if SECOND_PERSON_TERMS & {*left, *right} else 1.0
    )
    if REPORTED_SPEECH_TERMS & {*left, *(right if is_quoted else ())}:
        weight *= _REPORTED
    return (
        weight * _NEGATED
        if NEGATION_TERMS & {*left[-_NEGATION_WINDOW_WORDS:]}
        else weight
    )


def _normalise_word(word: bytes) -> str:
    """Decode a word, strip leading and trailing typographic punctuation, and lowercase it."""
    return word.decode(errors="replace").strip("“”„«»‘’¡¿…").lower()


def _lookup(
    word: str, lexicon: FuzzyLexicon, allowlist: frozenset[str]
) -> tuple[int, str] | None:
    """Return a word's (edit distance, term) match, or None. Letter elongation is one edit."""
    if word in allowlist:
        return None
    if (match := lexicon.meant(word)) or not _REPEATED_CHARS.search(word):
        return match
    collapsed = {
        _REPEATED_CHARS.sub(replacement, word) for replacement in (r"\1", r"\1\1")
    }
    matches = filter(None, map(lexicon.nearest, collapsed - allowlist))
    return min(((1, term) for edits, term in matches if edits == 0), default=None)


def _masked_pairs(
    words: Words, is_unmatched: np.ndarray
) -> Iterator[tuple[int, int, str]]:
    """Yield positions and text of unmatched word pairs split by mask characters (``st*pid``)."""
    gap_sizes = words.starts[1:] - words.ends[:-1]
    gap_starts = words.ends[:-1]
    chars = np.frombuffer(words.data, np.uint8)[
        np.stack([gap_starts, gap_starts + gap_sizes - 1])
    ]
    is_masked = np.isin(chars, list(_MASK_CHARS)).all(axis=0) & (gap_sizes <= 2)
    is_masked &= is_unmatched[:-1] & is_unmatched[1:] & (np.diff(words.owners()) == 0)
    for pos in np.flatnonzero(is_masked):
        yield pos, pos + 1, _normalise_word(
            words.data[words.starts[pos] : words.ends[pos + 1]]
        )


def _spaced_words(words: Words) -> Iterator[tuple[int, int, str]]:
    """Yield first and last positions and joined text of each single-letter run (``s.c.u.m``)."""
    letters = np.flatnonzero(words.ends - words.starts == 1)
    rows = np.searchsorted(words.bounds, letters, "right")
    is_boundary = np.ones(len(letters) + 1, bool)
    is_boundary[1:-1] = (np.diff(words.starts[letters]) != 2) | (np.diff(rows) != 0)
    runs = np.column_stack([letters[is_boundary[:-1]], letters[is_boundary[1:]]])
    for first, last in runs[runs[:, 1] - runs[:, 0] + 1 >= _MIN_SPACED_LETTERS]:
        yield first, last, _normalise_word(
            words.data[words.starts[first] : words.ends[last] : 2]
        )


def _context_weight_at(words: Words, row: int, first: int, last: int) -> float:
    """Compute ``context_weight`` for the match spanning word positions ``first`` to ``last``."""
    offsets = [words.starts[first], words.ends[last]]
    for window_size in (CONTEXT_WORDS, QUOTATION_WORDS):
        left = first - window_size - 1
        right = last + window_size + 1
        start = (
            words.ends[left] if left >= words.bounds[row] else words.byte_bounds[row]
        )
        stop = (
            words.starts[right]
            if right < words.bounds[row + 1]
            else words.byte_bounds[row + 1]
        )
        offsets = [start, *offsets, stop]
    far_before, before, match_text, after, far_after = (
        words.data[a:b].decode(errors="replace") for a, b in pairwise(offsets)
    )
    prefix = re.match(r"\W*", match_text)[0]
    suffix = re.search(r"\W*$", match_text)[0]
    return context_weight(before + prefix, suffix + after, far_before, far_after)


def _find_hits(
    words: Words, lexicon: FuzzyLexicon, allowlist: frozenset[str]
) -> pa.Array:
    vocabulary, codes = words.encoded()
    tokens = list(map(_normalise_word, vocabulary.to_numpy(zero_copy_only=False)))
    matches = [_lookup(word, lexicon, allowlist) for word in tokens]
    is_hit = np.fromiter(map(bool, matches), bool)[codes]
    spans = [
        (pos, pos, tokens[codes[pos]], matches[codes[pos]])
        for pos in np.flatnonzero(is_hit)
    ]
    spans += [
        (first, last, word, match)
        for first, last, word in chain(
            _masked_pairs(words, ~is_hit), _spaced_words(words)
        )
        if (match := _lookup(word, lexicon, allowlist))
    ]
    spans.sort()
    positions = [first for first, *_ in spans]
    rows = np.searchsorted(words.bounds, positions, "right") - 1
    hits = [
        (
            first - words.bounds[row],
            word,
            term,
            edits,
            _context_weight_at(words, row, first, last),
        )
        for row, (first, last, word, (edits, term)) in zip(rows, spans, strict=True)
    ]
    return to_list_array(
        pa.array(hits, _HIT_TYPE), np.searchsorted(positions, words.bounds)
    )


def _compute_burst_scores(hits: pa.Array) -> np.ndarray:
    """Return, per row, the maximum total hit weight following any hit within ``PASSAGE_WORDS``."""
    positions, edits, context_weights = (
        hits.values.field(name).to_numpy() for name in ("position", "edits", "context")
    )
    hit_weights = context_weights * _PER_EDIT**edits
    offsets = hits.offsets.to_numpy()
    burst_scores = np.zeros(len(hits))
    for row in np.flatnonzero(np.diff(offsets) > 1):
        row_slice = slice(offsets[row], offsets[row + 1])
        prefix_sums = np.cumsum(hit_weights[row_slice])
        window_ends = np.searchsorted(
            positions[row_slice], positions[row_slice] + PASSAGE_WORDS
        )
        burst_scores[row] = (prefix_sums[window_ends - 1] - prefix_sums).max()
    return burst_scores


def find_insults(docs: DataFrame, model: ToxicityModel = ToxicityModel()) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``hits`` (position, word, term, edits, context) per row.

    The ``outburst`` column is the total hit weight of the most toxic passage, excluding its first
    hit, so an isolated match scores 0.
    """

    def scan_batches(batches):
        lexicon = FuzzyLexicon(model.terms)
        for chunk in chunks(batches):
            words = Words(chunk["text"], ALPHANUMERIC)
            hits = _find_hits(words, lexicon, model.innocent)
            columns = [chunk["doc_id"], words.counts, hits, _compute_burst_scores(hits)]
            yield pa.record_batch(columns, schema=_HITS_SCHEMA)

    return map_batches(encoded_texts(docs), scan_batches, _HITS_SCHEMA)


def _features() -> list[Column]:
    total = F.aggregate(
        "hits",
        F.lit(0.0),
        lambda acc, hit: acc + hit.context * F.pow(_PER_EDIT, hit.edits),
    )
    density = F.greatest(
        total / (F.col("n_words") + 10), F.col("outburst") / (PASSAGE_WORDS + 10)
    )
    return [F.lit(1.0), F.log1p(total), F.log1p(1000 * density)]


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return the ``find_insults`` columns and a ``score`` in [0, 1] based only on the full text.

    Null and empty texts score the same as any text without hits. Rows are scored independently
    with no shuffle, so duplicate rows and null ids need no special handling.
    """
    logit = sum(
        weight * x for weight, x in zip(model.weights, _features(), strict=True)
    )
    return find_insults(docs, model).withColumn("score", 1 / (1 + F.exp(-logit)))


def _cluster_labelled_documents(
    docs: DataFrame, labels: DataFrame, scratch: Workspace
) -> DataFrame:
    """Return ``family``, ``toxic``, ``calibrates`` and ``has_copies`` for each labelled ``doc_id``.

    ``family`` is the minimum id in a cluster of verified near-duplicates with the same label.
    Without clustering, every rare word in a heavily duplicated toxic text would be learned as an
    insult.
    """
    targets = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int")
    ).dropna()
    targets = scratch.store(
        targets.groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic")), "labels"
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    texts = scratch.store(
        lookup_join(texts, targets, ["doc_id"], "left_semi"), "labelled"
    )
    components = near_duplicates(texts).select("doc_id", "component_id")
    members = scratch.store(lookup_join(components, targets, ["doc_id"]), "members")
    key = ["component_id", "toxic"]
    clusters = members.groupBy(key).agg(
        F.min("doc_id").alias("family"), F.count("*").alias("size")
    )
    result = lookup_join(
        members.distinct(), scratch.store(clusters, "families"), key, uses="size"
    )
    fold_expr = f"pmod(xxhash64(family), {_CALIBRATION_FOLDS}) = 0 AS calibrates"
    result = result.selectExpr(
        "doc_id", "family", "toxic", fold_expr, "size > 1 AS has_copies"
    )
    return scratch.store(result, "examples")


def _word_counts(examples: DataFrame) -> DataFrame:
    """Count the ``documents`` containing each word and how many of them are ``toxic``.

    The ``other_*`` columns exclude the calibration fold. A near-duplicate cluster counts as one
    document containing the union of its members' words.
    """
    col_names = ["word", "calibrates", "family", "documents", "toxic"]

    def count_words(batches):
        for chunk in chunks(batches):
            words = Words(chunk["text"], ALPHANUMERIC)
            vocabulary, codes = words.encoded()
            keys = np.sort(words.owners() << 32 | codes)
            rows, codes = np.divmod(keys[np.diff(keys, prepend=-1) != 0], 2**32)
            toxic, folds, cluster_ids, has_duplicates = (
                np.array(chunk[name])[rows]
                for name in ("toxic", "calibrates", "family", "has_copies")
            )
            tokens = pa.array(
                map(_normalise_word, vocabulary.to_numpy(zero_copy_only=False)),
                pa.string(),
            )
            # Pre-aggregate documents without duplicates. The rest keep their cluster id so that
            # each word is counted once per cluster.
            null_cluster_ids = pa.nulls(len(tokens), pa.int64())
            for fold in (False, True):
                mask = (folds == fold) & ~has_duplicates
                doc_counts = np.bincount(codes[mask], minlength=len(tokens))
                toxic_counts = np.bincount(codes[toxic & mask], minlength=len(tokens))
                columns = [tokens, np.full(len(tokens), fold), null_cluster_ids]
                counts = pa.record_batch(
                    [*columns, doc_counts, toxic_counts], col_names
                )
                yield counts.filter(doc_counts > 0)
            dup_idx = np.flatnonzero(has_duplicates)
            columns = [
                tokens.take(codes[dup_idx]),
                folds[dup_idx],
                cluster_ids[dup_idx],
            ]
            yield pa.record_batch(
                [*columns, np.ones_like(dup_idx), toxic[dup_idx].astype(np.int64)],
                col_names,
            )

    counts = map_batches(
        examples,
        count_words,
        "word string, calibrates boolean, family long, documents long, toxic long",
    )
    valid_counts = counts.filter(F.length("word").between(2, _LONGEST_TERM))
    valid_counts = valid_counts.groupBy("word", "calibrates", "family").agg(
        *(
            F.expr(f"if(family IS NULL, sum({name}), max({name})) AS {name}")
            for name in ("documents", "toxic")
        )
    )
    return valid_counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in ("documents", "toxic")),
        *(
            F.expr(f"sum(if(calibrates, 0, {name})) AS other_{name}")
            for name in ("documents", "toxic")
        ),
    )


def _learn_lexicon(
    counts: DataFrame, toxic_rate: float, seed_terms: Iterable[str], max_terms: int
) -> ToxicityModel:
    """Add words significantly associated with toxicity, and allowlist benign lookalikes."""
    precision = F.try_divide("toxic", "documents")
    # The log-likelihood ratio gives a Chernoff bound on seeing this many toxic documents by chance.
    # Its threshold is corrected for the number of words tested.
    llr = F.col("toxic") * F.log(precision / toxic_rate) + F.coalesce(
        (F.col("documents") - F.col("toxic"))
        * F.log((1 - precision) / (1 - toxic_rate)),
        F.lit(0),
    )
    candidates = counts.filter(F.col("documents") >= _LEAST_SUPPORT)
    significant = candidates.filter(
        (precision >= _LEAST_PRECISION) & (llr > np.log1p(candidates.count() / 10))
    )
    top_toxic = significant.orderBy(llr.desc(), "word").take(max_terms)
    terms = tuple(sorted({*seed_terms, *(row.word for row in top_toxic)}))

    def keep_lookalikes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = FuzzyLexicon(terms)
        for batch in batches:
            is_match = [bool(lexicon.meant(word)) for word in batch["word"].to_pylist()]
            yield batch.filter(pa.array(is_match, pa.bool_()))

    benign = counts.filter((precision < 0.5) & ~F.col("word").isin(*seed_terms))
    benign = benign.select("word", "documents")
    lookalikes = map_batches(benign, keep_lookalikes, benign.schema)
    top_benign = lookalikes.orderBy(F.desc("documents"), "word").take(max_terms)
    return ToxicityModel(
        terms, SEED_LOOKALIKES.difference(terms) | {row.word for row in top_benign}
    )


def _fit_logistic_regression(rows: np.ndarray, prior: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression of column 0 on the others, with a unit-variance Gaussian prior."""
    labels = rows[:, 0]
    features = rows[:, 1:]
    weights = prior
    for _ in range(_NEWTON_STEPS):
        predicted = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (labels - predicted) - (weights - prior)
        hessian = (features.T * predicted * (1 - predicted)) @ features + np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        weights = weights + step / max(1.0, np.abs(step).max())
    return tuple(weights.round(9).tolist())


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: tuple[str, ...] = SEED_TERMS,
    lexicon_words: int = LEXICON_WORDS,
    calibration_rows: int = CALIBRATION_ROWS,
) -> ToxicityModel:
    """Train a model on the documents that have a non-null ``toxic`` label.

    Words are counted across all labelled texts, once per cluster of verified near-duplicates. The
    model is shipped to every task, so it is capped at the ``lexicon_words`` most significant
    learned terms and the same number of lookalikes. Its three weights are fitted on the lowest-id
    document from each of up to ``calibration_rows`` clusters, scored with a lexicon learned without
    those clusters. A document with conflicting labels is treated as toxic. If either class has no
    examples, the model falls back to the seed terms.
    """
    with workspace(docs.sparkSession, "toxicity") as scratch:
        members = _cluster_labelled_documents(docs, labels, scratch)
        deduped = members.filter("doc_id = family")
        toxic_rate = deduped.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
        if toxic_rate in (None, 0, 1):
            return ToxicityModel(seed_terms)
        examples = lookup_join(encoded_texts(docs), members, ["doc_id"])
        counts = scratch.store(_word_counts(examples), "counts")
        train_counts = counts.selectExpr(
            "word", "other_documents AS documents", "other_toxic AS toxic"
        )
        out_of_fold_model = _learn_lexicon(
            train_counts, toxic_rate, seed_terms, lexicon_words
        )
        sample = (
            deduped.filter("calibrates")
            .orderBy(F.xxhash64("doc_id"))
            .limit(calibration_rows)
        )
        sample = scratch.store(sample, "sample")
        texts = lookup_join(
            docs.select("doc_id", "text"), sample, ["doc_id"], "left_semi"
        )
        scored = find_insults(texts, out_of_fold_model).join(sample, "doc_id")
        rows = sorted(
            scored.select(F.col("toxic").cast("double"), *_features()).collect()
        )
        weights = _fit_logistic_regression(
            np.reshape(rows, (-1, 4)), np.array(out_of_fold_model.weights)
        )
        final_model = _learn_lexicon(counts, toxic_rate, seed_terms, lexicon_words)
        return replace(final_model, weights=weights)
