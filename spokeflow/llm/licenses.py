"""Detection of licence names and notices by diagonal voting.

Word n-grams from the corpus are joined to template n-grams on their hash. A match at word ``p``
of a document and word ``q`` of a template votes for the diagonal ``p - q``, the template's implied
start position. Inserted or deleted words shift the rest of a notice to a neighbouring diagonal,
so nearby diagonals are merged into a band. Bands with enough votes are then verified against the
document text (Pearson and Lipman, "Improved tools for biological sequence comparison", 1988).
"""

from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.llm.batches import map_batches
from spokeflow.llm.exact_dedup import row_key
from spokeflow.llm.words import (
    ALPHANUMERIC,
    Words,
    to_list_array,
    chunks,
    gram_hashes,
    text_bytes,
    word_list,
)
from spokeflow.operators.skew import lookup_join
from spokeflow.sources.scratch import materialize

GRAM_WORDS = 3

_ROW_KEY = ["doc_id", "variant"]
# Minimum intersection over union for two spans to count as matching the same passage.
_SPAN_OVERLAP_THRESHOLD = 0.75
_SPAN_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "last_word": pa.int64(),
        "label": pa.string(),
        "template": pa.string(),
        "coverage": pa.float64(),
        "text": pa.string(),
    }
)
_FINDINGS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "spans": pa.list_(_SPAN_TYPE)}
)


def _explode_ngrams(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode ``text`` into one row per n-gram, with ``width``, ``position`` and ``gram`` hash."""

    def hash_ngrams(batches):
        for chunk in chunks(batches):
            words = Words(chunk["text"], ALPHANUMERIC)
            hashes = words.hashes()
            keys = chunk.drop_columns("text")
            for width in widths:
                ngrams, bounds = gram_hashes(hashes, words.bounds, width)
                result = keys.append_column(
                    "width", pa.array(np.full(len(chunk), width, np.int32))
                )
                yield result.append_column(
                    "grams", to_list_array(ngrams.view(np.int64), bounds)
                )

    keys = texts.drop("text")
    hashed = map_batches(
        texts, hash_ngrams, f"{keys.schema.toDDL()}, width int, grams array<long>"
    )
    return hashed.select(
        *keys.columns, "width", F.posexplode("grams").alias("position", "gram")
    )


def _prepare_templates(
    templates: DataFrame, gram_words: int
) -> tuple[DataFrame, list[int]]:
    """Return the tokenised templates with their match thresholds, and the n-gram widths they use.

    ``slack`` is the number of word edits allowed. Each edit invalidates at most ``width``
    n-grams, which gives ``sure_votes``, a lower bound on the votes for a true match.
    """
    coverage = F.coalesce(F.col("min_coverage").cast("double"), F.lit(1.0))
    non_null = templates.select(
        "label", "template", coverage.alias("min_coverage")
    ).dropna()
    tokenised = non_null.distinct().withColumn(
        "words", word_list("template", ALPHANUMERIC)
    )
    with_slack = tokenised.filter("size(words) > 0").selectExpr(
        "xxhash64(label, template, min_coverage) AS template_id",
        "label",
        "template",
        "CAST(words AS array<binary>) AS words",
        f"least(size(words), {gram_words}) AS width",
        "size(words) - ceil(least(min_coverage, 1) * size(words) - 1e-9) AS slack",
    )
    min_votes = F.expr("greatest(1, size(words) - width + 1 - width * slack)")
    prepared = materialize(with_slack.withColumn("sure_votes", min_votes), "templates")
    return prepared, sorted(
        row.width for row in prepared.select("width").distinct().collect()
    )


def _find_candidate_bands(votes: DataFrame) -> DataFrame:
    """Group nearby diagonals per document and template, keeping the bands with enough votes."""
    group_keys = [*_ROW_KEY, "template_id", "slack", "sure_votes"]
    diagonals = votes.groupBy(*group_keys, "diagonal").agg(F.count("*").alias("votes"))
    window = Window.partitionBy(*group_keys).orderBy("diagonal")
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > F.col("slack")
    with_band_ids = diagonals.withColumn("apart", is_new_band).withColumn(
        "band", F.count_if("apart").over(window)
    )
    return (
        with_band_ids.groupBy(*group_keys, "band")
        .agg(
            F.sum("votes").alias("votes"),
            F.expr(
                "sort_array(collect_list(struct(-votes, diagonal))).diagonal AS diagonals"
            ),
        )
        .filter("votes >= sure_votes")
        .select(*_ROW_KEY, "template_id", "diagonals")
    )


def _verify_band(
    words: Words, row: int, band: dict
) -> Iterator[tuple[tuple, int | None]]:
    """Align a template with the text along a band's diagonals, in descending vote order.

    Yields ``(span, score)`` pairs. The score is the number of matched words minus insertions and
    deletions, or ``None`` if the template requires an exact match.
    """
    template = band["words"]
    slack = band["slack"]
    row_offset = words.bounds[row]
    covered_positions: set[int] = set()
    for diagonal in band["diagonals"]:
        if diagonal + len(template) // 2 in covered_positions and slack:
            continue
        positions = range(
            max(diagonal - slack, 0),
            min(diagonal + len(template) + slack, words.counts[row]),
        )
        window_words = [
            words.data[
                words.starts[row_offset + i] : words.ends[row_offset + i]
            ].lower()
            for i in positions
        ]
        *blocks, _ = SequenceMatcher(
            None, window_words, template, autojunk=False
        ).get_matching_blocks()
        n_matched = sum(block.size for block in blocks)
        if blocks and n_matched >= len(template) - slack:
            first = positions[blocks[0].a]
            last = positions[blocks[-1].a + blocks[-1].size - 1]
            covered_positions.update(range(first, last + 1))
            text = words.data[
                words.starts[row_offset + first] : words.ends[row_offset + last]
            ]
            match_fields = (band["label"], band["template"], n_matched / len(template))
            score = (
                3 * n_matched - len(template) - (last + 1 - first) if slack else None
            )
            yield (first, last, *match_fields, text.decode(errors="replace")), score


def _select_best_matches(scores: dict[tuple, int | None]) -> list[tuple]:
    """Drop fuzzy matches that are outscored by a different label on the same passage.

    Licences share wording, so one passage can match templates from several of them.
    """
    spans, suppressed, active_spans = sorted(scores), set(), []
    for span in (span for span in spans if scores[span] is not None):
        first, last, label, *_ = span
        active_spans = [other for other in active_spans if other[1] >= first]
        for other in active_spans:
            other_first, other_last, other_label, *_ = other
            overlap = min(last, other_last) + 1 - first
            is_same_passage = overlap >= _SPAN_OVERLAP_THRESHOLD * (
                max(last, other_last) + 1 - other_first
            )
            if (
                is_same_passage
                and label != other_label
                and scores[span] != scores[other]
            ):
                suppressed.add(min(span, other, key=scores.get))
        active_spans.append(span)
    return [span for span in spans if span not in suppressed]


def find_licenses(
    docs: DataFrame, templates: DataFrame, gram_words: int = GRAM_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the matched licence ``spans`` in text order for each row.

    ``templates`` has columns ``label``, ``template`` and ``min_coverage``, the fraction of template
    words that must appear in order. If it is 1 or null, the words must be consecutive and every
    occurrence is reported. Each span has zero-based ``first_word`` and ``last_word`` positions,
    ``label``, ``template``, ``coverage`` and the matched ``text``.

    Matching ignores ASCII case and ASCII punctuation. Null and empty texts have no spans, templates
    with no words or no label are ignored, and duplicate rows each get the same result. When fuzzy
    templates with different labels match the same passage, only the best match is reported.
    """
    if gram_words < 1:
        raise ValueError(f"gram_words must be positive, not {gram_words}")
    templates, widths = _prepare_templates(templates, gram_words)
    template_texts = templates.selectExpr(
        "template_id", "slack", "sure_votes", "width AS own_width", "template"
    )
    template_ngrams = _explode_ngrams(
        template_texts.withColumn("text", text_bytes("template")).drop("template"),
        widths,
    )
    template_ngrams = template_ngrams.filter("width = own_width").drop(
        "width", "own_width"
    )
    template_ngrams = materialize(
        template_ngrams.withColumnRenamed("position", "offset"), "template-grams"
    )

    texts = docs.select(*row_key(), text_bytes())
    matches = lookup_join(_explode_ngrams(texts, widths), template_ngrams, ["gram"])
    bands = _find_candidate_bands(
        matches.withColumn("diagonal", F.col("position") - F.col("offset"))
    )
    bands_by_doc = lookup_join(bands, templates, ["template_id"]).groupBy(*_ROW_KEY)
    band = F.struct("label", "template", "words", "slack", "diagonals")
    candidates = materialize(
        bands_by_doc.agg(F.collect_list(band).alias("bands")), "bands"
    )

    def verify_candidates(batches):
        for chunk in chunks(batches):
            words = Words(chunk["text"], ALPHANUMERIC)
            spans = [
                _select_best_matches(
                    {
                        span: score
                        for band in bands or ()
                        for span, score in _verify_band(words, row, band)
                    }
                )
                for row, bands in enumerate(chunk["bands"].to_pylist())
            ]
            yield pa.record_batch(
                [chunk["doc_id"], words.counts, spans], schema=_FINDINGS_SCHEMA
            )

    return map_batches(
        lookup_join(texts, candidates, _ROW_KEY, "left"),
        verify_candidates,
        _FINDINGS_SCHEMA,
    )
