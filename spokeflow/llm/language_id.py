"""Language identification by Bayesian fusion of text content and source metadata.

    P(language | all) ∝ P(text | language) · P(declared | language) · P(language | host)

The text likelihood comes from naive Bayes over byte trigrams. The other two factors are estimated
from the input rows themselves, by summing their votes (normalised likelihoods) per group. Priors
are smoothed hierarchically: host towards domain, domain towards suffix, and suffix towards its
country's language, falling back to the corpus distribution. Each level excludes the votes of the
child being estimated (leave-one-out), so no text is counted twice.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.addresses import extract_domain, extract_host, extract_suffix
from spokeflow.llm.batches import map_batches
from spokeflow.llm.markup import FURNITURE, Page
from spokeflow.llm.selection import drop_rejected
from spokeflow.llm.words import to_list_array, chunks, flatten_binary_array, text_bytes
from spokeflow.operators.skew import lookup_join
from spokeflow.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 400
MIN_CONFIDENCE = 0.5

# Country-code TLDs, grouped by the country's primary language.
SUFFIXES = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

_BUCKET_BITS = 16
_UNSEEN_SHARE = 0.01
# Each byte appears in three trigrams, so log likelihoods are divided by three.
_TRIGRAM_OVERLAP = 3
_SMOOTHING_VOTES = 2.0
_LANGUAGE_HINT_WEIGHT = 0.8
_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?\s*([a-z]{2,3})\b""",
    r"""(?i)<meta\b[^<>]*?(?:content-language|og:locale)"""
    r"""[^<>]*?content\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Log probabilities of each trigram bucket, per language.

    The last language is ``und``, which has a uniform distribution. It scores highest for texts
    that resemble none of the training languages.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter byte, and per-text offsets."""
    translation_table = bytes(
        b if b > 127 or chr(b).isalpha() else 0 for b in range(256)
    ).lower()
    data, bounds = flatten_binary_array(texts)
    letters = np.insert(
        np.frombuffer(data.translate(translation_table), np.uint8), bounds, 0
    )
    letters_u32 = letters.astype(np.uint32)
    trigrams = letters_u32[:-2] << 16 | letters_u32[1:-1] << 8 | letters_u32[2:]
    centres = np.flatnonzero(letters[1:-1])
    buckets = trigrams[centres] * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS
    return buckets.astype(np.intp), np.searchsorted(
        centres, bounds + np.arange(len(bounds))
    )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a trigram model on the full ``text`` of every document with a ``lang`` label."""
    labelled = docs.filter(~F.col("lang").isin("", UNDETERMINED)).select(
        "lang", text_bytes()
    )
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"the lang column has more than {MAX_LANGUAGES} different values"
        )

    def count_trigrams(batches):
        counts = np.zeros((len(languages), 2**_BUCKET_BITS), np.int64)
        for chunk in chunks(batches):
            labels = chunk["lang"].to_numpy(zero_copy_only=False)
            for label in set(labels):
                buckets, _ = _hash_trigrams(chunk["text"].filter(labels == label))
                counts[languages.index(label)] += np.bincount(
                    buckets, minlength=counts.shape[1]
                )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.ravel()[cells]})

    cells = (
        map_batches(labelled, count_trigrams, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((len(languages) + 1, 2**_BUCKET_BITS))
    counts.flat[cells[0].to_numpy()] = cells[1].to_numpy()
    counts[-1] = 1
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = (1 - _UNSEEN_SHARE) * frequencies + _UNSEEN_SHARE / counts.shape[1]
    return LanguageModel(
        (*languages, UNDETERMINED), np.log(smoothed).astype(np.float32)
    )


def _compute_text_likelihoods(
    df: DataFrame, model: LanguageModel, extract_text: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Replace ``text`` with ``n_letters`` and ``vote``, the normalised per-language likelihoods."""
    broadcast_log_probs = df.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def score_batches(batches):
        for chunk in chunks(batches):
            buckets, bounds = _hash_trigrams(extract_text(chunk["text"]))
            has_letters = np.diff(bounds) > 0
            scores = np.zeros((len(chunk), len(broadcast_log_probs.value)))
            for language_idx, log_probs in enumerate(broadcast_log_probs.value):
                scores[has_letters, language_idx] = np.add.reduceat(
                    log_probs.astype(float)[buckets], bounds[:-1][has_letters]
                )
            votes = np.exp(
                (scores - scores.max(axis=1, keepdims=True)) / _TRIGRAM_OVERLAP
            )
            votes /= votes.sum(axis=1, keepdims=True)
            vote_lists = to_list_array(
                votes.ravel(), np.arange(len(bounds)) * votes.shape[1]
            )
            result = chunk.drop_columns("text").append_column(
                "n_letters", pa.array(np.diff(bounds))
            )
            yield result.append_column("vote", vote_lists)

    schema = f"{df.drop('text').schema.toDDL()}, n_letters long, vote array<double>"
    return map_batches(df, score_batches, schema)


def _normalise(weights: Column) -> Column:
    """Scale an array column so that its elements sum to 1."""

    def divide_by_total(total: Column) -> Column:
        return F.transform(weights, lambda weight: weight / total)

    return F.aggregate(
        weights, F.lit(0.0), lambda total, weight: total + weight, divide_by_total
    )


def _sum_arrays_by_key(
    df: DataFrame, keys: Iterable[str], array_col: Column, size: int, output_col: str
) -> DataFrame:
    sums = F.array(*(F.sum(F.col("share")[i]) for i in range(size)))
    return df.withColumn("share", array_col).groupBy(*keys).agg(sums.alias(output_col))


def _smooth_leave_one_out(votes_col: str, own_vote: Column, prior: Column) -> Column:
    """Normalise the votes after subtracting ``own_vote`` and adding ``prior`` pseudocounts."""
    other_votes = F.zip_with(
        votes_col, own_vote, lambda total, own: F.greatest(total - own, F.lit(0.0))
    )
    counts = F.zip_with(
        other_votes, prior, lambda count, prob: count + _SMOOTHING_VOTES * prob
    )
    return F.coalesce(_normalise(counts), prior)


def _language_hint_prior(
    hint: Column, corpus_prior: Column, languages: tuple[str, ...]
) -> Column:
    """Bias the corpus prior towards the hinted language, if any, by a fixed weight."""
    hinted = F.when(hint.isin(*languages), hint).otherwise(UNDETERMINED)

    def interpolate(language: Column, prob: Column) -> Column:
        return (
            _LANGUAGE_HINT_WEIGHT * (language == hinted).cast("int")
            + (1 - _LANGUAGE_HINT_WEIGHT) * prob
        )

    hint_prior = F.zip_with(F.lit(list(languages)), corpus_prior, interpolate)
    return F.when(hint.isNull(), corpus_prior).otherwise(hint_prior)


def _compute_host_priors(
    votes: DataFrame, corpus_prior: Column, languages: tuple[str, ...]
) -> DataFrame:
    """Compute each host's ``host_votes`` and the ``domain_prior`` estimated from related hosts.

    Each host gets one vote in its domain and each domain one in its suffix, regardless of size.
    """
    n_languages = len(languages)
    hosts = _sum_arrays_by_key(
        votes.filter("host IS NOT NULL"),
        ["host"],
        F.col("cast_vote"),
        n_languages,
        "host_votes",
    )
    host_parts = {
        "domain": extract_domain(F.col("host")),
        "suffix": extract_suffix(F.col("host")),
    }
    hosts = materialize(hosts.withColumns(host_parts), "hosts")

    def normalise_votes(column: str) -> Column:
        return F.when(F.array_max(column) > 0, _normalise(F.col(column))).otherwise(
            F.col(column)
        )

    domains = _sum_arrays_by_key(
        hosts,
        ["suffix", "domain"],
        normalise_votes("host_votes"),
        n_languages,
        "domain_votes",
    )
    domains = materialize(domains, "domains")
    suffixes = _sum_arrays_by_key(
        domains,
        ["suffix"],
        normalise_votes("domain_votes"),
        n_languages,
        "suffix_votes",
    )
    tld_map_args = [
        x
        for language, tlds in SUFFIXES.items()
        for tld in tlds.split()
        for x in (tld, language)
    ]
    tld_language = F.try_element_at(
        F.create_map(*map(F.lit, tld_map_args)), F.substring_index("suffix", ".", -1)
    )
    suffixes = materialize(
        suffixes.withColumn(
            "base", _language_hint_prior(tld_language, corpus_prior, languages)
        ),
        "suffixes",
    )

    joined = lookup_join(
        lookup_join(hosts, domains, ["suffix", "domain"]), suffixes, ["suffix"]
    )
    suffix_prior = _smooth_leave_one_out(
        "suffix_votes", normalise_votes("domain_votes"), F.col("base")
    )
    domain_prior = _smooth_leave_one_out(
        "domain_votes", normalise_votes("host_votes"), F.col("suffix_prior")
    )
    priors = joined.withColumn("suffix_prior", suffix_prior).withColumn(
        "domain_prior", domain_prior
    )
    return materialize(
        priors.select("host", "host_votes", "domain_prior"), "host-priors"
    )


def _combine_evidence(
    evidence: DataFrame, languages: tuple[str, ...], min_confidence: float
) -> DataFrame:
    """Predict each row's language from its ``vote``, ``host`` and ``declared`` language."""
    n_languages = len(languages)
    has_letters = F.col("n_letters") > 0
    votes = evidence.withColumn(
        "cast_vote",
        F.when(has_letters, F.col("vote")).otherwise(F.lit([0.0] * n_languages)),
    )
    declared_votes = materialize(
        _sum_arrays_by_key(
            votes, ["declared"], F.col("cast_vote"), n_languages, "claim_votes"
        ),
        "claims",
    )
    totals = (
        _sum_arrays_by_key(
            declared_votes, [], F.col("claim_votes"), n_languages, "votes"
        )
        .first()
        .votes
    )
    totals = np.array([(total or 0) + 1.0 for total in totals])
    corpus_prior = F.lit((totals / totals.sum()).tolist())

    with_host_priors = lookup_join(
        votes, _compute_host_priors(votes, corpus_prior, languages), ["host"], "left"
    )
    probs_given_declared = _smooth_leave_one_out(
        "claim_votes", F.col("cast_vote"), F.col("expected")
    )
    scored = (
        lookup_join(
            with_host_priors,
            declared_votes.filter("declared IS NOT NULL"),
            ["declared"],
            "left",
        )
        .withColumn(
            "expected", _language_hint_prior(F.col("declared"), corpus_prior, languages)
        )
        .withColumn(
            "claim_odds",
            F.zip_with(
                probs_given_declared, corpus_prior, lambda prob, prior: prob / prior
            ),
        )
        .withColumn(
            "prior",
            _smooth_leave_one_out(
                "host_votes",
                F.col("cast_vote"),
                F.coalesce("domain_prior", corpus_prior),
            ),
        )
        .withColumn("factors", F.arrays_zip("vote", "claim_odds", "prior"))
        .withColumn(
            "joint", F.transform("factors", lambda x: x.vote * x.claim_odds * x.prior)
        )
        .withColumn("posterior", _normalise(F.col("joint")))
    )

    def predict_language(probs_col: str) -> Column:
        best = F.lit(list(languages))[
            F.array_position(probs_col, F.array_max(probs_col)) - 1
        ]
        return F.when(has_letters, best).otherwise(UNDETERMINED)

    predictions = scored.select(
        *evidence.drop("n_letters", "vote").columns,
        predict_language("vote").alias("text_language"),
        predict_language("posterior").alias("language"),
        F.expr("if(n_letters > 0, round(array_max(posterior), 9), 0) AS confidence"),
    )
    is_known = (
        F.col("language") != UNDETERMINED
        if n_languages > 1
        else F.col("confidence") > 0
    )
    return predictions.withColumn(
        "kept", is_known & (F.col("confidence") >= min_confidence)
    )


def _extract_visible_texts(pages: pa.Array) -> pa.Array:
    """Extract page text without boilerplate such as menus, or all text if nothing else remains."""
    texts = []
    for markup in pages.to_pylist():
        segments = Page("", markup.decode(errors="replace")).contents()
        main_text = "".join(text for _, role, text in segments if role != FURNITURE)
        texts.append(
            main_text if main_text.strip() else "".join(text for *_, text in segments)
        )
    return pa.array(texts, pa.string())


def identify_pages(
    pages: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Identify the language of each HTML page.

    Returns ``page_id``, ``host``, ``declared`` and the prediction columns of
    ``identify_documents``. A null URL or missing language declaration contributes no evidence,
    and null HTML is treated as having no letters.
    """
    declarations = (
        F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
        for pattern in _DECLARATION_PATTERNS
    )
    inputs = pages.select(
        "page_id",
        extract_host(F.col("url")).alias("host"),
        F.lower(F.coalesce(*declarations)).alias("declared"),
        text_bytes("html"),
    )
    evidence = materialize(
        _compute_text_likelihoods(inputs, model, _extract_visible_texts), "evidence"
    )
    return _combine_evidence(evidence, model.languages, min_confidence)


def identify_documents(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Identify the language of each document.

    The prediction columns are ``text_language`` (from the text alone), ``language`` (from all
    evidence), ``confidence`` and ``kept``.

    A non-null ``source`` is used as the host. Null texts and texts without letters get ``und``
    with confidence 0. ``kept`` is true if the language is identified with at least
    ``min_confidence``; a model with no trained languages keeps every row that has letters. Ties
    are broken alphabetically. Duplicate rows each contribute a vote and produce an output row.
    Texts are not truncated.
    """
    inputs = docs.select(
        "doc_id",
        F.expr("source AS host"),
        F.expr("string(NULL) AS declared"),
        text_bytes(),
    )
    evidence = materialize(
        _compute_text_likelihoods(inputs, model, lambda texts: texts), "evidence"
    )
    return _combine_evidence(evidence, model.languages, min_confidence)


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Filter ``docs`` to the rows ``identify_documents`` marks ``kept``, preserving all columns.

    Each row gets its own result, even if its ID is null or duplicated.
    """

    def find_unidentified(df: DataFrame) -> DataFrame:
        return identify_documents(df, model, min_confidence).filter("NOT kept")

    return drop_rejected(docs, ["text", "source"], find_unidentified)
