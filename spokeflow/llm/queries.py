"""Queries that run each operator on its full input table with default parameters.

The data directory holds ``documents``, ``pages``, ``benchmark`` and ``labels`` as
``TABLE.parquet``. The SQL constants are simple DuckDB reference implementations used by the tests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.llm import (
    decontamination,
    exact_dedup,
    language_id,
    licenses,
    mixing,
    near_dedup,
    passages,
    style_tree,
    toxicity,
    warc,
)
from spokeflow.llm.license_templates import BASE_PHRASES, standard_templates
from spokeflow.operators.skew import null_safe_join
from spokeflow.sources.scratch import create_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MIX_EPOCHS = 2
FOLDS = 5

_LOWERED_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = rf"regexp_extract_all({_LOWERED_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_TOKENS_SQL = rf"regexp_extract_all({_LOWERED_SQL}, '[^\x20\x09-\x0D]+')"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from model training."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each record's metadata."""
    warc_dir = create_scratch_folder(spark, "warc").path
    warc.write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    return warc.read_warc(spark, warc_dir).select(
        "page_id",
        F.coalesce(F.length("payload"), "declared_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "declared_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


ARCHIVE_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS latest,
           payload_bytes >= 1000 AND latest != page_id AS revisits
    FROM pages)
SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
       if(revisits, latest, NULL) AS refers_to
FROM payloads"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest([words[i:i + 9] FOR i IN range(1, greatest(len(words) - 9, 1) + 1)]) AS terms
    FROM items WHERE len(words) > 0),
places AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS terms
    FROM texts, (SELECT DISTINCT width FROM windows)),
covered AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
    FROM places JOIN windows USING (width, terms)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM covered GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)"""


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    texts = style_tree.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the held-out labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.train_toxicity(docs, labels.filter(~is_held_out()))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("hits").cast("long").alias("n_hits"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page and document; rows have a ``page_id`` or a ``doc_id``."""
    docs, pages = (read_table(spark, data_dir, name) for name in ("documents", "pages"))
    model = language_id.train_language_model(docs.filter(~is_held_out()))
    return language_id.identify_documents(docs, model).unionByName(
        language_id.identify_pages(pages, model), allowMissingColumns=True
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking pairs with Jaccard similarity >= 0.75 on 5-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_TOKENS_SQL} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([words[i:i + 4] FOR i IN range(1, greatest(len(words) - 4, 1) + 1)]) AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY 1),
shared AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT src, dst FROM shared JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * shared.n >= 75 * (a.n + b.n - shared.n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts
    UNION SELECT doc_id, dst FROM reached JOIN links ON other = src)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n"""


def weighted_mix(docs: DataFrame) -> mixing.Mix:
    """Build the standard mix: 150% of all words, cyclic source weights 5, 2, 1, up to 2 epochs."""
    sizes = mixing.document_sizes(docs)
    weights = mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    return mixing.mix_sources(sizes, weights, MIX_SHARE, MIX_EPOCHS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in the standard mix, with its source's target."""
    allocations = weighted_mix(read_table(spark, data_dir, "documents")).documents
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licenses each document names or quotes; ``score`` is the maximum span coverage."""
    matches = licenses.find_licenses(
        read_table(spark, data_dir, "documents"), standard_templates(spark)
    )
    phrases = [phrase for _, phrase in BASE_PHRASES]

    def concat_labels(spans_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{spans_col}.label")), ",")

    return matches.withColumn(
        "base", F.filter("spans", lambda s: s.template.isin(phrases))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        concat_labels("base").alias("base_labels"),
        concat_labels("spans").alias("labels"),
        F.coalesce(F.array_max("spans.coverage"), F.lit(0.0)).alias("score"),
    )


BASE_LICENSE_PHRASES_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
places AS (
    SELECT doc_id, unnest(range(len(words))) AS start, unnest([
        CASE WHEN words[i:i + 1] = ['mit', 'license'] THEN 'mit'
             WHEN words[i:i + 1] = ['apache', 'license'] THEN 'apache'
             WHEN words[i:i + 2] = ['general', 'public', 'license'] THEN 'gpl' END
        FOR i IN range(1, len(words) + 1)]) AS label
    FROM texts)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(start) AS first_word,
       max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id) GROUP BY 1, 2"""


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring whitespace, and flag the one to keep."""
    docs = read_table(spark, data_dir, "documents")
    digest = F.sha2(exact_dedup.remove_whitespace(), 256).alias("text_sha256")
    digests = docs.select(*exact_dedup.row_key(), digest)
    joined = null_safe_join(
        digests, exact_dedup.exact_duplicates(docs), ["doc_id", "variant"]
    )
    return joined.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_DUPLICATE_GROUPS_SQL = r"""
SELECT doc_id,
       first(doc_id) OVER (PARTITION BY bare ORDER BY length(coalesce(text, '')) DESC, doc_id)
           AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size, keep_id = doc_id AS kept,
       sha256(bare) AS text_sha256
FROM (SELECT doc_id, text, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
      FROM documents)"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words repeated from an earlier document, allowing for edits."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents"))
