"""Detect benchmark contamination in training documents using the positional index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.llm.positional_index import build_index, indexed_documents, search
from spokeflow.llm.selection import drop_rejected
from spokeflow.llm.words import ALPHANUMERIC, word_list
from spokeflow.operators.skew import lookup_join, null_safe_join
from spokeflow.sources.scratch import materialize, workspace

WINDOW_WORDS = 10


def benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each item's distinct n-grams of ``window_words`` words as ``terms``.

    A shorter item produces a single n-gram containing all of its words.
    """
    if window_words < 1:
        raise ValueError(f"window_words must be positive, not {window_words}")
    items_df = benchmark.select(
        "item_id", word_list("text", ALPHANUMERIC).alias("words")
    )
    starts_expr = (
        f"explode(sequence(1, greatest(1, size(words) - {window_words - 1}))) AS start"
    )
    starts_df = items_df.filter("size(words) > 0").selectExpr(
        "item_id", "words", starts_expr
    )
    return starts_df.selectExpr(
        "item_id", f"slice(words, start, {window_words}) AS terms"
    ).distinct()


def _merge_match_spans(matches_df: DataFrame) -> DataFrame:
    """Merge each document's matches into disjoint ``spans`` and count their words as ``n_hit``."""
    doc_window = Window.partitionBy("doc_id").orderBy("first_word", "last_word")
    prev_max_end = F.max("last_word").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = matches_df.withColumn("opens", F.col("first_word") > prev_max_end + 1)
    span_ids_df = flagged_df.withColumn("span", F.count_if("opens").over(doc_window))
    spans_df = span_ids_df.groupBy("doc_id", "span").agg(
        F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word")
    )
    return spans_df.groupBy("doc_id").agg(
        F.expr("sum(last_word - first_word + 1) AS n_hit"),
        F.expr("sort_array(collect_list(struct(first_word, last_word))) AS spans"),
    )


def compute_contamination(
    index: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` for each indexed row.

    A word counts as a hit if it falls within a match of any n-gram of a benchmark item
    (``item_id``, ``text``); ``slop`` allows up to that many inserted words per match. Null and empty
    texts have no words in either input. Duplicate items count once, and items with a null id
    produce hits but are omitted from ``item_ids``. Rows with the same ``doc_id``, including null,
    share their hits. The index can be reused across benchmarks.
    """
    with workspace(index.sparkSession, "contamination") as scratch:
        ngrams_df = scratch.store(benchmark_windows(benchmark, window_words), "windows")
        distinct_df = ngrams_df.select("terms").distinct()
        phrase_ids_df = distinct_df.withColumn(
            "phrase_id", F.monotonically_increasing_id()
        )
        phrases_df = scratch.store(phrase_ids_df, "phrases")
        phrase_items_df = scratch.store(
            lookup_join(ngrams_df, phrases_df, ["terms"]).drop("terms"), "owners"
        )
        matches_df = scratch.store(search(index, phrases_df, slop), "matches")
        matches_by_doc = lookup_join(
            matches_df, phrase_items_df, ["phrase_id"]
        ).groupBy("doc_id")
        item_ids_df = matches_by_doc.agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )
        hits_df = null_safe_join(
            _merge_match_spans(matches_df), item_ids_df, ["doc_id"]
        )
        report_df = null_safe_join(
            indexed_documents(index), hits_df, ["doc_id"], "left"
        ).selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(spans, array()) AS spans",
            "coalesce(item_ids, array()) AS item_ids",
        )
        return materialize(report_df, "contamination")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Run :func:`compute_contamination` against a temporary index built from ``docs``."""
    with workspace(docs.sparkSession, "index") as scratch:
        return compute_contamination(
            build_index(docs, scratch.new_path("index")), benchmark, window_words, slop
        )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop rows of ``docs`` that contain a benchmark n-gram, preserving all columns.

    Each row is evaluated independently, even if its id is null or duplicated.
    """

    def find_contaminated_rows(df: DataFrame) -> DataFrame:
        return find_contamination(df, benchmark, window_words, slop).filter("n_hit > 0")

    return drop_rejected(docs, ["text"], find_contaminated_rows)
