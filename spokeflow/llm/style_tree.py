"""Main-text extraction with a site style tree.

The pages of a host are merged into one tree (Yi, Liu and Li, "Eliminating noisy information in web
pages for data mining", 2003). A content node is the text directly inside an element. Its importance
decreases as its sentences are spread more evenly across the host's pages. An element's importance
derives from its descendant text and increases with the diversity of its presentation styles. Both
measures are entropies, with the page count as the log base. Branches with low importance relative
to a page's main content are pruned.

Entropy gives no signal for single-page hosts and misclassifies rotating ads and reader comments as
content. To compensate, markup hints (``nav``, ``article``, ``class="comments"``) act as a prior on
each content node's importance.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.llm.addresses import extract_host
from spokeflow.llm.batches import map_batches
from spokeflow.llm.markup import ARTICLE, FURNITURE, OUTSIDE, PLAIN, Page, hash_to_long
from spokeflow.llm.words import chunks, text_bytes
from spokeflow.operators.skew import lookup_join
from spokeflow.sources.scratch import materialize, workspace


class Prior(NamedTuple):
    """Prior importance of non-repeating text, and the prior's strength as a page pseudo-count."""

    importance: float
    pages: float


PRIORS = {
    ARTICLE: Prior(1.0, 8.0),
    PLAIN: Prior(1.0, 0.25),
    OUTSIDE: Prior(0.2, 0.25),
    FURNITURE: Prior(0.0, 0.25),
}
NOISE_THRESHOLD = 0.4
STYLE_ATTENUATION = 0.9

_SENTENCE = re.compile(r"[^\s.!?|·•。][^.!?|·•。]*")
_DIGIT_BYTES = b"0123456789"
_ID_LIST_TYPE = pa.list_(pa.int64())
_OUTLINE_FIELDS = {
    "layout": pa.int64(),
    "elements": pa.list_(
        pa.struct(
            {
                "node": pa.int64(),
                "parent": pa.int64(),
                "label": pa.string(),
                "style": pa.int64(),
            }
        )
    ),
    "contents": pa.list_(
        pa.struct(
            {
                "leaf": pa.int64(),
                "role": pa.string(),
                "path": _ID_LIST_TYPE,
                "sentence": _ID_LIST_TYPE,
                "chars": _ID_LIST_TYPE,
            }
        )
    ),
}
_TEXT_RUN_FIELDS = {
    "layout": pa.int64(),
    "runs": pa.list_(pa.struct({"leaf": pa.int64(), "text": pa.string()})),
}


class StyleTree(NamedTuple):
    """Scored elements (``nodes``) and content nodes (``leaves``) for all hosts.

    ``layouts`` lists each distinct combination of leaves with its page ``count``.
    """

    nodes: DataFrame
    leaves: DataFrame
    layouts: DataFrame


def _parse_pages(
    pages: DataFrame, extract_fn: Callable[[Page], tuple], fields: dict
) -> DataFrame:
    """Parse each page into ``page_id``, ``url``, ``host`` and the fields from ``extract_fn``."""
    schema = pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "host": pa.string(), **fields}
    )

    def parse_batches(batches):
        for chunk in chunks(batches):
            raw_pages = zip(
                chunk["host"].to_pylist(), chunk["text"].to_pylist(), strict=True
            )
            rows = [
                extract_fn(Page(host, html.decode(errors="replace")))
                for host, html in raw_pages
            ]
            yield pa.record_batch(
                [*chunk.columns[:3], *zip(*rows, strict=True)], schema=schema
            )

    # Treat a page with no host as a separate single-page site.
    host = F.coalesce(
        extract_host(F.col("url")), F.xxhash64("page_id", "html").cast("string")
    )
    pages_with_host = pages.select(
        F.col("page_id").cast("long"), "url", host.alias("host"), text_bytes("html")
    )
    return map_batches(pages_with_host, parse_batches, schema)


def _extract_outline(page: Page) -> tuple:
    """Extract a page's layout, element style and sentence hashes for building the style tree."""
    elements = [
        (
            node,
            el.path[-2] if len(el.path) > 1 else None,
            el.label,
            hash_to_long(*el.children),
        )
        for node, el in page.elements.items()
    ]
    counts_by_leaf: dict[tuple, Counter] = defaultdict(Counter)
    for element, role, text in page.contents():
        if text := text.strip():
            char_counts = counts_by_leaf[
                hash_to_long(element.path[-1], role), role, element.path
            ]
            for sentence in _SENTENCE.findall(text) or [text]:
                normalised = sentence.encode().translate(None, _DIGIT_BYTES)
                char_counts[xxhash.xxh3_64_intdigest(normalised) >> 16] += len(sentence)
    contents = [
        (*leaf, list(c), list(c.values())) for leaf, c in counts_by_leaf.items()
    ]
    return hash_to_long(*sorted(leaf for leaf, *_ in contents)), elements, contents


def _runs(page: Page) -> tuple:
    """Return a page's layout hash and (leaf, text) runs. Whitespace-only runs have a null leaf."""
    runs = []
    for element, role, text in page.contents():
        leaf = hash_to_long(element.path[-1], role) if text.strip() else None
        runs.append((leaf, " ".join(f".{text}.".split())[1:-1]))
    return hash_to_long(*sorted({leaf for leaf, _ in runs if leaf is not None})), runs


def _normalised_entropy(entropy: Column, page_count: Column) -> Column:
    """Divide ``entropy`` by its maximum for ``page_count`` pages; return 0 for a single page."""
    return F.when(page_count > 1, entropy / F.log(page_count)).otherwise(0.0)


def _score_leaves(contents: DataFrame, priors: Mapping[str, Prior]) -> DataFrame:
    """Compute each content node's ``importance`` as its prior discounted by sentence entropy."""
    occurrences = contents.select("leaf", F.inline(F.arrays_zip("sentence", "chars")))
    sentences = occurrences.groupBy("leaf", "sentence").agg(
        F.sum("chars").alias("chars"), F.log(F.count("*")).alias("information")
    )
    leaf_stats = sentences.groupBy("leaf").agg(
        F.sum("chars").alias("chars"),
        F.expr("sum(chars * information) / sum(chars) AS information"),
    )
    leaves = contents.groupBy("leaf", "role", "path").agg(F.count("*").alias("pages"))
    prior_map = F.create_map(
        *(F.lit(x) for role, p in priors.items() for x in (role, list(p)))
    )
    prior = prior_map[F.col("role")]
    evidence = F.col("pages") - 1
    entropy = _normalised_entropy(F.col("information"), F.col("pages"))
    importance = prior[0] * (1 - entropy * evidence / (evidence + prior[1]))
    return (
        leaves.join(leaf_stats, "leaf")
        .withColumn("importance", importance)
        .drop("information")
    )


def _score_styles(outlines: DataFrame) -> DataFrame:
    """Compute each element's ``presentation``: style entropy, weighted higher for more styles."""
    group_cols = ("host", "node", "parent", "label")
    styles = (
        outlines.select("host", F.inline("elements"))
        .groupBy(*group_cols, "style")
        .count()
    )
    elements = styles.groupBy(*group_cols).agg(
        F.sum("count").alias("pages"),
        F.count("*").alias("styles"),
        F.expr(
            "greatest(0, ln(sum(count)) - sum(count * ln(count)) / sum(count)) AS information"
        ),
    )
    confidence = 1 - F.pow(F.lit(STYLE_ATTENUATION), "styles")
    presentation = confidence * _normalised_entropy(
        F.col("information"), F.col("pages")
    )
    return elements.withColumn("presentation", presentation).drop("information")


def _composite_importance(leaves: DataFrame, elements: DataFrame) -> DataFrame:
    """Compute element ``importance`` as presentation + (1 - presentation) * mean child importance.

    The recurrence is linear, so all levels are solved in one pass. Each leaf's noise propagates to
    all its ancestors, damped by the presentation scores along the path and weighted by text length.
    """
    ancestors = leaves.filter("importance > 0").selectExpr(
        "leaf", "chars", "importance", "posexplode(path) AS (depth, node)"
    )
    bottom_up = Window.partitionBy("leaf").orderBy(F.desc("depth"))
    damped = lookup_join(
        ancestors, elements.select("node", "presentation"), ["node"]
    ).withColumn(
        "noise",
        (1 - F.col("importance"))
        * F.product(1 - F.col("presentation")).over(bottom_up),
    )
    scores = damped.groupBy("node").agg(
        F.expr("1 - sum(chars * noise) / sum(chars) AS importance")
    )
    return elements.join(scores, "node", "left").fillna(0.0, ["importance"])


def build_style_tree(
    pages: DataFrame, priors: Mapping[str, Prior] = PRIORS
) -> StyleTree:
    """Build each host's tree with grouped aggregations, never collecting a host into one task."""
    with workspace(pages.sparkSession, "style-tree") as scratch:
        outlines = scratch.store(
            _parse_pages(pages, _extract_outline, _OUTLINE_FIELDS).drop(
                "page_id", "url"
            ),
            "outlines",
        )
        contents = outlines.select("layout", F.inline("contents"))
        leaves = materialize(_score_leaves(contents, priors), "leaves")
        elements = scratch.store(_score_styles(outlines), "elements")
        nodes = materialize(_composite_importance(leaves, elements), "nodes")
        layouts = materialize(contents.groupBy("layout", "leaf").count(), "layouts")
    return StyleTree(nodes, leaves, layouts)


def _noise_by_layout(tree: StyleTree, threshold: float) -> DataFrame:
    """Find each layout's ``noise``: leaves in branches that score far below its main content."""
    leaves = lookup_join(tree.layouts, tree.leaves, ["leaf"])
    weight = F.col("importance") * F.col("chars") / F.col("pages")
    main = F.max(F.struct(weight, "leaf", "importance", "path")).over(
        Window.partitionBy("layout")
    )
    # Exclude ancestors of the main content, since they must not be pruned.
    branches = leaves.withColumn("main", main).withColumn(
        "node",
        F.explode(F.array_append(F.array_except("path", "main.path"), F.col("leaf"))),
    )
    scores = tree.nodes.selectExpr("node", "importance AS branch_importance")
    min_importance = F.least("importance", "branch_importance")
    is_noise = (min_importance == 0) | (
        min_importance < threshold * F.col("main.importance")
    )
    layouts = lookup_join(branches, scores, ["node"], "left").groupBy("layout", "count")
    return layouts.agg(F.collect_set(F.when(is_noise, F.col("leaf"))).alias("noise"))


def extract_main_text(
    pages: DataFrame,
    threshold: float = NOISE_THRESHOLD,
    priors: Mapping[str, Prior] = PRIORS,
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each page's full HTML.

    A branch is pruned if its importance is below ``threshold`` times that of the page's main
    content, which is always retained unless the markup declares it boilerplate. Character
    references are decoded, whitespace is collapsed, and blocks are joined with a single space.
    Null HTML yields empty text. A page with a null URL is scored on its own. Duplicate rows count
    as separate pages, and each produces an output row.
    """
    noise = materialize(
        _noise_by_layout(build_style_tree(pages, priors), threshold), "noise"
    )
    # Pages without text share a layout that the tree has not counted; salt it to avoid a hot key.
    layout = F.expr(
        "if(exists(runs, run -> run.leaf IS NOT NULL), layout, xxhash64(page_id))"
    )
    parsed = _parse_pages(pages, _runs, _TEXT_RUN_FIELDS).withColumn("layout", layout)
    joined = lookup_join(parsed, noise, ["layout"], "left", uses="count")
    content_runs = F.expr(
        "filter(runs, run -> array_contains(noise, run.leaf) IS NOT TRUE).text"
    )
    text = F.trim(F.regexp_replace(F.array_join(content_runs, ""), "  +", " "))
    return joined.select("page_id", "url", text.alias("text"))
