"""Graph algorithms implemented as iterative joins. Edges have ``src`` and ``dst`` columns.

Each pass materializes its result in shared scratch space, so query plans stay short and losing an
executor costs at most one pass. Only a few convergence metrics are collected to the driver.
"""

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.operators.skew import fits_broadcast, lookup_join
from spokeflow.sources.scratch import materialize, workspace

EDGES_PER_TASK = 500_000

_RANK_STEPS_PER_PASS = 10
_PATH_STEPS_PER_PASS = 5
_RIDGE = 1e-14


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse in a single scan."""
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", *other_cols)


def distinct_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as ``node``."""
    return edges.selectExpr("explode(array(src, dst)) AS node").distinct()


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each endpoint with its ``label`` from a materialized table keyed by ``node``."""
    for endpoint in ("src", "dst"):
        lookup = labels.selectExpr(f"node AS {endpoint}", "label")
        edges = (
            lookup_join(edges, lookup, [endpoint])
            .drop(endpoint)
            .withColumnRenamed("label", endpoint)
        )
    return edges


def _materialize_edges(edges: DataFrame) -> DataFrame:
    """Materialize edges for repeated joins, and broadcast them if their measured size allows."""
    materialized = materialize(edges, "edges")
    return F.broadcast(materialized) if fits_broadcast(materialized) else materialized


def _min_hash_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Set each node's ``label`` to the lowest-hash node among itself and its neighbours."""
    endpoints = (
        f"struct(xxhash64({col}, {seed}) AS luck, {col} AS id)"
        for col in ("src", "dst")
    )
    neighbourhoods = symmetrize_edges(edges).groupBy(F.col("src").alias("node"))
    return neighbourhoods.agg(F.expr(f"min(least({', '.join(endpoints)})).id AS label"))


def _contract_within_partitions(edges: DataFrame, seed: int, limit: int) -> DataFrame:
    """Rewrite each partition as star graphs, ``limit`` edges at a time, preserving components.

    Each star is rooted at its lowest-hash node, into which the pass with that ``seed`` merges it.
    """

    def build_star_edges(table: pa.Table) -> pa.RecordBatch:
        encoded = pa.concat_arrays(
            [*table["src"].chunks, *table["dst"].chunks]
        ).dictionary_encode()
        pairs = encoded.indices.to_numpy().reshape(2, -1)
        node_hashes = np.empty(len(encoded.dictionary), np.int64)
        node_hashes[pairs] = [
            table[name].to_numpy() for name in ("src_luck", "dst_luck")
        ]
        order = np.argsort(node_hashes)
        nodes = encoded.dictionary.take(order)
        pairs = np.argsort(order)[pairs]
        parent = np.arange(len(nodes))
        while ((roots := parent[pairs])[0] != roots[1]).any():
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while ((grandparent := parent[parent]) != parent).any():
                parent = grandparent
        return pa.record_batch({"src": nodes, "dst": nodes.take(parent)})

    def contract_partition(batches):
        buffer, size = [], 0
        for chunk in (
            batch[i : i + limit]
            for batch in batches
            for i in range(0, len(batch), limit)
        ):
            if size + len(chunk) > limit:
                yield build_star_edges(pa.Table.from_batches(buffer))
                buffer, size = [], 0
            buffer.append(chunk)
            size += len(chunk)
        if buffer:
            yield build_star_edges(pa.Table.from_batches(buffer))

    if limit < 2:
        return edges
    hashes = (f"xxhash64({col}, {seed}) AS {col}_luck" for col in ("src", "dst"))
    dtype = edges.schema["src"].dataType.simpleString()
    return edges.selectExpr("src", "dst", *hashes).mapInArrow(
        contract_partition, f"src {dtype}, dst {dtype}"
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``component_id`` (the component's smallest node) and ``component_size`` per ``node``.

    Direction is ignored, and a self-loop only adds its node to the graph. Uses randomised
    contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020): every
    node merges into the lowest-hash node in its neighbourhood. The graph shrinks by a constant
    factor per pass, so even a long chain needs only O(log n) passes. Iteration stops when no edges
    remain. Before each pass, every task contracts its own edges, ``edges_per_task`` at a time,
    which eliminates most passes. Hubs and giant components are hot join keys and are split to
    mitigate skew.
    """
    with workspace(edges.sparkSession, "components") as scratch:
        graph = _contract_within_partitions(
            edges.select("src", "dst"), 0, edges_per_task
        )
        graph, label_history = scratch.store(graph, "links"), []
        while not label_history or not graph.isEmpty():
            label_history.append(
                scratch.store(_min_hash_labels(graph, len(label_history)), "merges")
            )
            merged = relabel_edges(graph, label_history[-1]).filter("src != dst")
            ordered = merged.selectExpr(
                "least(src, dst) AS src", "greatest(src, dst) AS dst"
            )
            graph = _contract_within_partitions(
                ordered.distinct(), len(label_history), edges_per_task
            )
            graph = scratch.store(graph, "links")
        labels = label_history.pop()
        for merges in reversed(label_history):
            label_map = scratch.store(
                labels.selectExpr("node AS label", "label AS merged"), "labels"
            )
            joined = lookup_join(merges, label_map, ["label"], "left")
            labels = joined.selectExpr("node", "coalesce(merged, label) AS label")
        labels = materialize(labels, "labels")
    components = labels.groupBy("label").agg(
        F.min("node").alias("component_id"), F.count("node").alias("component_size")
    )
    components = materialize(components, "components")
    result = lookup_join(
        labels, components, ["label"], uses="component_size", unique="node"
    )
    return result.drop("label")


def _run_page_rank_pass(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run several PageRank iterations from ``x0``, keeping each iterate as a column."""
    for step in range(1, _RANK_STEPS_PER_PASS + 1):
        previous_iterates = (
            F.expr(f"max(if(keeps, x{i}, NULL)) AS x{i}") for i in range(step)
        )
        contributions = scores.withColumnRenamed("node", "src").join(transitions, "src")
        scores = contributions.groupBy(F.col("dst").alias("node")).agg(
            *previous_iterates, F.expr(f"1 + sum(share * x{step - 1}) AS x{step}")
        )
    return scores


def _extrapolation_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Return weights summing to 1 that minimise the norm of the combined iterate differences."""
    scale = np.sqrt(np.diag(gram_matrix))
    correlations = gram_matrix / np.outer(scale, scale) + _RIDGE * np.eye(len(scale))
    weights = np.linalg.solve(correlations, 1 / scale) / scale
    return weights / weights.sum()


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted PageRank ``score`` per ``node``, with L1 error at most ``tolerance``.

    Dangling nodes (no outgoing edges) distribute their score uniformly. This only rescales the
    solution, so the iteration omits it and the result is normalised once at the end. Between passes
    the iterates are combined by reduced rank extrapolation (Sidi, "Vector extrapolation methods
    with applications to solution of large systems of equations and to PageRank computations",
    2008), which saves most of the roughly 100 iterations that loosely connected clusters need.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    edges = materialize(edges.select("src", "dst", "weight"), "edges")
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    shares = edges.join(out_weights, "src").selectExpr(
        "src", "dst", f"{damping!r}D * weight / total AS share", "false AS keeps"
    )
    # A zero-weight self-loop carries each node's previous iterates through the aggregation.
    transitions = _materialize_edges(
        shares.union(distinct_nodes(edges).selectExpr("node", "node", "0D", "true"))
    )
    scores = distinct_nodes(edges).selectExpr("node", f"{1 / (1 - damping)!r}D AS x0")

    last = _RANK_STEPS_PER_PASS
    pairs = list(combinations_with_replacement(range(last), 2))
    products_sql = ", ".join(f"(x{i + 1} - x{i}) * (x{j + 1} - x{j})" for i, j in pairs)
    extrapolate, previous_error = True, np.inf
    while True:
        iterates = materialize(_run_page_rank_pass(scores, transitions), "scores")
        terms = iterates.selectExpr(
            f"posexplode(array(x{last}, abs(x{last} - x{last - 1}), {products_sql}))"
        )
        sums = [total for _, total in sorted(terms.groupBy("pos").sum("col").collect())]
        total_score, l1_delta, *inner_products = sums or (1.0, 0.0)
        error = 2 * damping / (1 - damping) * l1_delta / total_score
        if error <= tolerance:
            return iterates.selectExpr("node", f"x{last} / {total_score!r}D AS score")
        # Plain iteration always converges. Fall back to it permanently if extrapolation does worse.
        extrapolate = extrapolate and error <= previous_error * damping**last
        previous_error = error
        x0_sql = f"x{last}"
        if extrapolate:
            gram_matrix = np.zeros((last, last))
            for (i, j), total in zip(pairs, inner_products, strict=True):
                gram_matrix[i, j] = gram_matrix[j, i] = total
            for step, weight in enumerate(_extrapolation_weights(gram_matrix), start=1):
                x0_sql += f" + {float(weight)!r}D * (x{step} - x{last})"
        scores = iterates.selectExpr("node", f"greatest({x0_sql}, 1D) AS x0")


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` from any source ``node``, and the fewest ``hops`` at that cost.

    Edge costs must be non-negative. Unreachable nodes are omitted. Each step relaxes only the
    outgoing edges of nodes that improved in the previous step, until no node improves.
    """
    sources = materialize(sources.select("node").distinct(), "sources")
    edges = materialize(
        edges.selectExpr("src", "dst", "cost AS step_cost", "1 AS step"), "edges"
    )
    # A zero-cost self-loop carries each node's current best path through the aggregation.
    self_loops = (
        distinct_nodes(edges)
        .union(sources)
        .distinct()
        .selectExpr("node", "node", "0L", "0")
    )
    graph = _materialize_edges(edges.union(self_loops))
    paths = sources.selectExpr("node", "0L AS cost", "0 AS hops", "true AS improved")
    path_sql = "named_struct('cost', cost + step_cost, 'hops', hops + step, 'improved', step = 1)"
    while not paths.filter("improved").isEmpty():
        for _ in range(_PATH_STEPS_PER_PASS):
            expanded = paths.withColumnRenamed("node", "src").join(graph, "src")
            candidates = expanded.filter("improved OR step = 0").groupBy(
                F.col("dst").alias("node")
            )
            paths = candidates.agg(F.expr(f"min({path_sql}) AS best")).select(
                "node", "best.*"
            )
        paths = materialize(paths, "paths")
    return paths.drop("improved")
