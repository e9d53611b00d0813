"""Community detection on weighted graphs by modularity maximisation.

This follows the Louvain method (Blondel et al., "Fast unfolding of communities in large networks",
2008), with parallel instead of sequential moves: in each sweep most nodes move at once to their
best neighbouring community. When sweeps stop improving modularity, each community is contracted
into a single node and the process repeats on the smaller graph.
"""

from itertools import count
from operator import itemgetter

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from spokeflow.operators.graph import symmetrize_edges, relabel_edges
from spokeflow.operators.skew import (
    fits_broadcast,
    lookup_join,
    shuffle_partition_count,
)
from spokeflow.sources.scratch import materialize

# If all nodes moved together, neighbours would swap communities forever.
_MOVE_PERCENT = 70
_MAX_SWEEPS_WITHOUT_GAIN = 3
_EDGES_PER_TASK = 10_000


def _with_volumes(members: DataFrame, broadcast: bool) -> DataFrame:
    """Add the ``volume`` (total degree) of each node's community, which may be heavily skewed."""
    if broadcast:
        volume_sql = "sum(degree) OVER (PARTITION BY label) AS volume"
        return F.broadcast(members.coalesce(1).selectExpr("*", volume_sql))
    volumes = members.groupBy("label").agg(
        F.sum("degree").alias("volume"), F.count("*").alias("n")
    )
    return lookup_join(
        members, materialize(volumes, "volumes"), ["label"], uses="n"
    ).drop("n")


def _evaluate_moves(
    edges: DataFrame, members: DataFrame, total_weight: float, resolution: float
) -> DataFrame:
    """Return each node's modularity ``share``, ``best`` label and ``gain`` from moving to it."""
    community_weights = (
        edges.join(
            members.withColumnsRenamed({"node": "dst", "label": "option"}), "dst"
        )
        .groupBy(F.col("src").alias("node"), "option")
        .agg(
            F.max("volume").alias("volume"),
            F.sum("weight").alias("tie"),
            F.expr("sum(if(src = dst, 0, weight)) AS to_others"),
            F.expr("max(if(src = dst, degree, NULL)) AS own_degree"),
        )
    )
    null_model_factor = f"{resolution / total_weight!r}D * degree"
    volume_without_node = "(volume - if(option = label, degree, 0))"
    # The self-loop row carries the node's own label and degree, which avoids a second join.
    labelled_weights = community_weights.selectExpr(
        "*",
        "max(own_degree) OVER (PARTITION BY node) AS degree",
        "max(if(own_degree IS NULL, NULL, option)) OVER (PARTITION BY node) AS label",
    )
    candidates = labelled_weights.selectExpr(
        "node",
        "label",
        "degree",
        "option",
        f"(tie - {null_model_factor} * volume) / {total_weight!r}D AS share",
        f"2 * (to_others - {null_model_factor} * {volume_without_node}) / {total_weight!r}D AS fit",
    )
    return candidates.groupBy("node", "label", "degree").agg(
        F.expr("max(share) FILTER (WHERE option = label) AS share"),
        F.expr("max(struct(fit, option = label, option)).option AS best"),
        F.expr("max(fit) - max(fit) FILTER (WHERE option = label) AS gain"),
    )


def _move_nodes(
    edges: DataFrame, total_weight: float, resolution: float, min_gain: float
) -> DataFrame | None:
    """Return the best ``label`` found per ``node``, or ``None`` if merging gains too little."""
    members = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    members = materialize(members.withColumn("label", F.col("node")), "communities")
    broadcast = fits_broadcast(members)
    best_labels = None
    best_modularity = None
    stalled_sweeps = 0
    for sweep in count():
        metrics = Observation()
        moves = _evaluate_moves(
            edges, _with_volumes(members, broadcast), total_weight, resolution
        ).observe(
            metrics,
            F.sum("share").alias("modularity"),
            F.sum("gain").alias("gain"),
            F.expr("max(struct(gain, node)).node AS keenest"),
        )
        moves = materialize(moves, "communities")
        modularity, potential_gain, top_node = itemgetter(
            "modularity", "gain", "keenest"
        )(metrics.get)
        if best_modularity is None:
            best_modularity = modularity
        elif modularity > best_modularity + min_gain:
            best_labels = moves.select("node", "label")
            best_modularity = modularity
            stalled_sweeps = 0
        else:
            stalled_sweeps += 1
        if potential_gain <= min_gain or stalled_sweeps == _MAX_SWEEPS_WITHOUT_GAIN:
            return best_labels
        # Move fewer nodes after each sweep without improvement, down to just the highest-gain node.
        percent = _MOVE_PERCENT * (1 - stalled_sweeps / (_MAX_SWEEPS_WITHOUT_GAIN - 1))
        is_sampled = F.expr(f"pmod(xxhash64(node, {sweep}), 100) < {percent}")
        should_move = is_sampled | (F.col("node") == top_node)
        label = F.when(should_move, F.col("best")).otherwise(F.col("label"))
        members = moves.select("node", "degree", label.alias("label"))


def find_communities(
    edges: DataFrame, resolution: float = 1.0, min_gain: float = 1e-4
) -> DataFrame:
    """Return a community ``label`` for each ``node``.

    Edges need a positive ``weight``. Direction is ignored, and a self-loop only adds its node to
    the graph. A higher ``resolution`` gives smaller communities. Modularity gains below
    ``min_gain`` are ignored.
    """

    def sum_edge_weights(df: DataFrame) -> DataFrame:
        weights = df.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
        return materialize(weights, "links")

    # A zero-weight self-loop makes each node's current community one of its candidates.
    symmetric_edges = symmetrize_edges(edges.select("src", "dst", "weight"))
    graph = sum_edge_weights(
        symmetric_edges.selectExpr(
            "stack(2, src, dst, if(src = dst, 0D, weight), src, src, 0D) AS (src, dst, weight)"
        )
    )
    labels = graph.filter("src = dst").selectExpr("src AS node", "src AS label")
    total_weight = graph.selectExpr("sum(weight)").first()[0]
    while total_weight:
        # Cache the edges partitioned by source so sweeps aggregate per node without a new shuffle.
        num_partitions = min(
            graph.count() // _EDGES_PER_TASK + 1,
            shuffle_partition_count(graph.sparkSession),
        )
        edges_by_src = graph.repartition(num_partitions, "src").persist()
        try:
            merges = _move_nodes(edges_by_src, total_weight, resolution, min_gain)
        finally:
            edges_by_src.unpersist()
        if merges is None:
            break
        label_map = merges.selectExpr("node AS label", "label AS merged")
        labels = lookup_join(labels, label_map, ["label"]).selectExpr(
            "node", "merged AS label"
        )
        graph = sum_edge_weights(relabel_edges(graph, merges))
    return labels
