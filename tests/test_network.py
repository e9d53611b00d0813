"""Test graph algorithms and neighbour search against brute force on small synthetic graphs."""

import heapq
import itertools
import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from spokeflow.operators.communities import find_communities
from spokeflow.operators.graph import connected_components, page_rank, shortest_paths
from spokeflow.reports import network
from tests.comparison import assert_rows_equal
from tests.conditions import NO_BROADCAST
from tests.made_up import LONG_MAX, LONG_MIN, make_df, make_trip

ROUTES_SQL = """
    SELECT start_station_id, end_station_id, count(*) FROM trips
    WHERE start_station_id != end_station_id GROUP BY ALL"""


def make_edges_df(spark, edges, value_col="weight"):
    return spark.createDataFrame(edges, f"src bigint, dst bigint, {value_col} bigint")


def reference_pagerank(edges, damping=0.85) -> dict:
    nodes = sorted({node for src, dst, _ in edges for node in (src, dst)})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        adjacency[nodes.index(dst), nodes.index(src)] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * adjacency / adjacency.sum(axis=0)
    scores = np.linalg.solve(
        coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
    )
    return dict(zip(nodes, scores, strict=True))


def dijkstra(edges, source) -> list[tuple]:
    visited, frontier = {}, [(0, 0, source)]
    while frontier:
        cost, hops, node = heapq.heappop(frontier)
        if node not in visited:
            visited[node] = cost, hops
            for _, dst, edge_cost in (edge for edge in edges if edge[0] == node):
                heapq.heappush(frontier, (cost + edge_cost, hops + 1, dst))
    return [(node, *path) for node, path in visited.items()]


def modularity(edges, labels) -> float:
    total_weight = sum(weight for *_, weight in edges)
    volumes = Counter()
    for src, dst, weight in edges:
        volumes[labels[src]] += weight
        volumes[labels[dst]] += weight
    internal_weight = sum(
        weight for src, dst, weight in edges if labels[src] == labels[dst]
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def greedy_modularity_communities(edges) -> dict:
    """Merge the pair of communities with the highest modularity gain until no merge improves it."""
    labels = {node: node for src, dst, _ in edges for node in (src, dst)}
    total_weight = sum(weight for *_, weight in edges)
    while True:
        volumes, cut_weights = Counter(), Counter()
        for src, dst, weight in edges:
            a, b = sorted((labels[src], labels[dst]))
            volumes[a] += weight
            volumes[b] += weight
            cut_weights[a, b] += weight if a != b else 0
        gain, a, b = max(
            (cut - volumes[a] * volumes[b] / (2 * total_weight), a, b)
            for (a, b), cut in cut_weights.items()
        )
        if gain <= 0:
            return labels
        labels = {node: a if label == b else label for node, label in labels.items()}


@pytest.mark.parametrize("links_per_task", [0, 40, 1_000])
def test_connected_components_of_long_chain_pair_and_isolated_node(
    spark, links_per_task
):
    chain = random.Random(1).sample(range(1_000), 300)
    edges = [(a, b, 1) for a, b in itertools.pairwise(chain)]
    edges += [(LONG_MAX, LONG_MIN, 1), (5_000, 5_000, 1)]
    expected = [(node, min(chain), 300) for node in chain]
    expected += [(LONG_MAX, LONG_MIN, 2), (LONG_MIN, LONG_MIN, 2), (5_000, 5_000, 1)]
    assert_rows_equal(
        connected_components(make_edges_df(spark, edges), links_per_task), expected
    )


def test_small_graph_is_merged_within_existing_partitions(spark, monkeypatch):
    chain = spark.range(0, 400, 1, 4).selectExpr("id AS src", "id + 1 AS dst")
    map_in_arrow = type(chain).mapInArrow
    partition_counts = []

    def map_in_arrow_spy(df, *args):
        partition_counts.append(df.rdd.getNumPartitions())
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(chain), "mapInArrow", map_in_arrow_spy)
    assert_rows_equal(
        connected_components(chain), [(node, 0, 401) for node in range(401)]
    )
    assert partition_counts[0] == 4


def test_giant_component_does_not_skew_partitions(spark, configure):
    configure(NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"})
    star_edges = spark.range(3_000).selectExpr("id AS src", "0L AS dst")
    actual = (
        connected_components(star_edges)
        .selectExpr("component_size", "spark_partition_id()")
        .collect()
    )
    assert {row.component_size for row in actual} == {3_000}
    assert max(Counter(actual).values()) < 1_000


def test_page_rank_handles_dangling_nodes_cycles_and_disconnected_components(spark):
    rng = random.Random(2)
    edges = [
        (rng.randrange(20), rng.randrange(25), rng.choice([1, 2, 500]))
        for _ in range(50)
    ]
    edges += [(100, 101, 1), (101, 100, 1), (102, 100, 7)]
    actual = dict(page_rank(make_edges_df(spark, edges)).collect())
    assert actual == pytest.approx(reference_pagerank(edges), abs=1e-9)


def test_shortest_paths_minimize_cost_then_hop_count(spark):
    edges = [(node, node + 1, 1) for node in range(12)]
    edges += [(0, 12, 100), (0, 3, 3), (12, 0, 0), (50, 0, 1)]
    actual = shortest_paths(
        make_edges_df(spark, edges, "cost"), spark.range(1).toDF("node")
    )
    assert_rows_equal(actual, dijkstra(edges, 0))


def test_hub_without_routes_reaches_only_itself(spark):
    assert network.travel_times_from_hub(make_df(spark, [make_trip()])).collect() == [
        (1, 0, 0)
    ]


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST])
def test_community_detection_recovers_loosely_connected_cliques(
    spark, configure, settings
):
    configure(settings)
    cliques = [range(start, start + 6) for start in (0, 10, 20, 30)]
    edges = [
        (a, b, 5) for clique in cliques for a, b in itertools.combinations(clique, 2)
    ]
    edges += [(0, 10, 1), (11, 20, 1), (21, 30, 1), (31, 1, 1), (99, 99, 3)]
    members = defaultdict(list)
    for node, label in sorted(find_communities(make_edges_df(spark, edges)).collect()):
        members[label].append(node)
    assert sorted(members.values()) == [*map(list, cliques), [99]]


def _haversine_km(a, b) -> float:
    (phi1, lam1), (phi2, lam2) = (map(math.radians, point) for point in (a, b))
    lon_term = math.cos(phi1) * math.cos(phi2) * math.sin((lam2 - lam1) / 2) ** 2
    return (
        2 * 6371.0 * math.asin(math.sqrt(math.sin((phi2 - phi1) / 2) ** 2 + lon_term))
    )
