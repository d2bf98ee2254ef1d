"""Test the iterative graph algorithms against brute-force Python reference implementations."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from rankshelf.graph import paths
from rankshelf.queries import graph, rankings
from rankshelf.queries.shared_sql import LINKS_CTE
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    collect_sorted_rows,
    settings,
    query_duckdb_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def series(tmp_path_factory):
    """Write a graph with a long directed chain, a long bidirectional chain into a hub, a cycle and an isolated node.

    The hub has many incoming edges from leaf nodes, and the cycle is a separate component.
    """
    links = [(n, n - 1) for n in range(1, 400)] + [(n, n + 1) for n in range(250, 399)]
    links += [(n, 399) for n in range(400, 500)] + [
        (500 + n, 500 + (n + 1) % 30) for n in range(30)
    ]
    products = [
        {"asin": f"P{n:03d}", "salesrank": n, "product_group": "Book"}
        for n in range(531)
    ]
    edges = [
        (f"P{source:03d}", position, f"P{target:03d}")
        for position, (source, target) in enumerate(links)
    ]
    return write_tables(
        tmp_path_factory.mktemp("series"),
        {"products": products, "similar_edges": edges},
    )


@pytest.fixture(params=["medium", "awkward", "series"])
def folder(request):
    return request.getfixturevalue(request.param)


def _load_graph(data_dir):
    asins = sorted(
        asin for (asin,) in query_duckdb_rows(data_dir, "SELECT asin FROM products")
    )
    return asins, query_duckdb_rows(data_dir, f"{LINKS_CTE} FROM links")


def _bfs_distances(links, goals):
    """Map each node that can reach a goal to ``(distance, nearest goal)``, breaking ties by the smallest goal."""
    predecessors = defaultdict(list)
    for source, target in links:
        predecessors[target].append(source)
    visited, frontier = {}, {goal: (0, goal) for goal in goals}
    while frontier:
        visited |= frontier
        candidates = [
            ((hops + 1, goal), source)
            for node, (hops, goal) in frontier.items()
            for source in predecessors[node]
        ]
        frontier = {
            source: label
            for label, source in sorted(candidates, reverse=True)
            if source not in visited
        }
    return visited


def _find_connected_components(asins, links):
    undirected_links = links + [link[::-1] for link in links]
    component_ids = {}
    for asin in asins:
        if asin not in component_ids:
            component_ids |= dict.fromkeys(
                _bfs_distances(undirected_links, [asin]), asin
            )
    return component_ids


def test_hops_to_best_seller(spark, folder):
    asins, links = _load_graph(folder)
    distances = _bfs_distances(
        links,
        [
            asin
            for _, _, asin, *_ in query_duckdb_rows(
                folder, rankings.BEST_SELLERS_BY_GROUP_SQL
            )
        ],
    )
    assert_rows_equal(
        graph.hops_to_best_seller(spark, folder),
        [(asin, *distances.get(asin, ())) for asin in asins],
    )


def test_shortcut_edges_preserve_shortest_paths(spark):
    rng = Random(1)
    random_links = {
        (n, max(n - rng.choice([-1, 1, 2, 4]), 0))
        for n in range(1, 150)
        for _ in range(3)
    }
    links = list(random_links | {(n, n - 1) for n in range(1, 150)})
    targets = create_df(spark, "node bigint", [(0,), (1,)])
    nearest = paths.find_nearest_targets(
        create_df(spark, "source bigint, target bigint", links), targets
    )
    assert_rows_equal(
        nearest,
        [(node, *label) for node, label in _bfs_distances(links, [0, 1]).items()],
    )


def test_long_better_seller_chains(spark, series):
    assert_matches_sql(
        graph.better_seller_chains(spark, series),
        graph.BETTER_SELLER_CHAINS_SQL,
        series,
    )


def test_connected_components(spark, folder):
    component_ids = _find_connected_components(*_load_graph(folder))
    sizes = Counter(component_ids.values())
    expected = [
        (asin, component_id, sizes[component_id])
        for asin, component_id in component_ids.items()
    ]
    assert_rows_equal(graph.similar_components(spark, folder), expected)


def test_pagerank_within_one_percent_for_every_node(spark, folder):
    asins, links = _load_graph(folder)
    node_index = {asin: i for i, asin in enumerate(asins)}
    n = len(asins)
    sources, targets = np.array(
        [(node_index[source], node_index[target]) for source, target in links]
    ).T
    out_degree = np.bincount(sources, minlength=n)
    expected = np.full(n, 1 / n)
    for _ in range(300):
        contributions = np.bincount(targets, expected[sources] / out_degree[sources], n)
        expected = 0.15 / n + 0.85 * (
            contributions + expected[out_degree == 0].sum() / n
        )
    actual_asins, scores = zip(
        *collect_sorted_rows(graph.similar_pagerank(spark, folder))
    )
    assert list(actual_asins) == asins
    assert sum(scores) == pytest.approx(1)
    np.testing.assert_allclose(scores, expected, rtol=0.01)


def test_communities_are_dense_connected_and_deterministic(spark, medium):
    asins, links = _load_graph(medium)
    rows = collect_sorted_rows(graph.similar_communities(spark, medium))
    community = {asin: label for asin, label, _ in rows}
    component = _find_connected_components(asins, links)
    sizes = Counter(community.values())
    assert [asin for asin, *_ in rows] == asins
    for asin, label, size in rows:
        assert (
            community[label] == label <= asin
            and size == sizes[label]
            and component[label] == component[asin]
        )

    edges = {frozenset(link) for link in links}
    degree_sums = Counter(community[node] for edge in edges for node in edge)
    n_internal_edges = sum(community[x] == community[y] for x, y in edges)
    assert (
        n_internal_edges / len(edges)
        - sum((n / 2 / len(edges)) ** 2 for n in degree_sums.values())
        >= 0.75
    )

    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        assert collect_sorted_rows(graph.similar_communities(spark, medium)) == rows
