"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

Every edge points from a ``node`` to a smaller ``parent``. Both steps preserve connectivity and never increase the edge
count. The algorithm converges when each component is a star centred on its smallest node. Adjacency lists are never
collected, so the cost of a high-degree node is linear in its edges.
"""

from pyspark.sql import DataFrame

from rankshelf.functions.expressions import named_exprs
from rankshelf.operators.joins import skew_join
from rankshelf.sources.scratch import MaterializedResult, save


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*named_exprs(lowest="min(parent)"))


def large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbours and itself."""
    joined = skew_join(
        edges,
        _get_min_parents(edges).withColumnRenamed("node", "parent"),
        "parent",
        "left",
    )
    return joined.selectExpr("node", "coalesce(lowest, parent) AS parent")


def small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    joined = skew_join(edges, _get_min_parents(edges), "node")
    return joined.selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, true, parent, false) AS (id, is_leaf)")
    node_stats = endpoints.groupBy("id").agg(
        *named_exprs(n_edges="count(*)", is_leaf="bool_or(is_leaf)")
    )
    return node_stats.where("is_leaf AND n_edges > 1").count() == 0


def connected_components(links: DataFrame) -> MaterializedResult:
    """Map each ``node`` to the smallest id in its component, given undirected ``links`` between ids ``a`` and ``b``.

    That id is returned as ``parent``; the smallest node itself has no row. Duplicate edges, self-loops and nulls do
    not affect the result.
    """
    edges = save(
        links.where("a != b").selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS parent"
        ),
        "stars",
    )
    while not _is_star_forest(edges.rows):
        previous_edges = edges
        edges = save(small_star(large_star(edges.rows)), "stars")
        previous_edges.release()
    return edges
