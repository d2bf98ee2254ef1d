"""Connected components and community detection on the undirected similar-product graph.

Both algorithms are multilevel: propagate labels for several iterations, contract nodes that share a label into one,
and repeat on the much smaller graph. Graphs are symmetric edge lists ``(node, other)``, with each edge stored in both
directions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from rankshelf.functions.expressions import to_micros_sql, named_exprs
from rankshelf.graph.links import get_neighbour_pairs
from rankshelf.operators.joins import skew_join
from rankshelf.operators.layout import Layout, layout_of
from rankshelf.sources.scratch import Workspace, materialize, save

COMPONENT_STEPS = 6

# Community detection has converged when an iteration or level improves modularity by less than this.
MIN_MODULARITY_GAIN = 0.01

# Fraction of a contracted node's internal weight that counts towards keeping its current label.
INERTIA = 0.15


def find_similar_components(edges: DataFrame, products: DataFrame) -> DataFrame:
    """Assign each product to its connected component, identified by the component's smallest asin."""
    return _assign_cluster_ids(
        products,
        compute_component_labels(_build_symmetric_edges(edges, products)),
        "component",
    )


def detect_similar_communities(edges: DataFrame, products: DataFrame) -> DataFrame:
    """Assign each product to a densely linked community, identified by the community's smallest asin."""
    return _assign_cluster_ids(
        products,
        compute_community_labels(_build_symmetric_edges(edges, products)),
        "community",
    )


def _build_symmetric_edges(edges: DataFrame, products: DataFrame) -> DataFrame:
    return get_neighbour_pairs(edges, products).selectExpr(
        "stack(2, low, high, high, low) AS (node, other)"
    )


def _assign_cluster_ids(
    products: DataFrame, labels: DataFrame, prefix: str
) -> DataFrame:
    clusters = labels.groupBy("label").agg(
        *named_exprs(smallest="min(node)", size="count(*)")
    )
    members = skew_join(labels, clusters, "label").withColumnRenamed("node", "asin")
    return products.join(members, "asin", "left").selectExpr(
        "asin",
        f"coalesce(smallest, asin) AS {prefix}_asin",
        f"coalesce(size, 1) AS {prefix}_size",
    )


def compute_component_labels(edges: DataFrame) -> DataFrame:
    """Return ``(node, label)`` with one label per connected component.

    Each node takes the smallest label within ``COMPONENT_STEPS`` hops. Labels are rehashed at each level, so even a
    sorted chain shrinks by about that factor per level. xxhash64 is collision-free on bigint inputs.
    """
    graph = save(edges, "arcs")
    nodes = graph.rows.select("node").distinct()
    seed_labels = materialize(
        nodes.withColumn("label", monotonically_increasing_id()), "nodes"
    )
    labels_by_level = []
    while True:
        edges_with_loops = graph.rows.unionByName(
            seed_labels.selectExpr("node", "node AS other")
        )
        labels = seed_labels.selectExpr("node", "xxhash64(label) AS label")
        for _ in range(COMPONENT_STEPS):
            neighbour_labels = skew_join(
                edges_with_loops, labels.toDF("other", "label"), "other"
            )
            labels = neighbour_labels.groupBy("node").agg(
                *named_exprs(label="min(label)")
            )
        labels_by_level.append(materialize(labels, "labels"))
        contracted_edges = (
            _relabel_edges(graph.rows, labels_by_level[-1])
            .where("node <> other")
            .distinct()
        )
        previous = graph
        graph = save(contracted_edges, "arcs", n="count(*)")
        previous.release()
        if not graph.totals["n"]:
            return _resolve_final_labels(labels_by_level)
        seed_labels = graph.rows.selectExpr("node", "node AS label").distinct()


def compute_community_labels(edges: DataFrame) -> DataFrame:
    """Return ``(node, label)`` using label propagation, with each neighbour's vote weighted by modularity gain.

    Each level propagates labels until modularity converges, and levels are added until it stops improving.
    """
    with Workspace() as workspace:
        graph = workspace.save(
            edges.selectExpr("*", "1L AS weight"), "arcs", total="greatest(count(*), 1)"
        )
        weighted_edges, total_weight, labels_by_level, best_modularity = (
            graph.rows,
            graph.totals["total"],
            [],
            -1.0,
        )
        while True:
            with Workspace() as level_workspace:
                layout = layout_of(weighted_edges, "other", level_workspace)
                votes = layout.pin(
                    _compute_edge_votes(
                        weighted_edges, layout, total_weight, level_workspace
                    ),
                    "node",
                    level_workspace,
                )
                labels, modularity = _propagate_labels(
                    votes, layout, total_weight, workspace
                )
                if modularity > best_modularity:
                    labels_by_level.append(labels)
                if modularity < best_modularity + MIN_MODULARITY_GAIN:
                    return materialize(
                        _resolve_final_labels(labels_by_level), "communities"
                    )
                weighted_edges, best_modularity = (
                    workspace.materialize(_merge(votes, layout, labels), "arcs"),
                    modularity,
                )


def _compute_edge_votes(
    edges: DataFrame, layout: Layout, total_weight: int, workspace: Workspace
) -> DataFrame:
    """Return ``edges`` plus a self-loop per node, each with a ``vote``.

    The vote is the edge's weight in excess of that expected by chance, or null if there is no excess. A node's vote
    for itself is at least as large as its strongest neighbour's vote.
    """
    partitioned_edges = layout.pin(edges, "node", workspace)
    degrees = workspace.materialize(
        partitioned_edges.groupBy("other").agg(*named_exprs(degree="sum(weight)")),
        "degrees",
    )
    reversed_edges = layout.join(partitioned_edges, degrees).selectExpr(
        "other AS node", "node AS other", "weight", "degree"
    )
    edges_with_degrees = layout.join(
        layout.deal(reversed_edges, "node"), degrees.toDF("other", "other_degree")
    )
    gain_sql = f"weight - double(degree) * other_degree / {total_weight}"
    gains = workspace.cache(
        edges_with_degrees.selectExpr(
            "node", "other", "weight", f"{to_micros_sql(gain_sql)} AS vote"
        )
    )
    self_votes = gains.groupBy("other").agg(
        *named_exprs(
            weight="sum(IF(node = other, weight, 0))",
            vote=f"greatest(max(IF(node = other, floor(vote * {INERTIA}D), vote)), 1)",
        )
    )
    neighbour_votes = gains.where("node <> other").withColumn(
        "vote", expr("IF(vote > 0, vote, NULL)")
    )
    return neighbour_votes.unionByName(self_votes.withColumn("node", col("other")))


def _propagate_labels(
    votes: DataFrame, layout: Layout, total_weight: int, workspace: Workspace
) -> tuple[DataFrame, float]:
    """Run label propagation to convergence on one level and return the best labels and their modularity.

    One aggregation of neighbour votes yields both a node's next label and its contribution to the modularity of the
    current labels.
    """
    top_label_sql = "min_by(label, struct(-vote, xxhash64(label), label)) FILTER (WHERE vote IS NOT NULL)"
    initial_labels = (
        votes.selectExpr("other AS node", "node AS label", "vote")
        .groupBy("node")
        .agg(*named_exprs(label=top_label_sql))
    )
    labels = workspace.materialize(initial_labels, "labels")
    best_labels = None
    best_modularity = -1.0
    agg_exprs = named_exprs(
        label=top_label_sql,
        present="max(label) FILTER (WHERE is_own)",
        inside="sum(weight) FILTER (WHERE is_own)",
        ends="sum(weight)",
    )
    while True:
        label_votes = _aggregate_neighbour_votes(
            votes, layout, labels
        ).withColumnRenamed("other", "node")
        nodes = workspace.materialize(
            label_votes.groupBy("node").agg(*agg_exprs), "labels"
        )
        gain = _compute_modularity(nodes, total_weight) - best_modularity
        if gain > 0:
            best_labels = labels
            best_modularity = best_modularity + gain
        if gain < MIN_MODULARITY_GAIN:
            return best_labels, best_modularity
        labels = nodes.select("node", "label")


def _aggregate_neighbour_votes(
    votes: DataFrame, layout: Layout, labels: DataFrame
) -> DataFrame:
    """Sum the edge weights and votes from each ``label`` to each node ``other`` in a single shuffle.

    ``is_own`` marks the node's current label.
    """
    labelled_votes = layout.join(votes, labels.toDF("other", "label"))
    messages = labelled_votes.selectExpr(
        "node AS other", "label", "weight", "vote", "node = other AS is_own"
    )
    agg_exprs = named_exprs(
        weight="sum(weight)", vote="sum(vote)", is_own="bool_or(is_own)"
    )
    return (
        layout.deal(messages, "label").groupBy("other", "part", "label").agg(*agg_exprs)
    )


def _merge(votes: DataFrame, layout: Layout, labels: DataFrame) -> DataFrame:
    """Contract nodes that share a label and return the weighted edges between labels."""
    label_votes = _aggregate_neighbour_votes(
        votes.where("weight > 0"), layout, labels
    ).withColumnRenamed("label", "node")
    edges = layout.join(label_votes, labels.toDF("other", "label")).selectExpr(
        "node", "label AS other", "weight"
    )
    return edges.groupBy("node", "other").agg(*named_exprs(weight="sum(weight)"))


def _compute_modularity(nodes: DataFrame, total_weight: int) -> float:
    """Compute modularity from exact sums, so that reruns stop at the same iteration."""
    communities = nodes.groupBy("present").agg(
        *named_exprs(inside="sum(inside)", ends="CAST(sum(ends) AS decimal(18))")
    )
    internal_weight, squared_degree_sum = communities.selectExpr(
        "sum(inside)", "sum(ends * ends)"
    ).first()
    return (internal_weight or 0) / total_weight - int(
        squared_degree_sum or 0
    ) / total_weight**2


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their labels."""
    for endpoint in ("node", "other"):
        edges = (
            skew_join(edges, labels.toDF(endpoint, "label"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("label", endpoint)
        )
    return edges


def _resolve_final_labels(labels_by_level: Sequence[DataFrame]) -> DataFrame:
    """Resolve each node's label through the last level that contains it. The final label includes that level."""
    resolved = None
    for level, labels in reversed(list(enumerate(labels_by_level))):
        label_sql = f"struct({level} AS level, label)"
        if resolved is not None:
            labels = skew_join(labels, resolved.toDF("label", "above"), "label", "left")
            label_sql = f"coalesce(above, {label_sql})"
        resolved = labels.selectExpr("node", f"{label_sql} AS label")
    return resolved
