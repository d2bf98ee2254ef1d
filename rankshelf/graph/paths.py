"""Chain traversal and shortest paths. The number of passes is logarithmic, not linear, in the path length."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rankshelf.analytics.leaders import best_sellers_by_group
from rankshelf.analytics.similar import better_selling_similar
from rankshelf.functions.expressions import named_exprs
from rankshelf.graph.links import get_catalog_links
from rankshelf.operators.filters import filter_ranked
from rankshelf.operators.joins import skew_join
from rankshelf.operators.ranking import first_per_key, top_k
from rankshelf.sources.scratch import save

JUMPS_PER_PASS = 4
STEPS_PER_PASS = 6
SHORTCUTS_PER_NODE = 2


def find_better_seller_chains(edges: DataFrame, products: DataFrame) -> DataFrame:
    """From each ranked product, follow the best-selling similar product that outsells it, until there is none."""
    better_sellers = better_selling_similar(products, edges, ranked_only=True)
    successors = first_per_key(
        better_sellers, ["asin"], ["salesrank", "similar_asin"]
    ).selectExpr("asin", "struct(similar_asin AS asin, salesrank) AS successor")
    pointers = (
        filter_ranked(products)
        .join(successors, "asin", "left")
        .selectExpr(
            "asin",
            "coalesce(successor.asin, asin) AS end_asin",
            "coalesce(successor.salesrank, salesrank) AS end_salesrank",
            "IF(successor IS NULL, 0L, 1L) AS hops",
            "successor IS NULL AS arrived",
        )
    )
    state = save(pointers, "chains", underway="count_if(NOT arrived)")
    while state.totals["underway"]:
        previous = state
        state = save(
            _jump_pointers(state.rows), "chains", underway="count_if(NOT arrived)"
        )
        previous.release()
    return state.rows.drop("arrived")


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    """Advance each unresolved pointer by ``JUMPS_PER_PASS`` rounds of pointer jumping."""
    next_pointers = pointers.selectExpr(
        "asin AS end_asin", "struct(end_asin, end_salesrank, hops, arrived) AS next"
    )
    unresolved = pointers.where("NOT arrived")
    for _ in range(JUMPS_PER_PASS):
        unresolved = skew_join(unresolved, next_pointers, "end_asin").selectExpr(
            "asin",
            "next.end_asin",
            "next.end_salesrank",
            "hops + next.hops AS hops",
            "next.arrived",
        )
    return pointers.where("arrived").unionByName(unresolved)


def hops_to_best_seller(
    edges: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Return each product's hop count to the nearest top-``k`` seller of any group, or null if none is reachable."""
    best_sellers = best_sellers_by_group(products, k=k, match="exact").selectExpr(
        "asin AS node"
    )
    nearest = find_nearest_targets(
        get_catalog_links(edges, products), best_sellers
    ).toDF("asin", "hops", "best_seller_asin")
    return products.select("asin").join(nearest, "asin", "left")


def find_nearest_targets(links: DataFrame, targets: DataFrame) -> DataFrame:
    """Return ``(node, hops, goal)`` for each node that can reach one of ``targets``. Ties go to the smallest target.

    Distances propagate backwards from the targets, several steps per pass. Between passes, the edges of settled nodes
    are dropped and shortcut edges of twice the previous length are added. Shortcuts represent real paths and are kept
    alongside the original links, so they speed up convergence without changing any distance.
    """
    metrics = {
        "n_fresh": "count_if(is_fresh)",
        "horizon": "min(IF(is_fresh, hops, NULL))",
    }
    distances = save(
        targets.selectExpr("node", "0L AS hops", "node AS goal", "true AS is_fresh"),
        "distances",
        **metrics,
    )
    # Zero-length self-loops carry each node's distance from one step to the next.
    edges_with_loops = links.selectExpr(
        "source", "stack(2, target, 1L, source, 0L) AS (target, length)"
    ).distinct()
    edges = save(edges_with_loops, "arcs", n="count(*)")
    max_path_length, length = edges.totals["n"], 1
    while True:
        previous = distances
        distances = save(
            _propagate_distances(distances.rows, edges.rows), "distances", **metrics
        )
        previous.release()
        if not distances.totals["n_fresh"]:
            edges.release()
            return distances.rows.drop("is_fresh")
        settled_nodes = distances.rows.where(
            col("hops") <= distances.totals["horizon"]
        ).selectExpr("node AS source")
        active_edges = skew_join(edges.rows, settled_nodes, "source", "left_anti")
        if length < max_path_length:
            active_edges = active_edges.unionByName(
                _build_shortcut_edges(active_edges, length)
            )
            length = length * 2
        previous = edges
        edges = save(active_edges, "arcs")
        previous.release()


def _propagate_distances(distances: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate distances from the frontier (``is_fresh``). Nodes improved in the last step form the next frontier."""
    labels = distances.selectExpr(
        "node", "struct(hops, goal, 0 AS step) AS label", "is_fresh"
    )
    min_label = named_exprs(label="min(label)")
    incoming_edges = edges.withColumnRenamed("target", "node")
    frontier = labels.where("is_fresh").drop("is_fresh")
    for step in range(1, STEPS_PER_PASS + 1):
        next_label_sql = (
            f"struct(label.hops + length AS hops, label.goal, {step} AS step)"
        )
        frontier_edges = skew_join(incoming_edges, frontier, "node").where(
            f"length = 0 OR label.step = {step - 1}"
        )
        candidates = frontier_edges.selectExpr(
            "source AS node", f"IF(length = 0, label, {next_label_sql}) AS label"
        )
        frontier = candidates.groupBy("node").agg(*min_label)
    merged = (
        labels.drop("is_fresh").unionByName(frontier).groupBy("node").agg(*min_label)
    )
    return merged.selectExpr(
        "node", "label.hops", "label.goal", f"label.step = {STEPS_PER_PASS} AS is_fresh"
    )


def _build_shortcut_edges(edges: DataFrame, length: int) -> DataFrame:
    """Build a few shortcut edges of twice ``length`` per node, enough to traverse a chain in both directions."""
    segments = top_k(
        edges.where(col("length") == length), ["source"], ["target"], SHORTCUTS_PER_NODE
    )
    first_hop = segments.selectExpr("source", "target AS middle")
    second_hop = segments.selectExpr("source AS middle", "target")
    paths = skew_join(first_hop, second_hop, "middle")
    return (
        paths.where("source <> target")
        .selectExpr("source", "target", f"{2 * length}L AS length")
        .distinct()
    )
