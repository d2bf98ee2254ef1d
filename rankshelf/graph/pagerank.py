"""PageRank with a proven error bound.

Dangling nodes (products without outgoing links) distribute their score uniformly, which only rescales the solution of
``score = 1 + damping * inflow``. We therefore iterate that equation, with no global sum per iteration, and normalize
at the end.

Scores increase monotonically. A product's baseline (the ``yardstick`` column) is its score after the first n
iterations, divided by n + 1. Once no score grows by more than e times its baseline in one iteration, every score is
within relative error e of its limit. Hubs have large baselines, so the number of iterations does not grow with the
size of the graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id

from rankshelf.functions.expressions import named_exprs
from rankshelf.graph.links import get_catalog_links
from rankshelf.operators.joins import skew_join
from rankshelf.operators.layout import Layout, layout_of
from rankshelf.sources.scratch import Workspace, materialize

STEPS_PER_PASS = 10


def similar_pagerank(
    edges: DataFrame,
    products: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return PageRank as ``(asin, score)``. Scores sum to 1, and each has a relative error of at most ``tolerance``."""
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("damping must lie in [0, 1), and tolerance must be positive")
    with Workspace() as workspace:
        # Every iteration shuffles a key per link, so use numeric ids, which are much smaller than asins.
        nodes = workspace.materialize(
            products.select("asin", monotonically_increasing_id().alias("node")),
            "nodes",
        )
        links = get_catalog_links(edges, products)
        for endpoint in ("source", "target"):
            links = (
                skew_join(links, nodes.toDF(endpoint, "node"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("node", endpoint)
            )
        links = workspace.materialize(
            links.withColumnRenamed("source", "node"), "links"
        )
        layout = layout_of(links, "node", workspace)
        out_weights = links.groupBy("node").agg((damping / count("*")).alias("share"))
        # Zero-weight self-loops keep every product in the last iteration of a pass and carry its previous score.
        self_loops = nodes.selectExpr("node", "node AS target", "0D AS share")
        transitions = layout.pin(
            workspace.materialize(
                self_loops.union(skew_join(links, out_weights, "node")), "flows"
            ),
            "target",
            workspace,
        )

        metrics = {
            "total": "sum(score)",
            "growth": "coalesce(max((score - previous) / yardstick), 0)",
        }
        first_pass = _run_pagerank_pass(
            nodes.selectExpr("node", "1D AS score"), transitions, layout
        )
        state = workspace.save(
            first_pass.withColumn("yardstick", expr(f"score / {STEPS_PER_PASS + 1}")),
            "scores",
            **metrics,
        )
        baselines = state.rows.select("node", "yardstick")
        while state.totals["growth"] > tolerance / (1 + tolerance):
            scores = _run_pagerank_pass(
                state.rows.select("node", "score"), transitions, layout
            )
            state = workspace.save(scores.join(baselines, "node"), "scores", **metrics)
        normalized_score = (col("score") / state.totals["total"]).alias("score")
        return materialize(
            nodes.join(state.rows, "node").select("asin", normalized_score), "pagerank"
        )


def _run_pagerank_pass(
    scores: DataFrame, transitions: DataFrame, layout: Layout
) -> DataFrame:
    """Run ``STEPS_PER_PASS`` iterations and return each node's ``score`` and its ``previous`` iteration's score.

    Products without incoming links need no row in the intermediate iterations, as their score is always 1.
    """
    score_sql = "coalesce(score, 1)"
    agg_exprs = named_exprs(
        score=f"1 + sum({score_sql} * share)",
        previous=f"max({score_sql}) FILTER (WHERE node = target)",
    )
    for edges in [transitions.where("node <> target")] * (STEPS_PER_PASS - 1) + [
        transitions
    ]:
        scores = (
            layout.join(edges, scores, "left")
            .groupBy("target")
            .agg(*agg_exprs)
            .withColumnRenamed("target", "node")
        )
    return scores
