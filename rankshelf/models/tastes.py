"""Cluster products reviewed by the same customers, using label propagation on the full customer-product graph.

Every product starts in its own cluster (``taste``). In each iteration, every review votes for the most overrepresented
cluster among the customer's *other* products, and each product joins the cluster whose votes most exceed chance.
Product pairs are never generated, so an iteration is linear in the number of reviews regardless of history length.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from rankshelf.functions.expressions import to_micros_sql, named_exprs
from rankshelf.operators.joins import skew_join
from rankshelf.operators.layout import Layout, layout_of
from rankshelf.sources.scratch import Workspace

# Stop when the mean fit improves by less than this. A review's fit is the share of the customer's other products that
# are in the same cluster, minus the share expected by chance.
CONVERGENCE_TOLERANCE = 0.01


def learn_product_clusters(history: DataFrame, workspace: Workspace) -> DataFrame:
    """Return cluster assignments ``(product, taste)`` from distinct ``(customer_id, asin, list_length)`` rows.

    ``product`` is the hash of the ASIN. Products that were never co-reviewed with another product are omitted.
    """
    hashed = history.selectExpr(
        "xxhash64(customer_id) AS customer", "xxhash64(asin) AS product", "list_length"
    )
    reviews = hashed.where("list_length > 1").drop("list_length")
    with Workspace() as temp_workspace:
        layout = layout_of(reviews, "product", temp_workspace)
        reviews = layout.pin(reviews, "customer", temp_workspace)
        singletons = (
            reviews.groupBy("product")
            .agg(*named_exprs(n_customers="count(*)"))
            .selectExpr("*", "product AS taste")
        )
        clusters = temp_workspace.save(
            singletons, "tastes", n="coalesce(sum(n_customers), 1)"
        )
        n_reviews, previous_fit = clusters.totals["n"], None
        while True:
            cluster_sizes = clusters.rows.groupBy("taste").agg(
                *named_exprs(size="sum(n_customers)")
            )
            labeled_reviews = layout.join(
                reviews,
                skew_join(
                    clusters.rows.select("product", "taste"), cluster_sizes, "taste"
                ),
            )
            votes = _compute_label_votes(
                labeled_reviews.repartition(layout.width, "customer"), n_reviews
            )
            updated = temp_workspace.save(
                _update_cluster_labels(votes, clusters.rows, layout, n_reviews),
                "tastes",
                fit="coalesce(sum(fit), 0)",
            )
            if (
                previous_fit is not None
                and updated.totals["fit"] - previous_fit
                < CONVERGENCE_TOLERANCE * n_reviews * 1e6
            ):
                return workspace.materialize(
                    clusters.rows.select("product", "taste"), "tastes"
                )
            clusters, previous_fit = updated, updated.totals["fit"]


def _compute_label_votes(labeled_reviews: DataFrame, n_reviews: int) -> DataFrame:
    """Return one vote per review, given reviews labeled with their cluster (``taste``) and its ``size``.

    A review votes for the customer's top cluster, or for the runner-up if excluding the review's own product changes
    the winner. The ``fit`` column sums to the total fit of the input clustering.
    """
    expected_share = f"(size / {n_reviews})"
    cluster_counts = labeled_reviews.groupBy("customer", "taste", "size").agg(
        *named_exprs(n="count(*)", products="collect_list(product)")
    )
    with_totals = cluster_counts.selectExpr(
        "*", "sum(n) OVER (PARTITION BY customer) AS list_length"
    )
    with_excess = with_totals.selectExpr(
        "*", f"n - list_length * {expected_share} AS excess"
    )
    window_spec = "PARTITION BY customer ORDER BY excess DESC, taste"
    ranked = with_excess.withColumn(
        "own", struct("taste", "size", "n", "excess")
    ).selectExpr(
        "*",
        f"first(own) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS best",
        f"lead(own) OVER ({window_spec}) AS next",
    )
    use_runner_up = "taste = best.taste AND (n = 1 OR excess - 1 < next.excess)"
    votes = ranked.selectExpr(
        *(
            f"IF({use_runner_up}, next.{field}, best.{field}) AS {field}"
            for field in ("taste", "size")
        ),
        to_micros_sql(f"n * ((n - 1) / (list_length - 1) - {expected_share})")
        + " AS fit",
        "posexplode(products) AS (nth, product)",
    )
    return votes.selectExpr("product", "taste", "size", "IF(nth = 0, fit, 0) AS fit")


def _update_cluster_labels(
    votes: DataFrame, clusters: DataFrame, layout: Layout, n_reviews: int
) -> DataFrame:
    """Return each product's new cluster (``taste``), its ``n_customers``, and the summed ``fit`` of its votes."""
    grouped_votes = layout.deal(votes, "taste").groupBy(
        "product", "part", "taste", "size"
    )
    vote_counts = layout.join(
        grouped_votes.agg(*named_exprs(n="count(*)", fit="sum(fit)")),
        clusters.select("product", "n_customers"),
    )
    best_cluster_expr = (
        f"min_by(taste, struct(n_customers * (size / {n_reviews}) - n, taste))"
    )
    return vote_counts.groupBy("product", "n_customers").agg(
        *named_exprs(taste=best_cluster_expr, fit="sum(fit)")
    )
