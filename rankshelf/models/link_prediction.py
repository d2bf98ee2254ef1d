"""Predict similar-product links for products that have no similar-products list."""

from functools import reduce

from pyspark.sql import DataFrame

from rankshelf.functions.expressions import named_exprs
from rankshelf.functions.rules import IS_NON_GUEST
from rankshelf.graph.links import get_catalog_links
from rankshelf.models.holdout import IS_HELD_OUT
from rankshelf.operators.joins import skew_join
from rankshelf.operators.layout import Layout, layout_of
from rankshelf.operators.ranking import top_k
from rankshelf.sources.scratch import Workspace, materialize

# Weight of two products sharing a candidate group: a similar-products list, category, customer history or the catalog.
CANDIDATE_GROUP_WEIGHTS = {
    "list": 1.0,
    "category": 1.0,
    "customer": 0.05,
    "catalog": 0.001,
}
# Pseudo-count added to each group's total listings, so that very small groups do not get overconfident scores.
PRIOR_LISTINGS = 30


def predict_similar_links(
    products: DataFrame,
    edges: DataFrame,
    reviews: DataFrame,
    categories: DataFrame,
    k: int = 5,
) -> DataFrame:
    """Predict ``k`` links for each product with details that has no outgoing links or whose list is held out.

    A candidate's score is its strongest signal: 1 if it links to the product, otherwise its weighted share of the
    listings in a candidate group (``circle``) containing both. No links, reviews or categories are sampled out. A group
    has the same ranking for all its members, so only its top ``k`` + 1 can appear in any member's top ``k``. The result
    is identical to scoring every pair, at linear cost.
    """
    catalog = products.selectExpr("asin", "has_details", f"{IS_HELD_OUT} AS held_out")
    train_edges = skew_join(edges, catalog.where("held_out"), "asin", "left_anti")
    with Workspace() as workspace:
        links = workspace.materialize(get_catalog_links(train_edges, products), "links")
        endpoints = links.selectExpr(
            "stack(2, source, 0, target, 1) AS (asin, is_listed)"
        ).groupBy("asin")
        degrees = endpoints.agg(
            *named_exprs(n_listings="sum(is_listed)", has_list="min(is_listed) = 0")
        )
        stat_exprs = named_exprs(
            listings="coalesce(n_listings, 0) + 1",
            wants="has_details AND has_list IS NOT TRUE",
        )
        product_stats = catalog.join(degrees, "asin", "left").select(
            "asin", "held_out", *stat_exprs
        )
        groups = _build_candidate_groups(products, links, reviews, categories)
        asin_layout = layout_of(groups, "asin", workspace)
        members = workspace.materialize(
            asin_layout.join(
                asin_layout.deal(groups, "circle").distinct(), product_stats
            ),
            "circles",
        )
        group_layout = layout_of(members, "circle", workspace)
        query_products = group_layout.deal(
            members.where("wants").select("circle", "asin", "held_out"), "asin"
        )
        group_candidates = group_layout.join(
            query_products, _top_members_per_group(members, group_layout, k)
        )
        reverse_links = links.selectExpr(
            "target AS asin", "source AS other", "1D AS score"
        )
        candidates = group_candidates.unionByName(
            skew_join(reverse_links, product_stats.where("wants"), "asin"),
            allowMissingColumns=True,
        )
        salted_candidates = asin_layout.deal(candidates.where("asin <> other"), "other")
        scored = salted_candidates.groupBy("asin", "part", "held_out", "other").agg(
            *named_exprs(score="max(score)")
        )
        ranked = top_k(scored, ["asin"], ["score DESC", "other"], k)
        return materialize(
            ranked.selectExpr("asin", "rank", "held_out", "other AS similar_asin"),
            "proposals",
        )


def _build_candidate_groups(
    products: DataFrame, links: DataFrame, reviews: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return group memberships as ``(weight, circle, asin)``, without deduplicating."""
    members_by_type = {
        "list": links.selectExpr("source AS name", "target AS asin"),
        "category": categories.where("category_id IS NOT NULL").selectExpr(
            "category_id AS name", "asin"
        ),
        "customer": reviews.where(IS_NON_GUEST).selectExpr(
            "customer_id AS name", "asin"
        ),
        "catalog": products.selectExpr("'' AS name", "asin"),
    }
    group_dfs = (
        df.selectExpr(
            f"{CANDIDATE_GROUP_WEIGHTS[group_type]}D AS weight",
            f"xxhash64('{group_type}', name) AS circle",
            "asin",
        )
        for group_type, df in members_by_type.items()
    )
    return reduce(DataFrame.unionByName, group_dfs)


def _top_members_per_group(members: DataFrame, layout: Layout, k: int) -> DataFrame:
    """Score the top ``k`` + 1 members of each group, ranking within each salt bucket first and then across buckets."""
    order = ["listings DESC", "asin"]
    salted = layout.deal(members, "asin")
    with_subtotals = salted.selectExpr(
        "*", "sum(listings) OVER (PARTITION BY circle, part) AS subtotal"
    )
    top_per_bucket = top_k(
        with_subtotals, ["circle", "part"], order, k + 1
    ).repartition(layout.width, "circle")
    with_totals = top_per_bucket.selectExpr(
        "* EXCEPT (rank)",
        "sum(IF(rank = 1, subtotal, 0)) OVER (PARTITION BY circle) AS total",
    )
    top_members = top_k(with_totals, ["circle"], order, k + 1)
    return top_members.selectExpr(
        "circle",
        "asin AS other",
        f"weight * listings / (total + {PRIOR_LISTINGS}) AS score",
    )
