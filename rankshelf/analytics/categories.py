"""Reports over the category hierarchy.

A category path includes every ancestor, so a product belongs to each category on any of its paths and subtree
aggregates need no recursion.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import hll_sketch_agg, xxhash64

from rankshelf.analytics.ratings import aggregate_ratings
from rankshelf.functions.expressions import named_exprs
from rankshelf.functions.rules import CATALOG_ORDER, IS_RANKED
from rankshelf.operators.filters import filter_ranked
from rankshelf.operators.joins import skew_join
from rankshelf.operators.ranking import first_per_key, top_k


def get_category_memberships(categories: DataFrame) -> DataFrame:
    """Return the distinct ``(asin, category_id)`` pairs."""
    return (
        categories.where("category_id IS NOT NULL")
        .select("asin", "category_id")
        .distinct()
    )


def category_tree(categories: DataFrame) -> DataFrame:
    """Derive parent-child edges from category paths, each with a product count and the child's most frequent name."""
    nodes = categories.where("category_id IS NOT NULL")
    parents = nodes.selectExpr(
        "asin", "path_pos", "depth + 1 AS depth", "category_id AS parent_id"
    )
    edges = (
        nodes.join(parents, ["asin", "path_pos", "depth"])
        .groupBy("parent_id", "category_id")
        .agg(*named_exprs(min_depth="min(depth)", n_products="count(DISTINCT asin)"))
    )
    named_nodes = nodes.where("category_name IS NOT NULL")
    name_counts = named_nodes.groupBy("category_id", "category_name").agg(
        *named_exprs(n="count(*)")
    )
    canonical_names = first_per_key(
        name_counts, ["category_id"], ["n DESC", "category_name"]
    )
    tree = skew_join(edges, canonical_names, "category_id", "left")
    return tree.select(
        "parent_id", "category_id", "category_name", "min_depth", "n_products"
    )


def category_rollup(
    categories: DataFrame, products: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return the product count, rating statistics and best sales rank per category.

    Reviews are pre-aggregated per product before the join fans out to categories.
    """
    product_stats = products.select("asin", "salesrank").join(
        aggregate_ratings(reviews, ["asin"]), "asin", "left"
    )
    return (
        skew_join(get_category_memberships(categories), product_stats, "asin")
        .groupBy("category_id")
        .agg(
            *named_exprs(
                n_products="count(*)",
                n_ratings="coalesce(sum(n_ratings), 0)",
                mean_rating="try_divide(sum(rating_sum), sum(n_ratings))",
                best_salesrank=f"min(salesrank) FILTER (WHERE {IS_RANKED})",
            )
        )
    )


def best_sellers_by_category(
    categories: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` products with the best (lowest) sales rank in each category."""
    category_products = skew_join(
        get_category_memberships(categories), filter_ranked(products), "asin"
    )
    ranked = top_k(category_products, ["category_id"], ["salesrank", *CATALOG_ORDER], k)
    return ranked.select("category_id", "rank", "asin", "salesrank")


def approx_category_reviewers(
    categories: DataFrame, reviews: DataFrame, precision: int = 14
) -> DataFrame:
    """Estimate the number of distinct reviewers per category.

    Builds one HyperLogLog sketch per product, so the category join fans out sketches instead of individual reviews.
    The standard error is 1.04 / sqrt(2 ** ``precision``): 0.8% by default, using at most 16 KB per sketch.
    """
    sketch = hll_sketch_agg(xxhash64("customer_id"), precision).alias("sketch")
    product_sketches = (
        reviews.where("customer_id IS NOT NULL").groupBy("asin").agg(sketch)
    )
    category_sketches = skew_join(
        get_category_memberships(categories), product_sketches, "asin"
    )
    return category_sketches.groupBy("category_id").agg(
        *named_exprs(approx_customers="hll_sketch_estimate(hll_union_agg(sketch))")
    )
