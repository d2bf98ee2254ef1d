"""Product lookups and per-product summary reports."""

from pyspark.sql import DataFrame

from rankshelf.functions.expressions import named_exprs
from rankshelf.functions.rules import IS_RANKED, product_label
from rankshelf.operators.filters import filter_ranked
from rankshelf.operators.joins import skew_join
from rankshelf.operators.ranking import compute_rank_counts


def lookup_products(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Left join requests to products on exact ASIN. ``found`` is false for unmatched requests."""
    product_details = products.selectExpr(
        "asin", "true AS found", "title", "product_group AS group_name", "salesrank"
    )
    results = skew_join(requests, product_details, "asin", "left").fillna(
        False, ["found"]
    )
    label = product_label("asin", "salesrank").alias("label")
    return results.select(
        "request_id", "asin", "found", "title", "group_name", "salesrank", label
    )


def product_scorecard(
    products: DataFrame, reviews: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return each product's review statistics, sales position in its group and count of better-selling similar items."""
    ranked_products = filter_ranked(products)
    rank_counts = compute_rank_counts(ranked_products, ["product_group"], "salesrank")
    with_rank_counts = skew_join(
        products, rank_counts, ["product_group", "salesrank"], "left"
    )
    return (
        with_rank_counts.join(_aggregate_review_stats(reviews), "asin", "left")
        .join(_aggregate_similar_stats(edges, ranked_products), "asin", "left")
        .selectExpr(
            "asin",
            "coalesce(n_reviews, 0) AS n_reviews",
            "mean_rating",
            "last_review_date",
            "top_review_seq",
            "n_smaller + 1 AS group_position",
            "coalesce(n_similar, 0) AS n_similar",
            f"IF({IS_RANKED}, coalesce(n_better_selling, 0), NULL) AS n_better_selling",
        )
    )


def _aggregate_review_stats(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("asin").agg(
        *named_exprs(
            n_reviews="count(*)",
            mean_rating="avg(rating)",
            last_review_date="max(review_date)",
            top_review_seq="max_by(review_seq, struct(helpful, -review_seq)) FILTER (WHERE helpful IS NOT NULL)",
        )
    )


def _aggregate_similar_stats(edges: DataFrame, ranked_products: DataFrame) -> DataFrame:
    links = edges.select("asin", "similar_asin").distinct()
    links = skew_join(
        links,
        ranked_products.selectExpr("asin AS similar_asin", "salesrank"),
        "similar_asin",
        "left",
    )
    links = skew_join(
        links,
        ranked_products.selectExpr("asin", "salesrank AS source_salesrank"),
        "asin",
        "left",
    )
    agg_exprs = named_exprs(
        n_similar="count(*)", n_better_selling="count_if(salesrank < source_salesrank)"
    )
    return links.groupBy("asin").agg(*agg_exprs)
