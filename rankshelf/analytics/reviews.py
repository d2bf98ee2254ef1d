"""Top-k review rankings per product.

Ranks start at 1 for each product, and ties are broken by listing order (``review_seq``).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rankshelf.operators.filters import (
    Asins,
    filter_products,
    filter_rating_below,
    filter_rating_equals,
)
from rankshelf.operators.layout import even_join
from rankshelf.operators.ranking import top_k

_OUTPUT_COLUMNS = (
    "rank",
    "review_seq",
    "review_date",
    "customer_id",
    "rating",
    "helpful",
)


def _top_reviews_by(
    reviews: DataFrame, asins: Asins, order_col: str, k: int
) -> DataFrame:
    eligible_reviews = filter_products(reviews, asins).where(f"{order_col} IS NOT NULL")
    return top_k(
        eligible_reviews, ["asin"], [f"{order_col} DESC", "review_seq"], k
    ).select("asin", *_OUTPUT_COLUMNS)


def helpful_five_star_reviews(
    reviews: DataFrame, asins: Asins = None, k: int = 5
) -> DataFrame:
    """Return the ``k`` most helpful five-star reviews per product."""
    return _top_reviews_by(filter_rating_equals(reviews, 5), asins, "helpful", k)


def helpful_below_five_reviews(
    reviews: DataFrame, asins: Asins = None, k: int = 5
) -> DataFrame:
    """Return the ``k`` most helpful reviews with fewer than five stars per product."""
    return _top_reviews_by(filter_rating_below(reviews, 5), asins, "helpful", k)


def highest_rated_reviews(
    reviews: DataFrame, asins: Asins = None, k: int = 5
) -> DataFrame:
    """Return the ``k`` highest-rated reviews per product, regardless of helpful votes."""
    return _top_reviews_by(reviews, asins, "rating", k)


def most_helpful_reviews(
    reviews: DataFrame, asins: Asins = None, k: int = 5
) -> DataFrame:
    """Return the ``k`` most helpful reviews per product, regardless of rating."""
    return _top_reviews_by(reviews, asins, "helpful", k)


def rank_by_rating_bucket(
    reviews: DataFrame, tie_breakers: Sequence[str], k: int
) -> DataFrame:
    """Return the ``k`` most helpful rows per product and ``side`` (five_star or below_five), keeping all columns."""
    bucketed_reviews = reviews.where("rating <= 5 AND helpful IS NOT NULL").withColumn(
        "side", expr("IF(rating = 5, 'five_star', 'below_five')")
    )
    return top_k(bucketed_reviews, ["asin", "side"], ["helpful DESC", *tie_breakers], k)


def helpful_reviews(reviews: DataFrame, asins: Asins = None, k: int = 5) -> DataFrame:
    """Return the most helpful five-star and below-five reviews in one pass, labelled by ``side``."""
    return rank_by_rating_bucket(
        filter_products(reviews, asins), ["review_seq"], k
    ).select("asin", "side", *_OUTPUT_COLUMNS)


def top_reviews(reviews: DataFrame, asins: Asins = None, k: int = 5) -> DataFrame:
    """Return the highest-rated and most helpful reviews in one pass; ``ranking`` is by_rating or by_helpful."""
    scored = filter_products(reviews, asins).selectExpr(
        "*", "stack(2, 'by_rating', rating, 'by_helpful', helpful) AS (ranking, score)"
    )
    ranked = top_k(
        scored.where("score IS NOT NULL"),
        ["asin", "ranking"],
        ["score DESC", "review_seq"],
        k,
    )
    return ranked.select("asin", "ranking", *_OUTPUT_COLUMNS)


def review_extremes(reviews: DataFrame, asins: Asins = None, k: int = 5) -> DataFrame:
    """Return the highest-rated (``side`` high) and lowest-rated (low) reviews, breaking ties by helpful votes first."""
    eligible_reviews = filter_products(reviews, asins).where(
        "rating IS NOT NULL AND helpful IS NOT NULL"
    )
    exploded = eligible_reviews.withColumn(
        "is_high", expr("explode(array(true, false))")
    )
    ranked = top_k(
        exploded,
        ["asin", "is_high"],
        ["IF(is_high, ~rating, rating)", "helpful DESC", "review_seq"],
        k,
    )
    return ranked.selectExpr(
        "asin", "IF(is_high, 'high', 'low') AS side", *_OUTPUT_COLUMNS
    )


def join_product_reviews(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join reviews to their product's group and sales rank, keeping only those within its declared review total."""
    product_details = products.select(
        "asin", "product_group", "salesrank", "reviews_total"
    )
    joined = even_join(reviews, product_details, "asin", "review_seq").where(
        "review_seq <= reviews_total"
    )
    return joined.select(
        "asin",
        "review_seq",
        "product_group",
        "salesrank",
        "review_date",
        "customer_id",
        "rating",
        "votes",
        "helpful",
    )
