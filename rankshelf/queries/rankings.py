"""Top-k queries over the reviews and products in the stored catalog."""

from pyspark.sql import DataFrame, SparkSession

from rankshelf.analytics import leaders, reviews
from rankshelf.functions.rules import CATALOG_ORDER
from rankshelf.operators import ranking
from rankshelf.operators.filters import Asins, filter_ranked
from rankshelf.queries.shared_sql import TOKEN_PATTERN
from rankshelf.sources.catalog import Catalog

_RANKED_REVIEWS_TEMPLATE = """
SELECT asin, {side} row_number() OVER (PARTITION BY asin ORDER BY {order}, review_seq) AS rank,
       review_seq, review_date, customer_id, rating, helpful
FROM reviews WHERE {condition} QUALIFY rank <= 5
"""
_TIE_BREAKERS = "product_id NULLS LAST, asin"
_PRODUCTS_BY_GROUP_TOKEN = f"(SELECT * REPLACE (regexp_extract_all(product_group, {TOKEN_PATTERN})[1] AS product_group) FROM products)"


def helpful_five_star_reviews(
    spark: SparkSession, folder: str, asins: Asins = None, k: int = 5
) -> DataFrame:
    """Return the ``k`` most helpful five-star reviews per product."""
    return reviews.helpful_five_star_reviews(
        Catalog(spark, folder).table("reviews"), asins, k
    )


HELPFUL_FIVE_STAR_REVIEWS_SQL = _RANKED_REVIEWS_TEMPLATE.format(
    side="", order="helpful DESC", condition="rating = 5 AND helpful IS NOT NULL"
)


def helpful_below_five_reviews(
    spark: SparkSession, folder: str, asins: Asins = None, k: int = 5
) -> DataFrame:
    """Return the ``k`` most helpful reviews rated below five stars per product."""
    return reviews.helpful_below_five_reviews(
        Catalog(spark, folder).table("reviews"), asins, k
    )


HELPFUL_BELOW_FIVE_REVIEWS_SQL = _RANKED_REVIEWS_TEMPLATE.format(
    side="", order="helpful DESC", condition="rating < 5 AND helpful IS NOT NULL"
)


def highest_rated_reviews(
    spark: SparkSession, folder: str, asins: Asins = None, k: int = 5
) -> DataFrame:
    """Return the ``k`` highest-rated reviews per product."""
    return reviews.highest_rated_reviews(
        Catalog(spark, folder).table("reviews"), asins, k
    )


HIGHEST_RATED_REVIEWS_SQL = _RANKED_REVIEWS_TEMPLATE.format(
    side="", order="rating DESC", condition="rating IS NOT NULL"
)


def most_helpful_reviews(
    spark: SparkSession, folder: str, asins: Asins = None, k: int = 5
) -> DataFrame:
    """Return the ``k`` most helpful reviews per product."""
    return reviews.most_helpful_reviews(
        Catalog(spark, folder).table("reviews"), asins, k
    )


MOST_HELPFUL_REVIEWS_SQL = _RANKED_REVIEWS_TEMPLATE.format(
    side="", order="helpful DESC", condition="helpful IS NOT NULL"
)


def review_extremes(
    spark: SparkSession, folder: str, asins: Asins = None, k: int = 5
) -> DataFrame:
    """Return the ``k`` highest-rated and ``k`` lowest-rated reviews per product, breaking ties by helpful votes."""
    return reviews.review_extremes(Catalog(spark, folder).table("reviews"), asins, k)


REVIEW_EXTREMES_SQL = "UNION ALL".join(
    _RANKED_REVIEWS_TEMPLATE.format(
        side=f"'{side}' AS side,",
        order=order,
        condition="rating IS NOT NULL AND helpful IS NOT NULL",
    )
    for side, order in [
        ("high", "rating DESC, helpful DESC"),
        ("low", "rating, helpful DESC"),
    ]
)


def top_k_desc(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 most helpful reviews across the catalog."""
    return ranking.top_k_desc(
        Catalog(spark, folder).table("reviews"), "helpful", 10, ["asin", "review_seq"]
    )


TOP_K_DESC_SQL = """
SELECT *, row_number() OVER (ORDER BY helpful DESC, asin, review_seq) AS rank
FROM reviews WHERE helpful IS NOT NULL QUALIFY rank <= 10
"""


def top_k_asc(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 ranked products with the lowest ``salesrank`` values across the catalog."""
    return ranking.top_k_asc(
        filter_ranked(Catalog(spark, folder).table("products")),
        "salesrank",
        10,
        CATALOG_ORDER,
    )


TOP_K_ASC_SQL = f"""
SELECT *, row_number() OVER (ORDER BY salesrank, {_TIE_BREAKERS}) AS rank FROM products WHERE salesrank <> -1 QUALIFY rank <= 10
"""


def best_sellers(
    spark: SparkSession, folder: str, group: str = "Book", k: int = 10
) -> DataFrame:
    """Return the top ``k`` best sellers in ``group``."""
    return leaders.best_sellers(Catalog(spark, folder).table("products"), group, k=k)


BEST_SELLERS_SQL = f"""
SELECT row_number() OVER (ORDER BY salesrank, {_TIE_BREAKERS}) AS rank, asin, product_group, salesrank
FROM {_PRODUCTS_BY_GROUP_TOKEN} WHERE product_group = 'Book' AND salesrank <> -1 QUALIFY rank <= 10
"""


def best_sellers_by_group(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` best sellers per group, keyed on the full group name."""
    return leaders.best_sellers_by_group(
        Catalog(spark, folder).table("products"), match="exact", keep=["title"], k=k
    )


BEST_SELLERS_BY_GROUP_SQL = f"""
SELECT product_group, row_number() OVER (PARTITION BY product_group ORDER BY salesrank, {_TIE_BREAKERS}) AS rank,
       asin, title, salesrank
FROM products WHERE product_group IS NOT NULL AND salesrank <> -1 QUALIFY rank <= 10
"""


def top_rated(
    spark: SparkSession, folder: str, group: str = "Book", k: int = 10
) -> DataFrame:
    """Return the top ``k`` products in ``group`` by declared average rating."""
    return leaders.top_rated(Catalog(spark, folder).table("products"), group, k=k)


TOP_RATED_SQL = f"""
SELECT row_number() OVER (ORDER BY avg_rating DESC, {_TIE_BREAKERS}) AS rank, asin, product_group, avg_rating
FROM {_PRODUCTS_BY_GROUP_TOKEN} WHERE product_group = 'Book' AND NOT isnan(avg_rating) QUALIFY rank <= 10
"""


def top_rated_by_group(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` products per group by declared average rating, keyed on the group name's first token."""
    return leaders.top_rated_by_group(Catalog(spark, folder).table("products"), k=k)


TOP_RATED_BY_GROUP_SQL = f"""
SELECT product_group, row_number() OVER (PARTITION BY product_group ORDER BY avg_rating DESC, {_TIE_BREAKERS}) AS rank,
       asin, avg_rating
FROM {_PRODUCTS_BY_GROUP_TOKEN} WHERE product_group IS NOT NULL AND NOT isnan(avg_rating) QUALIFY rank <= 10
"""


def top_rated_group_contains(
    spark: SparkSession, folder: str, k: int = 10
) -> DataFrame:
    """Return the ``k`` top-rated products for each group name substring: Book, Music, DVD and Video."""
    return leaders.top_rated_group_contains(
        Catalog(spark, folder).table("products"), k=k
    )


TOP_RATED_GROUP_CONTAINS_SQL = f"""
SELECT search_text, row_number() OVER (PARTITION BY search_text ORDER BY avg_rating DESC, {_TIE_BREAKERS}) AS rank,
       asin, product_group, avg_rating
FROM (SELECT *, unnest(['Book', 'Music', 'DVD', 'Video']) AS search_text FROM products)
WHERE contains(product_group, search_text) AND NOT isnan(avg_rating) QUALIFY rank <= 10
"""


def top_helpful_positive(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by mean helpful votes on their positive reviews."""
    return leaders.top_helpful_positive(
        *Catalog(spark, folder).tables("products", "reviews"), k=k
    )


TOP_HELPFUL_POSITIVE_SQL = f"""
SELECT row_number() OVER (ORDER BY avg(helpful) DESC, {_TIE_BREAKERS}) AS rank,
       asin, count(*) AS n_reviews, avg(helpful) AS mean_helpful
FROM reviews JOIN products USING (asin) WHERE rating >= 4 AND helpful > 0 GROUP BY asin, product_id QUALIFY rank <= 10
"""


def top_rated_weighted(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` products per group by Bayesian average of stored ratings (global mean as the prior)."""
    return leaders.top_rated_weighted(
        *Catalog(spark, folder).tables("products", "reviews"), k=k
    )


TOP_RATED_WEIGHTED_SQL = f"""
WITH rated AS (SELECT * FROM reviews WHERE rating BETWEEN 1 AND 5),
scores AS (
    SELECT asin, count(*) AS n_ratings, (sum(rating) + 10 * (SELECT avg(rating) FROM rated)) / (count(*) + 10) AS score
    FROM rated GROUP BY asin
)
SELECT product_group, row_number() OVER (PARTITION BY product_group ORDER BY score DESC, {_TIE_BREAKERS}) AS rank,
       asin, n_ratings, score
FROM scores JOIN {_PRODUCTS_BY_GROUP_TOKEN} USING (asin) WHERE product_group IS NOT NULL QUALIFY rank <= 10
"""
