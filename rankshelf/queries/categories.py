"""Queries for the category hierarchy and per-category rollups."""

from pyspark.sql import DataFrame, SparkSession

from rankshelf.analytics import categories
from rankshelf.sources.catalog import Catalog

_CATEGORY_PRODUCTS = """
(SELECT DISTINCT asin, category_id FROM categories WHERE category_id IS NOT NULL) JOIN products USING (asin)
"""


def category_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the category hierarchy from the category paths listed on products."""
    return categories.category_tree(Catalog(spark, folder).table("categories"))


CATEGORY_TREE_SQL = """
WITH spellings AS (
    SELECT category_id, category_name FROM categories WHERE category_name IS NOT NULL
    GROUP BY category_id, category_name
    QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, category_name) = 1
)
SELECT p.category_id AS parent_id, c.category_id, s.category_name,
       min(c.depth) AS min_depth, count(DISTINCT c.asin) AS n_products
FROM categories p
JOIN categories c ON c.asin = p.asin AND c.path_pos = p.path_pos AND c.depth = p.depth + 1
LEFT JOIN spellings s ON s.category_id = c.category_id
WHERE p.category_id IS NOT NULL AND c.category_id IS NOT NULL GROUP BY ALL
"""


def category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product count, rating statistics and best sales rank of each category, including its descendants."""
    return categories.category_rollup(
        *Catalog(spark, folder).tables("categories", "products", "reviews")
    )


CATEGORY_ROLLUP_SQL = f"""
SELECT category_id, count(DISTINCT asin) AS n_products, count(rating) AS n_ratings, avg(rating) AS mean_rating,
       min(nullif(salesrank, -1)) AS best_salesrank
FROM {_CATEGORY_PRODUCTS} LEFT JOIN reviews USING (asin) GROUP BY category_id
"""


def best_sellers_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten best sellers in each category, at every level of the hierarchy."""
    return categories.best_sellers_by_category(
        *Catalog(spark, folder).tables("categories", "products")
    )


BEST_SELLERS_BY_CATEGORY_SQL = f"""
SELECT category_id,
       row_number() OVER (PARTITION BY category_id ORDER BY salesrank, product_id NULLS LAST, asin) AS rank,
       asin, salesrank
FROM {_CATEGORY_PRODUCTS} WHERE salesrank <> -1 QUALIFY rank <= 10
"""


def approx_category_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate number of distinct reviewers in each category."""
    return categories.approx_category_reviewers(
        *Catalog(spark, folder).tables("categories", "reviews")
    )
