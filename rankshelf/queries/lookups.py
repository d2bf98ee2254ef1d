"""Lookup, filter and join queries over the stored catalog."""

from pyspark.sql import DataFrame, SparkSession

from rankshelf.analytics import products, reviews, similar
from rankshelf.functions import rules
from rankshelf.operators import filters
from rankshelf.plans.questions import request_table
from rankshelf.queries.shared_sql import TOKEN_PATTERN
from rankshelf.sources.catalog import Catalog


def lookup_products(
    spark: SparkSession, folder: str, asins: filters.Asins = None
) -> DataFrame:
    """Look up the main product fields and display label for each request by ASIN."""
    catalog = Catalog(spark, folder)
    return products.lookup_products(
        request_table(catalog, asins), catalog.table("products")
    )


LOOKUP_PRODUCTS_SQL = """
SELECT request_id, r.asin, p.asin IS NOT NULL AS found, title, product_group AS group_name, salesrank,
       'ASIN: ' || p.asin || '  salesrank: ' || salesrank AS label
FROM product_requests r LEFT JOIN products p ON p.asin = r.asin
"""


def filter_products(
    spark: SparkSession, folder: str, asins: filters.Asins = None
) -> DataFrame:
    """Filter products to the requested ASINs."""
    catalog = Catalog(spark, folder)
    return filters.filter_products(
        catalog.table("products"), request_table(catalog, asins)
    )


FILTER_PRODUCTS_SQL = (
    "SELECT * FROM products WHERE asin IN (SELECT asin FROM product_requests)"
)


def filter_rating_equals(spark: SparkSession, folder: str) -> DataFrame:
    """Return all five-star reviews."""
    return filters.filter_rating_equals(Catalog(spark, folder).table("reviews"))


FILTER_RATING_EQUALS_SQL = "SELECT * FROM reviews WHERE rating = 5"


def filter_rating_below(spark: SparkSession, folder: str) -> DataFrame:
    """Return all reviews rated below five stars."""
    return filters.filter_rating_below(Catalog(spark, folder).table("reviews"))


FILTER_RATING_BELOW_SQL = "SELECT * FROM reviews WHERE rating < 5"


def filter_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Return all products that have a sales rank."""
    return filters.filter_ranked(Catalog(spark, folder).table("products"))


FILTER_RANKED_SQL = "SELECT * FROM products WHERE salesrank <> -1"


def filter_group(spark: SparkSession, folder: str, group: str = "Video") -> DataFrame:
    """Return products whose group name has ``group`` as its first token."""
    return filters.filter_group(Catalog(spark, folder).table("products"), group)


FILTER_GROUP_SQL = f"SELECT * FROM products WHERE regexp_extract(product_group, {TOKEN_PATTERN}) = 'Video'"


def filter_group_contains(
    spark: SparkSession, folder: str, search_text: str = "Book"
) -> DataFrame:
    """Return products whose group name contains ``search_text``."""
    return filters.filter_group_contains(
        Catalog(spark, folder).table("products"), search_text
    )


FILTER_GROUP_CONTAINS_SQL = (
    "SELECT * FROM products WHERE contains(product_group, 'Book')"
)


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Select three product columns and alias them to display names; only those columns are read."""
    column_aliases = {
        "asin": "product_key",
        "product_group": "group_name",
        "salesrank": "sales_rank",
    }
    return filters.project_columns(
        Catalog(spark, folder).table("products"), column_aliases
    )


PROJECT_COLUMNS_SQL = "SELECT asin AS product_key, product_group AS group_name, salesrank AS sales_rank FROM products"


def product_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return the display label for each product."""
    label = rules.product_label("asin", "salesrank").alias("label")
    return Catalog(spark, folder).table("products").select("asin", label)


PRODUCT_LABEL_SQL = "SELECT asin, 'ASIN: ' || asin || '  salesrank: ' || salesrank AS label FROM products"


def join_product_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Join reviews to their product's group and sales rank, keeping those with ``review_seq <= reviews_total``."""
    return reviews.join_product_reviews(
        *Catalog(spark, folder).tables("products", "reviews")
    )


JOIN_PRODUCT_REVIEWS_SQL = """
SELECT asin, review_seq, product_group, salesrank, review_date, customer_id, rating, votes, helpful
FROM reviews JOIN products USING (asin) WHERE review_seq <= reviews_total
"""


def join_source_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Join each similar-product edge to the sales rank of its source product."""
    return similar.join_source_rank(
        *Catalog(spark, folder).tables("similar_edges", "products")
    )


JOIN_SOURCE_RANK_SQL = "SELECT e.*, salesrank AS source_salesrank FROM similar_edges e JOIN products USING (asin)"


def join_similar_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Join each similar-product edge to the sales ranks of its source and target products."""
    edges_df, products_df = Catalog(spark, folder).tables("similar_edges", "products")
    return similar.join_similar_rank(
        similar.join_source_rank(edges_df, products_df), products_df
    )


JOIN_SIMILAR_RANK_SQL = f"""
SELECT e.*, salesrank FROM ({JOIN_SOURCE_RANK_SQL}) e JOIN products t ON t.asin = similar_asin
"""


def better_selling_similar(
    spark: SparkSession, folder: str, asins: filters.Asins = None
) -> DataFrame:
    """Return similar products with a lower ``salesrank`` value than the source, including unranked ones (-1)."""
    return similar.better_selling_similar(
        *Catalog(spark, folder).tables("products", "similar_edges"), asins=asins
    )


BETTER_SELLING_SIMILAR_SQL = (
    f"{JOIN_SIMILAR_RANK_SQL} WHERE salesrank < source_salesrank"
)


def better_selling_ranked_similar(
    spark: SparkSession, folder: str, asins: filters.Asins = None
) -> DataFrame:
    """Return similar products that outsell the source product, requiring both to have a sales rank."""
    tables = Catalog(spark, folder).tables("products", "similar_edges")
    return similar.better_selling_similar(*tables, ranked_only=True, asins=asins)


BETTER_SELLING_RANKED_SIMILAR_SQL = (
    f"{BETTER_SELLING_SIMILAR_SQL} AND salesrank <> -1 AND source_salesrank <> -1"
)


def dangling_similar_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return similar-product edges whose target is missing from the catalog."""
    return similar.find_dangling_similar_edges(
        *Catalog(spark, folder).tables("similar_edges", "products")
    )


DANGLING_SIMILAR_EDGES_SQL = """
SELECT *, count(DISTINCT asin) OVER (PARTITION BY similar_asin) AS n_sources
FROM similar_edges WHERE similar_asin NOT IN (SELECT asin FROM products)
"""


def product_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's review metrics, rank within its group and count of better-selling neighbours."""
    return products.product_scorecard(
        *Catalog(spark, folder).tables("products", "reviews", "similar_edges")
    )


PRODUCT_SCORECARD_SQL = """
WITH figures AS (
    SELECT asin, count(*) AS n_reviews, avg(rating) AS mean_rating, max(review_date) AS last_review_date,
           first(review_seq ORDER BY helpful DESC, review_seq) FILTER (helpful IS NOT NULL) AS top_review_seq
    FROM reviews GROUP BY asin
), positions AS (
    SELECT asin, rank() OVER (PARTITION BY product_group ORDER BY salesrank) AS group_position
    FROM products WHERE salesrank <> -1 AND product_group IS NOT NULL
), lists AS (
    SELECT p.asin, count(DISTINCT similar_asin) AS n_similar,
           CASE WHEN p.salesrank <> -1
                THEN count(DISTINCT t.asin) FILTER (t.salesrank <> -1 AND t.salesrank < p.salesrank)
           END AS n_better_selling
    FROM products p LEFT JOIN similar_edges e ON e.asin = p.asin LEFT JOIN products t ON t.asin = similar_asin
    GROUP BY p.asin, p.salesrank
)
SELECT asin, coalesce(n_reviews, 0) AS n_reviews, mean_rating, last_review_date, top_review_seq, group_position,
       n_similar, n_better_selling
FROM lists LEFT JOIN figures USING (asin) LEFT JOIN positions USING (asin)
"""
