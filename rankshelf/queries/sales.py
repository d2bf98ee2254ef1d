"""Sales rank queries: distribution, correlations and changes over time."""

from pyspark.sql import DataFrame, SparkSession

from rankshelf.analytics import salesrank
from rankshelf.dump.tables import parse_products
from rankshelf.queries.shared_sql import DUMP_CTE, FETCHES_CTE
from rankshelf.sources.catalog import Catalog


def approx_salesrank_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate sales rank percentiles (1st to 99th) per product group."""
    return salesrank.salesrank_quantiles(Catalog(spark, folder).table("products"))


def rank_review_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Spearman correlation of sales rank with review count and with declared rating per product group."""
    return salesrank.rank_review_correlation(
        *Catalog(spark, folder).tables("products", "reviews")
    )


_DOUBLED_MEAN_RANK = """
2 * rank() OVER (PARTITION BY product_group ORDER BY {0}) + count(*) OVER (PARTITION BY product_group, {0})
"""
RANK_REVIEW_CORRELATION_SQL = f"""
WITH points AS (
    SELECT asin, product_group, salesrank, avg_rating, count(review_seq) AS n_reviews
    FROM products LEFT JOIN reviews USING (asin)
    WHERE product_group IS NOT NULL AND salesrank <> -1 AND NOT isnan(avg_rating) GROUP BY ALL
), positions AS (
    SELECT product_group, {_DOUBLED_MEAN_RANK.format("salesrank")} AS by_sales, {_DOUBLED_MEAN_RANK.format("n_reviews")} AS by_count,
           {_DOUBLED_MEAN_RANK.format("avg_rating")} AS by_rating
    FROM points
)
SELECT product_group, count(*) AS n_products,
       round(nullif(corr(by_sales, by_count), 'NaN'), 9) AS count_correlation,
       round(nullif(corr(by_sales, by_rating), 'NaN'), 9) AS rating_correlation
FROM positions GROUP BY ALL
"""


def salesrank_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten largest sales rank gains and drops per group between the stored catalog and the newer dump."""
    products, lines = Catalog(spark, folder).tables("products", "dump_lines")
    dump_products = parse_products(
        lines, ["asin", "product_group", "salesrank"], first_only=True
    )
    return salesrank.salesrank_movers(products, dump_products)


SALESRANK_MOVERS_SQL = f"""{DUMP_CTE},
moves AS (
    SELECT d.product_group, asin, p.salesrank AS old_salesrank, d.salesrank AS new_salesrank,
           CASE WHEN d.salesrank < p.salesrank THEN 'up' ELSE 'down' END AS direction,
           greatest(p.salesrank / d.salesrank, d.salesrank / p.salesrank) AS factor
    FROM products p JOIN dump_products d USING (asin)
    WHERE p.salesrank >= 1 AND d.salesrank >= 1 AND p.salesrank <> d.salesrank AND d.product_group IS NOT NULL
)
SELECT product_group, direction,
       row_number() OVER (PARTITION BY product_group, direction ORDER BY factor DESC, asin) AS rank,
       asin, old_salesrank, new_salesrank, factor
FROM moves QUALIFY rank <= 10
"""


def salesrank_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each product's sales rank history with validity intervals (SCD Type 2) from the record feed."""
    return salesrank.build_salesrank_history(
        Catalog(spark, folder).table("record_feed")
    )


SALESRANK_HISTORY_SQL = f"""{FETCHES_CTE},
points AS (SELECT * FROM fetches QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY asin, fetched_at)),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY asin ORDER BY fetched_at)
              - row_number() OVER (PARTITION BY asin, salesrank ORDER BY fetched_at) AS island
    FROM points
)
SELECT asin, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY asin ORDER BY min(fetched_at)) AS valid_to,
       salesrank, count(*) AS n_fetches
FROM islands GROUP BY asin, salesrank, island
"""


def reviews_with_rank_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Join each review event to its product's sales rank as of the time it was posted."""
    return salesrank.reviews_with_rank_asof(
        *Catalog(spark, folder).tables("review_feed", "record_feed", "products")
    )


REVIEWS_WITH_RANK_ASOF_SQL = f"""{FETCHES_CTE}
SELECT event_id, e.asin, posted_at,
       CASE WHEN fetch_id IS NOT NULL THEN 'fetch' WHEN p.asin IS NULL THEN 'none' ELSE 'catalog' END AS rank_source,
       fetch_id, CASE WHEN fetch_id IS NULL THEN p.salesrank ELSE f.salesrank END AS salesrank
FROM review_feed e
LEFT JOIN fetches f ON f.asin = e.asin AND fetched_at <= posted_at
LEFT JOIN products p ON p.asin = e.asin
WHERE e.asin IS NOT NULL AND posted_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""
