"""Standard reports: dump-based reports, SQL reports over the stored catalog, and file exports.

Dump reports are written to ``output`` if provided. Per-product reports can be filtered by ``asins``.
"""

from pyspark.sql import DataFrame, SparkSession

from rankshelf.analytics import ratings
from rankshelf.functions.rules import MAIN_GROUPS
from rankshelf.operators.filters import Asins, filter_ranked
from rankshelf.plans import dump_reports, export, questions, sql_reports
from rankshelf.queries.shared_sql import DUMP_CTE, TOKEN_PATTERN
from rankshelf.schemas import CATALOG_KEYS
from rankshelf.sources import dump_files, report_files
from rankshelf.sources.catalog import Catalog
from rankshelf.sources.scratch import new_scratch_path

_MAIN_GROUPS = f"""(
    SELECT * REPLACE (regexp_extract(product_group, {TOKEN_PATTERN}) AS product_group) FROM {{0}}
    WHERE regexp_extract(product_group, {TOKEN_PATTERN}) IN ('Book', 'Music', 'DVD', 'Video')
)"""


def _publish_dump_report(
    report_name: str,
    spark: SparkSession,
    folder: str,
    output: str | None,
    asins: Asins = None,
) -> DataFrame:
    lines = Catalog(spark, folder).table("dump_lines")
    return dump_reports.publish_report(
        report_name, lines, output or new_scratch_path(spark, report_name), asins
    )


def dump_helpful_reviews(
    spark: SparkSession, folder: str, output: str | None = None, asins: Asins = None
) -> DataFrame:
    """Report each product's five most helpful five-star and five most helpful lower-rated reviews from the dump."""
    return _publish_dump_report("dump_helpful_reviews", spark, folder, output, asins)


DUMP_HELPFUL_REVIEWS_SQL = f"""{DUMP_CTE}
SELECT asin, CASE WHEN rating = 5 THEN 'five_star' ELSE 'below_five' END AS side,
       row_number() OVER (PARTITION BY asin, rating = 5 ORDER BY helpful DESC, review_seq) AS rank,
       review_seq, review_date, customer_id, rating, helpful
FROM dump_reviews WHERE is_counted AND rating <= 5 AND helpful IS NOT NULL QUALIFY rank <= 5
"""


def dump_top_reviews(
    spark: SparkSession, folder: str, output: str | None = None, asins: Asins = None
) -> DataFrame:
    """Report each product's five highest-rated and five most helpful reviews from the dump."""
    return _publish_dump_report("dump_top_reviews", spark, folder, output, asins)


DUMP_TOP_REVIEWS_SQL = f"""{DUMP_CTE}
SELECT asin, 'by_rating' AS ranking, row_number() OVER (PARTITION BY asin ORDER BY rating DESC, review_seq) AS rank,
       review_seq, review_date, customer_id, rating, helpful
FROM dump_reviews WHERE is_counted AND rating IS NOT NULL QUALIFY rank <= 5
UNION ALL
SELECT asin, 'by_helpful', row_number() OVER (PARTITION BY asin ORDER BY helpful DESC, review_seq) AS rank,
       review_seq, review_date, customer_id, rating, helpful
FROM dump_reviews WHERE is_counted AND helpful IS NOT NULL QUALIFY rank <= 5
"""


def dump_better_selling_similar(
    spark: SparkSession, folder: str, output: str | None = None, asins: Asins = None
) -> DataFrame:
    """Report the similar products that outsell each product in the dump."""
    return _publish_dump_report(
        "dump_better_selling_similar", spark, folder, output, asins
    )


DUMP_BETTER_SELLING_SIMILAR_SQL = f"""{DUMP_CTE}
SELECT e.asin, similar_pos, similar_asin, s.salesrank AS source_salesrank, t.salesrank,
       'ASIN: ' || similar_asin || '  salesrank: ' || t.salesrank AS label
FROM dump_edges e JOIN dump_products s ON s.asin = e.asin JOIN dump_products t ON t.asin = similar_asin
WHERE e.is_first AND t.salesrank < s.salesrank
"""


def dump_yearly_rating(
    spark: SparkSession, folder: str, output: str | None = None, asins: Asins = None
) -> DataFrame:
    """Report the mean rating per product and calendar year from the dump."""
    return _publish_dump_report("dump_yearly_rating", spark, folder, output, asins)


DUMP_YEARLY_RATING_SQL = f"""{DUMP_CTE}
SELECT asin, year(review_date) AS review_year, count(*) AS n_ratings, sum(rating)::BIGINT AS rating_sum,
       avg(rating) AS mean_rating
FROM dump_reviews WHERE is_counted AND review_date IS NOT NULL AND rating IS NOT NULL GROUP BY ALL
"""


def dump_best_sellers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report the ten best sellers in each main group (Book, Music, DVD, Video) from the dump."""
    return _publish_dump_report("dump_best_sellers", spark, folder, output)


DUMP_BEST_SELLERS_SQL = f"""{DUMP_CTE}
SELECT product_group, row_number() OVER (PARTITION BY product_group ORDER BY salesrank, file_id, first_line_no) AS rank,
       asin, salesrank
FROM {_MAIN_GROUPS.format("dump_products")} WHERE salesrank <> -1 QUALIFY rank <= 10
"""


def dump_top_rated(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report the top ten by declared average rating in each main group (Book, Music, DVD, Video) from the dump."""
    return _publish_dump_report("dump_top_rated", spark, folder, output)


DUMP_TOP_RATED_SQL = f"""{DUMP_CTE}
SELECT product_group,
       row_number() OVER (PARTITION BY product_group ORDER BY avg_rating DESC, file_id, first_line_no) AS rank,
       asin, avg_rating
FROM {_MAIN_GROUPS.format("dump_products")} WHERE avg_rating IS NOT NULL QUALIFY rank <= 10
"""


def run_all_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write all six dump reports in one restartable run over text files and return the counts per report."""
    dump_path = dump_files.unpack_dump(Catalog(spark, folder).table("dump_lines"))
    return dump_reports.run_reports(
        spark, dump_path, new_scratch_path(spark, "reports")
    )


_COUNTS = "count(*) AS n_rows, count(DISTINCT asin) AS n_products"
RUN_ALL_REPORTS_SQL = f"""
SELECT 'dump_helpful_reviews' AS report, {_COUNTS} FROM ({DUMP_HELPFUL_REVIEWS_SQL})
UNION ALL SELECT 'dump_top_reviews', {_COUNTS} FROM ({DUMP_TOP_REVIEWS_SQL})
UNION ALL SELECT 'dump_better_selling_similar', {_COUNTS} FROM ({DUMP_BETTER_SELLING_SIMILAR_SQL})
UNION ALL SELECT 'dump_yearly_rating', {_COUNTS} FROM ({DUMP_YEARLY_RATING_SQL})
UNION ALL SELECT 'dump_best_sellers', {_COUNTS} FROM ({DUMP_BEST_SELLERS_SQL})
UNION ALL SELECT 'dump_top_rated', {_COUNTS} FROM ({DUMP_TOP_RATED_SQL})
"""


def sql_views(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows and distinct products in each catalog table using Spark SQL over temporary views."""
    Catalog(spark, folder).create_views(*CATALOG_KEYS)
    return spark.sql(SQL_VIEWS_SQL)


SQL_VIEWS_SQL = " UNION ALL ".join(
    f"SELECT '{view}' AS view_name, {_COUNTS} FROM {view}" for view in CATALOG_KEYS
)


def sql_product_reports(
    spark: SparkSession, folder: str, asins: Asins = None, k: int = 5
) -> DataFrame:
    """Report helpful reviews, better-selling similar products and yearly ratings for requested products, using SQL."""
    catalog, (requests_view, *catalog_views) = (
        Catalog(spark, folder),
        sql_reports.PRODUCT_VIEWS,
    )
    catalog.create_views(*catalog_views)
    questions.request_table(catalog, asins).createOrReplaceTempView(requests_view)
    return sql_reports.sql_product_reports(spark, k)


SQL_PRODUCT_REPORTS_SQL = """
WITH everything AS (
    SELECT asin, CASE WHEN rating = 5 THEN 'five_star' ELSE 'below_five' END AS report, review_seq AS entry,
           customer_id AS item, helpful::DOUBLE AS measure
    FROM reviews WHERE rating <= 5 AND helpful IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY asin, rating = 5 ORDER BY helpful DESC, review_seq) <= 5
    UNION ALL
    SELECT e.asin, 'better_selling', similar_pos, similar_asin, t.salesrank
    FROM similar_edges e JOIN products s ON s.asin = e.asin JOIN products t ON t.asin = similar_asin
    WHERE t.salesrank < s.salesrank
    UNION ALL
    SELECT asin, 'yearly_rating', year(review_date), NULL, avg(rating)
    FROM reviews WHERE review_date IS NOT NULL AND rating IS NOT NULL GROUP BY asin, year(review_date)
)
SELECT * FROM everything WHERE asin IN (SELECT asin FROM products JOIN product_requests USING (asin))
"""


def sql_group_reports(
    spark: SparkSession, folder: str, group: str | None = None, k: int = 10
) -> DataFrame:
    """Report the top ``k`` products by sales rank and by rating in ``group`` or each main group, using SQL."""
    Catalog(spark, folder).create_views(*sql_reports.GROUP_VIEWS)
    return sql_reports.sql_group_reports(
        spark, MAIN_GROUPS if group is None else [group], k
    )


SQL_GROUP_REPORTS_SQL = f"""
SELECT 'best_sellers' AS report, product_group,
       row_number() OVER (PARTITION BY product_group ORDER BY salesrank, product_id NULLS LAST, asin) AS rank,
       asin, salesrank::DOUBLE AS measure
FROM {_MAIN_GROUPS.format("products")} WHERE salesrank <> -1 QUALIFY rank <= 10
UNION ALL
SELECT 'top_rated', product_group,
       row_number() OVER (PARTITION BY product_group ORDER BY avg_rating DESC, product_id NULLS LAST, asin) AS rank,
       asin, avg_rating
FROM {_MAIN_GROUPS.format("products")} WHERE NOT isnan(avg_rating) QUALIFY rank <= 10
"""


def write_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the yearly rating report as CSV and read it back."""
    output = new_scratch_path(spark, "report")
    report_files.write_report(
        ratings.yearly_rating(Catalog(spark, folder).table("reviews")), output, "csv"
    )
    return report_files.read_report(spark, output, "csv")


WRITE_REPORT_SQL = """
SELECT asin, year(review_date) AS review_year, count(*) AS n_ratings, sum(rating)::BIGINT AS rating_sum,
       avg(rating) AS mean_rating
FROM reviews WHERE review_date IS NOT NULL AND rating IS NOT NULL GROUP BY ALL
"""


def export_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export the ranked products as CSV, JSON and Parquet and read each format back."""
    ranked_products = filter_ranked(Catalog(spark, folder).table("products"))
    report = ranked_products.select(
        "asin", "title", "product_group", "salesrank", "avg_rating"
    )
    return export.export_report(report, new_scratch_path(spark, "export"))


EXPORT_REPORT_FILES_SQL = """
SELECT unnest(['csv', 'json', 'parquet']) AS file_format, asin, title, product_group, salesrank, avg_rating
FROM products WHERE salesrank <> -1
"""
