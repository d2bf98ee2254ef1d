"""Queries for loading a dump, merging it into the stored catalog, and checking data quality."""

from pyspark.sql import DataFrame, SparkSession

from rankshelf.analytics import quality
from rankshelf.dump.records import split_records
from rankshelf.dump.tables import PRODUCT_COLUMNS, get_required_header_kinds
from rankshelf.plans import load, merge
from rankshelf.plans.staging import StagingArea
from rankshelf.queries.shared_sql import DUMP_CTE
from rankshelf.sources import dump_files
from rankshelf.sources.catalog import Catalog
from rankshelf.sources.scratch import new_scratch_path

_UPSERT = """
SELECT *, 'kept' AS action FROM {stored} ANTI JOIN incoming USING ({key})
UNION ALL SELECT *, 'inserted' FROM incoming ANTI JOIN {stored} USING ({key})
UNION ALL SELECT *, 'unchanged' FROM (FROM incoming INTERSECT FROM {stored})
UNION ALL SELECT *, 'updated' FROM (FROM incoming EXCEPT FROM {stored}) SEMI JOIN {stored} USING ({key})
"""


def load_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Load the dump's text files into four typed tables and return a per-product load summary."""
    dump_path = dump_files.unpack_dump(Catalog(spark, folder).table("dump_lines"))
    return load.build_load_summary(
        load.load_catalog(spark, dump_path, new_scratch_path(spark, "catalog"))
    )


LOAD_CATALOG_SQL = f"""{DUMP_CTE}
SELECT asin, product_id, has_details, product_group, salesrank,
       (SELECT count(*) FROM dump_reviews r WHERE r.asin = p.asin AND r.is_first) AS n_reviews,
       (SELECT coalesce(sum(rating), 0)::BIGINT FROM dump_reviews r WHERE r.asin = p.asin AND r.is_first) AS rating_sum,
       coalesce(len(similar_asins), 0) AS n_similar,
       (SELECT coalesce(sum(len(nodes)), 0)::BIGINT FROM dump_paths c WHERE c.asin = p.asin AND c.is_first)
           AS n_category_nodes
FROM dump_products p
"""


def resume_dump_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stage half the dump files, resume with the remaining files in a second run, and return the final ledger."""
    dump_path = dump_files.unpack_dump(Catalog(spark, folder).table("dump_lines"))
    staging_path = new_scratch_path(spark, "staging")
    StagingArea(spark, staging_path).load(
        dump_path, max_files=len(dump_files.list_dump_files(spark, dump_path)) // 2
    )
    resumed_staging = StagingArea(spark, staging_path)
    resumed_staging.load(dump_path)
    return resumed_staging.table("ledger").drop("file_name")


RESUME_DUMP_LOAD_SQL = f"""{DUMP_CTE}
SELECT file_id, count(*) AS n_lines, count(*) FILTER (kind = 'Id:') AS n_records,
       (SELECT count(*) FROM records r WHERE r.file_id = c.file_id) AS n_products,
       (SELECT count(*) FROM dump_reviews r WHERE r.file_id = c.file_id) AS n_reviews
FROM classified c GROUP BY file_id
"""


def merge_dump_products(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the dump's products into the products table and return each row with its merge action."""
    products, lines = Catalog(spark, folder).tables("products", "dump_lines")
    records = split_records(
        lines, get_required_header_kinds(PRODUCT_COLUMNS)
    ).first_per_asin()
    return merge.merge_table(
        "products", products, records, new_scratch_path(spark, "products")
    )


MERGE_DUMP_PRODUCTS_SQL = f"""{DUMP_CTE}, incoming AS (SELECT {", ".join(PRODUCT_COLUMNS)} FROM dump_products)
{_UPSERT.format(stored="products", key="asin")}"""


def merge_dump_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the dump's reviews into the reviews table and return each row with its merge action."""
    reviews, lines = Catalog(spark, folder).tables("reviews", "dump_lines")
    records = split_records(lines, ["review"]).first_per_asin()
    return merge.merge_table(
        "reviews", reviews, records, new_scratch_path(spark, "reviews")
    )


MERGE_DUMP_REVIEWS_SQL = f"""{DUMP_CTE},
incoming AS (SELECT asin, review_seq, review_date, customer_id, rating, votes, helpful FROM dump_reviews WHERE is_first)
{_UPSERT.format(stored="reviews", key="asin, review_seq")}"""


def merge_dump_links(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the similar-product edges of re-crawled products and return the added, confirmed and removed edges."""
    edges, lines = Catalog(spark, folder).tables("similar_edges", "dump_lines")
    records = split_records(lines, ["similar"]).first_per_asin().saved()
    merge.merge_table(
        "similar_edges", edges, records, new_scratch_path(spark, "similar_edges")
    )
    return merge.link_changes(edges, records)


MERGE_DUMP_LINKS_SQL = f"""{DUMP_CTE},
stored AS (
    SELECT asin, similar_asin, min(similar_pos) AS old_pos
    FROM similar_edges SEMI JOIN dump_products USING (asin) GROUP BY ALL
), incoming AS (SELECT asin, similar_asin, min(similar_pos) AS new_pos FROM dump_edges WHERE is_first GROUP BY ALL)
SELECT asin, similar_asin, old_pos, new_pos,
       CASE WHEN old_pos IS NULL THEN 'added' WHEN new_pos IS NULL THEN 'removed' ELSE 'confirmed' END AS action
FROM stored FULL JOIN incoming USING (asin, similar_asin)
"""


def merge_dump_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the category paths of re-crawled products with those in the dump and return the merged table."""
    categories, lines = Catalog(spark, folder).tables("categories", "dump_lines")
    records = split_records(lines, ["path"]).first_per_asin().saved()
    return merge.merge_table(
        "categories", categories, records, new_scratch_path(spark, "categories")
    )


MERGE_DUMP_CATEGORIES_SQL = f"""{DUMP_CTE}
SELECT * EXCLUDE (is_first) FROM dump_categories WHERE is_first
UNION ALL SELECT * FROM categories ANTI JOIN dump_products USING (asin)
"""


def review_header_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each product's declared review counts and average rating with its stored reviews."""
    return quality.review_header_audit(
        *Catalog(spark, folder).tables("products", "reviews")
    )


REVIEW_HEADER_AUDIT_SQL = """
SELECT asin, reviews_total, reviews_downloaded, avg_rating, count(review_seq) AS n_reviews, avg(rating) AS mean_rating,
       reviews_total - n_reviews AS n_missing, reviews_downloaded = n_reviews AS downloaded_ok,
       abs(avg_rating - mean_rating) <= 0.25 AS average_ok
FROM products LEFT JOIN reviews USING (asin) GROUP BY asin, reviews_total, reviews_downloaded, avg_rating
"""


def catalog_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Count the catalog rows that violate each referential integrity or value constraint."""
    tables = Catalog(spark, folder).tables(
        "products", "reviews", "similar_edges", "categories"
    )
    return quality.catalog_integrity(*tables)


CATALOG_INTEGRITY_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS n_rows, count(*) FILTER (is_bad) AS n_bad
        FROM (SELECT {violation_expr} AS is_bad FROM {table})"""
    for table, rule, violation_expr in [
        (
            "products",
            "missing_detail",
            "has_details AND (title IS NULL OR product_group IS NULL OR salesrank IS NULL)",
        ),
        ("reviews", "orphan", "asin NOT IN (SELECT asin FROM products)"),
        ("reviews", "bad_rating", "rating IS NULL OR rating < 1 OR rating > 5"),
        (
            "reviews",
            "bad_helpful",
            "helpful IS NULL OR votes IS NULL OR helpful < 0 OR helpful > votes",
        ),
        (
            "reviews",
            "repeated",
            "review_seq > min(review_seq) OVER (PARTITION BY asin, review_date, customer_id, rating, votes, helpful)",
        ),
        ("similar_edges", "orphan", "asin NOT IN (SELECT asin FROM products)"),
        ("similar_edges", "self_link", "asin = similar_asin"),
        (
            "similar_edges",
            "repeated",
            "similar_pos > min(similar_pos) OVER (PARTITION BY asin, similar_asin)",
        ),
        ("categories", "orphan", "asin NOT IN (SELECT asin FROM products)"),
        ("categories", "missing_id", "category_id IS NULL"),
    ]
)
