"""Queries for customer activity and reviewer overlap between products."""

from pyspark.sql import DataFrame, SparkSession

from rankshelf.analytics import audiences, customers
from rankshelf.queries.shared_sql import AUDIENCES_CTE, LINKS_CTE
from rankshelf.sources.catalog import Catalog


def top_reviewers_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 customers by review count in each product group."""
    return customers.top_reviewers_by_group(
        *Catalog(spark, folder).tables("products", "reviews")
    )


TOP_REVIEWERS_BY_GROUP_SQL = """
SELECT product_group, row_number() OVER (PARTITION BY product_group ORDER BY count(*) DESC, customer_id) AS rank,
       customer_id, count(*) AS n_reviews, count(DISTINCT asin) AS n_products,
       coalesce(sum(helpful), 0)::BIGINT AS helpful_sum
FROM reviews JOIN products USING (asin) WHERE customer_id <> 'A0GUEST000000' AND product_group IS NOT NULL
GROUP BY product_group, customer_id QUALIFY rank <= 10
"""


def reviewer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate review activity, mean rating, helpfulness and most-reviewed product group per customer."""
    return customers.reviewer_profiles(
        *Catalog(spark, folder).tables("reviews", "products")
    )


REVIEWER_PROFILES_SQL = """
WITH favourites AS (
    SELECT customer_id, product_group FROM reviews JOIN products USING (asin) WHERE product_group IS NOT NULL
    GROUP BY customer_id, product_group
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, product_group) = 1
), marked AS (SELECT *, votes > 0 AND helpful >= 0 AND helpful <= votes AS judged FROM reviews)
SELECT customer_id, count(*) AS n_reviews, count(DISTINCT asin) AS n_products, min(review_date) AS first_review_date,
       max(review_date) AS last_review_date, avg(rating) AS mean_rating,
       sum(helpful) FILTER (judged) / sum(votes) FILTER (judged) AS helpful_share, product_group AS favourite_group
FROM marked LEFT JOIN favourites USING (customer_id) WHERE customer_id IS NOT NULL GROUP BY ALL
"""


def approx_heavy_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Return heavy hitters (customers with at least 1/5,000 of all reviews) and their approximate review counts."""
    return customers.approx_heavy_reviewers(Catalog(spark, folder).table("reviews"))


def suspicious_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Score customers for rating manipulation using bursts, repeat reviews, rating deviation and extreme ratings."""
    return customers.score_suspicious_reviewers(Catalog(spark, folder).table("reviews"))


SUSPICIOUS_REVIEWERS_SQL = """
WITH marked AS (
    SELECT *, review_date IS NOT NULL AND count(*) OVER (PARTITION BY customer_id, review_date) >= 3 AS in_burst,
           review_seq > min(review_seq) OVER own AS is_repeat,
           avg(rating) OVER own - (sum(rating) OVER everyone - sum(rating) OVER own)
                                  / nullif(count(*) OVER everyone - count(*) OVER own, 0) AS gap
    FROM reviews WHERE rating BETWEEN 1 AND 5
    WINDOW everyone AS (PARTITION BY asin), own AS (PARTITION BY asin, customer_id)
)
SELECT customer_id, count(*) AS n_reviews, avg(in_burst::INT) AS burst_share, avg(is_repeat::INT) AS repeat_share,
       coalesce(avg(abs(gap) / 4) FILTER (NOT is_repeat), 0) AS disagreement,
       avg((rating IN (1, 5))::INT) AS extreme_share,
       (0.35 * burst_share + 0.3 * repeat_share + 0.25 * disagreement + 0.1 * extreme_share)
           * n_reviews / (n_reviews + 3) AS suspicion
FROM marked WHERE customer_id <> 'A0GUEST000000' GROUP BY customer_id
"""


def shared_review_editions(spark: SparkSession, folder: str) -> DataFrame:
    """Identify editions of the same work by matching products with identical review sets."""
    return audiences.shared_review_editions(Catalog(spark, folder).table("reviews"))


SHARED_REVIEW_EDITIONS_SQL = """
WITH review_sets AS (
    SELECT asin, list_sort(list(DISTINCT {c: customer_id, d: review_date, r: rating})) AS triples FROM reviews
    WHERE customer_id IS NOT NULL AND review_date IS NOT NULL AND rating IS NOT NULL GROUP BY asin
)
SELECT asin, min(asin) OVER same AS work_asin, count(*) OVER same AS n_editions, len(triples) AS n_shared
FROM review_sets WHERE len(triples) >= 3 WINDOW same AS (PARTITION BY triples) QUALIFY n_editions > 1
"""


def co_reviewed_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 co-reviewed products per product, flagging those already listed as similar."""
    return audiences.get_co_reviewed_products(
        *Catalog(spark, folder).tables("reviews", "similar_edges")
    )


CO_REVIEWED_PRODUCTS_SQL = f"""WITH {AUDIENCES_CTE}
SELECT asin, row_number() OVER (PARTITION BY asin ORDER BY n_shared DESC, other_asin) AS rank, other_asin, n_shared,
       EXISTS (FROM similar_edges e WHERE e.asin = s.asin AND similar_asin = other_asin) AS already_similar
FROM shared_customers s WHERE n_shared >= 2 QUALIFY rank <= 5
"""


def approx_same_audience_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return product pairs whose reviewer sets have a Jaccard similarity of at least 0.5."""
    return audiences.find_similar_audience_pairs(
        Catalog(spark, folder).table("reviews")
    )


APPROX_SAME_AUDIENCE_PAIRS_SQL = f"""WITH {AUDIENCES_CTE}
SELECT s.asin, other_asin, n_shared / (a.size + b.size - n_shared) AS jaccard
FROM shared_customers s JOIN audience_sizes a ON a.asin = s.asin JOIN audience_sizes b ON b.asin = other_asin
WHERE s.asin < other_asin AND a.size >= 5 AND b.size >= 5 AND jaccard >= 0.5
"""


def similar_link_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Score each similar-product edge by the customer and category overlap between its source and target."""
    tables = Catalog(spark, folder).tables(
        "similar_edges", "products", "reviews", "categories"
    )
    return audiences.similar_link_evidence(*tables)


SIMILAR_LINK_EVIDENCE_SQL = f"""{LINKS_CTE}, {AUDIENCES_CTE},
filed AS (SELECT asin, list(DISTINCT category_id) AS ids FROM categories WHERE category_id IS NOT NULL GROUP BY asin)
SELECT l.asin, l.similar_asin,
       EXISTS (FROM links r WHERE r.asin = l.similar_asin AND r.similar_asin = l.asin) AS mutual,
       coalesce(n_shared, 0) AS n_shared_customers,
       n_shared_customers / nullif(coalesce(a.size, 0) + coalesce(b.size, 0) - n_shared_customers, 0)
           AS audience_jaccard,
       coalesce(len(list_intersect(x.ids, y.ids)), 0) AS n_shared_categories
FROM links l LEFT JOIN shared_customers s ON s.asin = l.asin AND other_asin = l.similar_asin
LEFT JOIN audience_sizes a ON a.asin = l.asin LEFT JOIN audience_sizes b ON b.asin = l.similar_asin
LEFT JOIN filed x ON x.asin = l.asin LEFT JOIN filed y ON y.asin = l.similar_asin
"""
