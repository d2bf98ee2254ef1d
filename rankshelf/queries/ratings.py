"""Yearly and daily rating queries over the stored catalog."""

from pyspark.sql import DataFrame, SparkSession

from rankshelf.analytics import ratings
from rankshelf.operators.filters import Asins
from rankshelf.plans.questions import request_table
from rankshelf.sources.catalog import Catalog

_DATED_REVIEWS_CTE = """WITH dated AS (
    SELECT *, year(review_date) AS review_year FROM reviews WHERE review_date IS NOT NULL AND rating IS NOT NULL
)"""


def _load_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return Catalog(spark, folder).table("reviews")


def rating_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sum of ratings per year."""
    return ratings.rating_sum(
        ratings.filter_dated_ratings(_load_reviews(spark, folder)), ["review_year"]
    )


RATING_SUM_SQL = f"{_DATED_REVIEWS_CTE} SELECT review_year, sum(rating)::BIGINT AS rating_sum FROM dated GROUP BY ALL"


def rating_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of ratings per year."""
    return ratings.rating_count(
        ratings.filter_dated_ratings(_load_reviews(spark, folder)), ["review_year"]
    )


RATING_COUNT_SQL = f"{_DATED_REVIEWS_CTE} SELECT review_year, count(*) AS n_ratings FROM dated GROUP BY ALL"


def rating_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean rating per year."""
    return ratings.rating_mean(
        ratings.filter_dated_ratings(_load_reviews(spark, folder)), ["review_year"]
    )


RATING_MEAN_SQL = f"{_DATED_REVIEWS_CTE} SELECT review_year, avg(rating) AS mean_rating FROM dated GROUP BY ALL"


def rating_list(spark: SparkSession, folder: str) -> DataFrame:
    """Collect all ratings per product, including undated ones, with their count, sum and mean."""
    return ratings.rating_list(_load_reviews(spark, folder), ["asin"])


_RATING_AGGREGATES = "count(*) AS n_ratings, sum(rating)::BIGINT AS rating_sum, avg(rating) AS mean_rating"
_RATING_LIST_AGGREGATE = "string_agg(rating, ',' ORDER BY rating) AS ratings"
RATING_LIST_SQL = f"SELECT asin, {_RATING_LIST_AGGREGATE}, {_RATING_AGGREGATES} FROM reviews WHERE rating IS NOT NULL GROUP BY ALL"


def yearly_rating_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Collect the ratings per product and year, with their count, sum and mean."""
    return ratings.rating_list(
        ratings.filter_dated_ratings(_load_reviews(spark, folder)),
        ["asin", "review_year"],
    )


YEARLY_RATING_LISTS_SQL = f"{_DATED_REVIEWS_CTE} SELECT asin, review_year, {_RATING_LIST_AGGREGATE}, {_RATING_AGGREGATES} FROM dated GROUP BY ALL"


def yearly_rating(spark: SparkSession, folder: str, asins: Asins = None) -> DataFrame:
    """Return the mean rating per product and calendar year."""
    return ratings.yearly_rating(_load_reviews(spark, folder), asins)


YEARLY_RATING_SQL = f"{_DATED_REVIEWS_CTE} SELECT asin, review_year, {_RATING_AGGREGATES} FROM dated GROUP BY ALL"


def daily_rating(spark: SparkSession, folder: str, asins: Asins = None) -> DataFrame:
    """Return the mean rating per product and review date."""
    return ratings.daily_rating(_load_reviews(spark, folder), asins)


DAILY_RATING_SQL = f"""{_DATED_REVIEWS_CTE}
SELECT asin, review_date, count(*) AS n_reviews, avg(rating) AS mean_rating FROM dated GROUP BY ALL
"""


def rating_evolution(
    spark: SparkSession, folder: str, asins: Asins = None
) -> DataFrame:
    """Return each requested product's cumulative mean rating for every day in the review table's date range."""
    catalog = Catalog(spark, folder)
    return ratings.rating_evolution(
        *catalog.tables("products", "reviews"), request_table(catalog, asins)
    )


RATING_EVOLUTION_SQL = """
WITH days AS (
    SELECT asin, unnest(generate_series(
        (SELECT min(review_date) FROM reviews), (SELECT max(review_date) FROM reviews), INTERVAL 1 DAY
    ))::DATE AS review_date
    FROM products WHERE asin IN (SELECT asin FROM product_requests)
)
SELECT asin, review_date, (sum(count(rating)) OVER so_far)::BIGINT AS n_ratings,
       sum(sum(rating)) OVER so_far / sum(count(rating)) OVER so_far AS running_mean
FROM days LEFT JOIN reviews USING (asin, review_date) GROUP BY asin, review_date
WINDOW so_far AS (PARTITION BY asin ORDER BY review_date)
"""


def trailing_rating(spark: SparkSession, folder: str, asins: Asins = None) -> DataFrame:
    """Return the 90-day rolling and cumulative mean ratings per product and review date."""
    return ratings.trailing_rating(_load_reviews(spark, folder), asins)


TRAILING_RATING_SQL = f"""{_DATED_REVIEWS_CTE}
SELECT DISTINCT asin, review_date, count(*) OVER recent AS n_recent, avg(rating) OVER recent AS recent_mean,
       count(*) OVER so_far AS n_to_date, avg(rating) OVER so_far AS mean_to_date
FROM dated
WINDOW so_far AS (PARTITION BY asin ORDER BY review_date),
       recent AS (PARTITION BY asin ORDER BY review_date RANGE INTERVAL 89 DAYS PRECEDING)
"""


def review_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Find days when a product got more reviews than in the prior 30 days, with the mean rating of both periods."""
    return ratings.detect_review_bursts(_load_reviews(spark, folder))


REVIEW_BURSTS_SQL = f"""{_DATED_REVIEWS_CTE},
busy AS (
    SELECT asin, review_date, count(*) AS n_reviews, avg(rating) AS mean_rating
    FROM dated GROUP BY ALL HAVING n_reviews >= 5
)
SELECT busy.*, count(rating) AS n_prior, avg(rating) AS prior_mean
FROM busy LEFT JOIN dated ON dated.asin = busy.asin AND busy.review_date - dated.review_date BETWEEN 1 AND 30
GROUP BY ALL HAVING n_reviews > n_prior
"""


def rating_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's mean rating before and after deduplicating its reviews by customer."""
    return ratings.rating_without_repeats(_load_reviews(spark, folder))


RATING_WITHOUT_REPEATS_SQL = """
WITH marked AS (
    SELECT *, customer_id IS NULL OR customer_id = 'A0GUEST000000' OR 1 = row_number() OVER (
        PARTITION BY asin, customer_id ORDER BY review_date DESC NULLS LAST, review_seq DESC
    ) AS kept
    FROM reviews WHERE rating IS NOT NULL
)
SELECT asin, count(*) AS n_ratings, avg(rating) AS mean_rating,
       count(*) FILTER (kept) AS n_kept, avg(rating) FILTER (kept) AS kept_mean
FROM marked GROUP BY asin
"""


def group_year_rating_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate review count, distinct customers and mean rating by product group and year, with all (sub)totals."""
    return ratings.group_year_rating_rollup(
        *Catalog(spark, folder).tables("products", "reviews")
    )


GROUP_YEAR_RATING_ROLLUP_SQL = f"""{_DATED_REVIEWS_CTE}
SELECT ['group_year', 'group', 'year', 'total'][grouping(product_group, review_year) + 1] AS level,
       product_group, review_year, count(*) AS n_reviews, count(DISTINCT asin) AS n_products,
       count(DISTINCT customer_id) AS n_customers, avg(rating) AS mean_rating, avg((rating = 5)::INT) AS five_star_share
FROM dated JOIN products USING (asin) WHERE product_group IS NOT NULL
GROUP BY CUBE (product_group, review_year) HAVING n_reviews > 0
"""
