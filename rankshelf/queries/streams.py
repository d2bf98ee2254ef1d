"""Streaming jobs backfilled from the archived feeds. Each query returns its job's output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rankshelf.dump.tables import PRODUCT_COLUMNS
from rankshelf.queries.shared_sql import EVENTS_CTE, FETCHES_CTE, TOKEN_PATTERN
from rankshelf.sources.catalog import Catalog
from rankshelf.sources.scratch import new_scratch_path
from rankshelf.sources.versioned import VersionedTable
from rankshelf.streaming import records, reviews
from rankshelf.streaming.feeds import replay


def _backfill(
    spark: SparkSession,
    folder: str,
    job: Callable[..., StreamingQuery],
    feed: str,
    *stored: str,
    runs: int = 2,
) -> Callable[[str], DataFrame]:
    """Replay ``feed`` through ``job`` with ``stored`` as static inputs; return a reader for output tables by name."""
    archive, *static_tables = Catalog(spark, folder).tables(feed, *stored)
    input_path = new_scratch_path(spark, feed)
    output_path = new_scratch_path(spark, job.__name__)
    replay(
        archive,
        feed,
        input_path,
        lambda stream: job(stream, *static_tables, output_path),
        runs,
    )
    return lambda name: VersionedTable(spark, f"{output_path}/{name}").read()


def stream_ingest_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated review events, both accepted and quarantined, with their validation status."""
    read_table = _backfill(spark, folder, reviews.ingest_reviews, "review_feed")
    return read_table("accepted").unionByName(read_table("quarantine"))


STREAM_INGEST_REVIEWS_SQL = f"""{EVENTS_CTE}
SELECT * EXCLUDE (received_at),
       CASE WHEN asin IS NULL THEN 'no_asin'
            WHEN posted_at IS NULL THEN 'no_time'
            WHEN rating IS NULL OR rating < 1 OR rating > 5 THEN 'bad_rating'
            WHEN votes IS NULL OR helpful IS NULL OR helpful < 0 OR helpful > votes THEN 'bad_helpful'
            ELSE 'accepted' END AS status
FROM feed_events
"""


def stream_daily_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's daily and running mean rating, maintained from the review feed."""
    return _backfill(spark, folder, reviews.maintain_daily_rating, "review_feed")(
        "daily_rating"
    ).drop("rating_sum")


STREAM_DAILY_RATING_SQL = f"""{EVENTS_CTE}
SELECT DISTINCT asin, posted_at::DATE AS review_date, count(*) OVER that_day AS n_reviews,
       avg(rating) OVER that_day AS mean_rating,
       avg(rating) OVER (PARTITION BY asin ORDER BY posted_at::DATE) AS running_mean
FROM feed_events WHERE asin IS NOT NULL AND posted_at IS NOT NULL AND rating IS NOT NULL
WINDOW that_day AS (PARTITION BY asin, posted_at::DATE)
"""


def refresh_yearly_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Return the yearly mean ratings of the stored reviews, incrementally updated from the review feed."""
    read_table = _backfill(
        spark, folder, reviews.maintain_yearly_rating, "review_feed", "reviews", runs=3
    )
    return read_table("yearly_rating").select(
        "asin", "review_year", "n_ratings", "n_new", "mean_rating"
    )


REFRESH_YEARLY_RATING_SQL = f"""{EVENTS_CTE},
everything AS (
    SELECT asin, year(review_date) AS review_year, rating, NULL AS event_id FROM reviews
    UNION ALL SELECT asin, year(posted_at), rating, event_id FROM feed_events
)
SELECT asin, review_year, count(*) AS n_ratings, count(event_id) AS n_new, avg(rating) AS mean_rating
FROM everything WHERE asin IS NOT NULL AND review_year IS NOT NULL AND rating IS NOT NULL GROUP BY ALL
"""


def stream_helpful_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's five most helpful five-star and lower-rated reviews, maintained from the review feed."""
    helpful_reviews = _backfill(
        spark, folder, reviews.maintain_helpful_reviews, "review_feed"
    )("helpful_reviews")
    return helpful_reviews.select(
        "asin",
        "side",
        "rank",
        "event_id",
        "posted_at",
        "customer_id",
        "rating",
        "helpful",
    )


STREAM_HELPFUL_REVIEWS_SQL = f"""{EVENTS_CTE}
SELECT asin, CASE WHEN rating = 5 THEN 'five_star' ELSE 'below_five' END AS side,
       row_number() OVER (PARTITION BY asin, rating = 5 ORDER BY helpful DESC, event_id) AS rank,
       event_id, posted_at, customer_id, rating, helpful
FROM feed_events WHERE asin IS NOT NULL AND rating <= 5 AND helpful IS NOT NULL QUALIFY rank <= 5
"""


def stream_group_rating_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return review count and mean rating per product group over 24-hour windows that slide by six hours."""
    read_table = _backfill(
        spark, folder, reviews.maintain_group_windows, "review_feed", "products"
    )
    return read_table("group_windows").drop("rating_sum")


STREAM_GROUP_RATING_WINDOWS_SQL = f"""{EVENTS_CTE},
placed AS (
    SELECT *, time_bucket(INTERVAL 6 HOURS, posted_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM feed_events WHERE posted_at IS NOT NULL AND rating IS NOT NULL
)
SELECT product_group, window_start, window_start + INTERVAL 24 HOURS AS window_end,
       count(*) AS n_reviews, avg(rating) AS mean_rating
FROM placed JOIN products USING (asin) WHERE product_group IS NOT NULL GROUP BY ALL
"""


def stream_reviewer_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each customer's review events with a 30-minute inactivity gap."""
    read_table = _backfill(spark, folder, reviews.maintain_sessions, "review_feed")
    return read_table("sessions").drop("n_ratings", "rating_sum")


STREAM_REVIEWER_SESSIONS_SQL = f"""{EVENTS_CTE},
marked AS (
    SELECT *, lag(posted_at) OVER (PARTITION BY customer_id ORDER BY posted_at) AS previous,
           posted_at > previous + INTERVAL 30 MINUTES AS opens
    FROM feed_events WHERE posted_at IS NOT NULL AND customer_id <> 'A0GUEST000000'
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY posted_at) AS sitting FROM marked
)
SELECT customer_id, min(posted_at) AS session_start, max(posted_at) AS session_end,
       count(*) AS n_reviews, avg(rating) AS mean_rating
FROM numbered GROUP BY customer_id, sitting
"""


def stream_upsert_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the products table after upserting each product's latest fetch from the record feed."""
    return _backfill(spark, folder, records.upsert_products, "record_feed", "products")(
        "products"
    )


STREAM_UPSERT_PRODUCTS_SQL = f"""{FETCHES_CTE}
SELECT {", ".join(PRODUCT_COLUMNS)}, fetch_id, fetched_at FROM latest
UNION ALL SELECT *, NULL, NULL FROM products ANTI JOIN latest USING (asin)
"""


def stream_best_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current ten best sellers per product group, maintained from the record feed."""
    best_sellers = _backfill(
        spark, folder, records.maintain_best_sellers, "record_feed"
    )("best_sellers")
    return best_sellers.select("product_group", "rank", "asin", "salesrank", "fetch_id")


STREAM_BEST_SELLERS_SQL = f"""{FETCHES_CTE},
grouped AS (SELECT * REPLACE (regexp_extract(product_group, {TOKEN_PATTERN}) AS product_group) FROM latest)
SELECT product_group, row_number() OVER (PARTITION BY product_group ORDER BY salesrank, asin) AS rank,
       asin, salesrank, fetch_id
FROM grouped WHERE product_group IS NOT NULL AND salesrank <> -1 QUALIFY rank <= 10
"""


def stream_better_selling_similar(spark: SparkSession, folder: str) -> DataFrame:
    """Return the similar products in the stored catalog that outsell each fetched record."""
    better_selling = _backfill(
        spark, folder, records.emit_better_selling, "record_feed", "products"
    )("better_selling")
    columns = (
        "fetch_id",
        "similar_pos",
        "asin",
        "fetched_at",
        "similar_asin",
        "source_salesrank",
        "salesrank",
    )
    return better_selling.select(*columns)


STREAM_BETTER_SELLING_SIMILAR_SQL = f"""{FETCHES_CTE},
entries AS (
    SELECT fetch_id, generate_subscripts(similar_asins, 1) AS similar_pos, asin, fetched_at,
           unnest(similar_asins) AS similar_asin, salesrank AS source_salesrank
    FROM fetches WHERE salesrank <> -1
)
SELECT e.*, salesrank FROM entries e JOIN products p ON p.asin = similar_asin
WHERE similar_asin <> e.asin AND salesrank <> -1 AND salesrank < source_salesrank
"""
