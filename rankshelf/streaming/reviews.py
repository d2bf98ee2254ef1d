"""Streaming jobs for the review feed. Each counts an ``event_id`` once, even if it arrives late or is redelivered.

Each job writes the versioned tables named in its docstring under ``output``. See ``start_foreach_batch`` for
``interval``. A batch rewrites only the affected keys, and a small batch reads only their buckets of the table.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, window
from pyspark.sql.streaming import StreamingQuery

from rankshelf.analytics.ratings import yearly_rating
from rankshelf.analytics.reviews import rank_by_rating_bucket
from rankshelf.functions.expressions import named_exprs
from rankshelf.functions.rules import HAS_VALID_RATING, HAS_VALID_VOTES, IS_NON_GUEST
from rankshelf.operators.timeline import merge_sessions
from rankshelf.sources.versioned import VersionedTable, open_tables
from rankshelf.streaming.feeds import deduplicate_feed, start_foreach_batch

STATUS_EXPR = f"""
    CASE WHEN asin IS NULL THEN 'no_asin'
         WHEN posted_at IS NULL THEN 'no_time'
         WHEN ({HAS_VALID_RATING}) IS NOT TRUE THEN 'bad_rating'
         WHEN ({HAS_VALID_VOTES}) IS NOT TRUE THEN 'bad_helpful'
         ELSE 'accepted' END"""


def _deduplicate_rating_events(events: DataFrame) -> DataFrame:
    columns = ["asin", "posted_at", "rating"]
    return deduplicate_feed(events.dropna(subset=columns), "event_id", *columns)


def _union_with_stored_rows(
    new_df: DataFrame, table: VersionedTable, *keys: str
) -> DataFrame:
    """Union ``new_df`` with the stored rows that share its keys, returning its columns plus an ``is_new`` flag."""
    flagged_df = new_df.selectExpr("*", "true AS is_new")
    if not table.exists():
        return flagged_df
    stored_df = table.read_matching(new_df.select(*keys).distinct())
    return flagged_df.unionByName(
        stored_df.selectExpr(*new_df.columns, "false AS is_new")
    )


def ingest_reviews(
    events: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append valid reviews to ``accepted`` and invalid ones to ``quarantine``, each with its validation ``status``."""
    accepted_table, quarantine_table = open_tables(
        events.sparkSession, output, "accepted", "quarantine"
    )

    def process_batch(batch_df: DataFrame, source: str) -> None:
        accepted_table.append(batch_df.where("status = 'accepted'"), source)
        quarantine_table.append(batch_df.where("status <> 'accepted'"), source)

    reviews = deduplicate_feed(
        events,
        "event_id",
        "posted_at",
        "asin",
        "customer_id",
        "rating",
        "votes",
        "helpful",
    )
    return start_foreach_batch(
        reviews.withColumn("status", expr(STATUS_EXPR)), process_batch, output, interval
    )


def maintain_daily_rating(
    events: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each product's daily and running mean in ``daily_rating``. A late review updates all later days."""
    table = VersionedTable(events.sparkSession, f"{output}/daily_rating")
    running_window = "OVER (PARTITION BY asin ORDER BY review_date)"

    def process_batch(batch_df: DataFrame, source: str) -> None:
        new_df = batch_df.selectExpr(
            "asin",
            "date(posted_at) AS review_date",
            "1L AS n_reviews",
            "rating AS rating_sum",
        )
        agg_exprs = named_exprs(
            n_reviews="sum(n_reviews)",
            rating_sum="sum(rating_sum)",
            is_new="bool_or(is_new)",
        )
        daily_df = (
            _union_with_stored_rows(new_df, table, "asin")
            .groupBy("asin", "review_date")
            .agg(*agg_exprs)
        )
        derived_columns = named_exprs(
            mean_rating="rating_sum / n_reviews",
            running_mean=f"sum(rating_sum) {running_window} / sum(n_reviews) {running_window}",
            has_changed=f"bool_or(is_new) {running_window}",
        )
        changed_df = (
            daily_df.select("*", *derived_columns)
            .where("has_changed")
            .drop("is_new", "has_changed")
        )
        table.upsert(changed_df, ["asin", "review_date"], source)

    return start_foreach_batch(
        _deduplicate_rating_events(events), process_batch, output, interval
    )


def maintain_yearly_rating(
    events: DataFrame, reviews: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update ``yearly_rating``. The historical ``reviews`` are read only once, to bootstrap the table."""
    table = VersionedTable(events.sparkSession, f"{output}/yearly_rating")
    key = ["asin", "review_year"]
    if not table.exists():
        table.upsert(yearly_rating(reviews).selectExpr("*", "0L AS n_new"), key)

    def process_batch(batch_df: DataFrame, source: str) -> None:
        delta_columns = named_exprs(
            review_year="bigint(year(posted_at))",
            n_ratings="1L",
            rating_sum="rating",
            n_new="1L",
        )
        new_df = batch_df.select("asin", *delta_columns)
        agg_exprs = named_exprs(
            n_ratings="sum(n_ratings)",
            rating_sum="sum(rating_sum)",
            mean_rating="sum(rating_sum) / sum(n_ratings)",
            n_new="sum(n_new)",
        )
        table.upsert(
            _union_with_stored_rows(new_df, table, *key).groupBy(*key).agg(*agg_exprs),
            key,
            source,
        )

    return start_foreach_batch(
        _deduplicate_rating_events(events), process_batch, output, interval
    )


def maintain_helpful_reviews(
    events: DataFrame, output: str, interval: str | None = None, k: int = 5
) -> StreamingQuery:
    """Maintain each product's ``k`` most helpful five-star and below-five-star reviews in ``helpful_reviews``.

    The table is the only state needed: a redelivered review is either already in the top k or is outranked again.
    """
    table = VersionedTable(events.sparkSession, f"{output}/helpful_reviews")

    def process_batch(batch_df: DataFrame, source: str) -> None:
        candidates_df = (
            _union_with_stored_rows(batch_df, table, "asin").drop("is_new").distinct()
        )
        table.upsert(
            rank_by_rating_bucket(candidates_df, ["event_id"], k), ["asin"], source
        )

    reviews = events.select(
        "asin", "event_id", "posted_at", "customer_id", "rating", "helpful"
    ).dropna(subset=["asin"])
    return start_foreach_batch(reviews, process_batch, output, interval)


def maintain_group_windows(
    events: DataFrame,
    products: DataFrame,
    output: str,
    interval: str | None = None,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> StreamingQuery:
    """Maintain the review count and mean rating per product group and sliding window in ``group_windows``."""
    table = VersionedTable(events.sparkSession, f"{output}/group_windows")
    product_groups_df = products.where("product_group IS NOT NULL").select(
        "asin", "product_group"
    )
    key = ["product_group", "window_start"]

    def process_batch(batch_df: DataFrame, source: str) -> None:
        grouped = batch_df.groupBy("asin", window("posted_at", length, slide))
        per_product_df = grouped.agg(
            *named_exprs(n_reviews="count(*)", rating_sum="sum(rating)")
        )
        new_df = per_product_df.join(product_groups_df, "asin").selectExpr(
            "product_group",
            "window.start AS window_start",
            "window.end AS window_end",
            "n_reviews",
            "rating_sum",
        )
        agg_exprs = named_exprs(
            n_reviews="sum(n_reviews)",
            rating_sum="sum(rating_sum)",
            mean_rating="sum(rating_sum) / sum(n_reviews)",
        )
        table.upsert(
            _union_with_stored_rows(new_df, table, *key)
            .groupBy(*key, "window_end")
            .agg(*agg_exprs),
            key,
            source,
        )

    return start_foreach_batch(
        _deduplicate_rating_events(events), process_batch, output, interval
    )


def maintain_sessions(
    events: DataFrame, output: str, interval: str | None = None, gap_minutes: int = 30
) -> StreamingQuery:
    """Sessionize each customer's reviews into ``sessions``. A late review can extend a session or merge two."""
    table = VersionedTable(events.sparkSession, f"{output}/sessions")
    measures = {
        "n_reviews": "1L",
        "n_ratings": "IF(rating IS NULL, 0L, 1L)",
        "rating_sum": "rating",
    }

    def process_batch(batch_df: DataFrame, source: str) -> None:
        new_df = batch_df.select(
            "customer_id",
            *named_exprs(
                session_start="posted_at", session_end="posted_at", **measures
            ),
        )
        sessions_df = merge_sessions(
            _union_with_stored_rows(new_df, table, "customer_id"),
            "customer_id",
            gap_minutes * 60,
            list(measures),
        )
        mean_rating_expr = "try_divide(rating_sum, n_ratings) AS mean_rating"
        table.upsert(
            sessions_df.selectExpr("*", mean_rating_expr), ["customer_id"], source
        )

    non_guest_df = events.where(f"posted_at IS NOT NULL AND {IS_NON_GUEST}")
    reviews = deduplicate_feed(
        non_guest_df, "event_id", "customer_id", "posted_at", "rating"
    )
    return start_foreach_batch(reviews, process_batch, output, interval)
