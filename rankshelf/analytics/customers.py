"""Reviewer reports. Highly active accounts are salted and aggregated in stages to mitigate skew."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from rankshelf.functions.expressions import named_exprs
from rankshelf.functions.rules import HAS_VALID_RATING, HAS_VALID_VOTES, IS_NON_GUEST
from rankshelf.operators.layout import even_join, layout_of
from rankshelf.operators.ranking import top_k

SKETCH_SHARDS = 64

# Signal weights for the suspicion score. Extreme ratings get a low weight because honest customers often give them too.
SUSPICION_WEIGHTS = {
    "burst_share": 0.35,
    "repeat_share": 0.3,
    "disagreement": 0.25,
    "extreme_share": 0.1,
}


def top_reviewers_by_group(
    products: DataFrame, reviews: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` customers by review count in each product group."""
    product_groups = products.where("product_group IS NOT NULL").select(
        "asin", "product_group"
    )
    non_guest_reviews = reviews.where(IS_NON_GUEST)
    reviews_with_group = even_join(
        non_guest_reviews, product_groups, "asin", "customer_id"
    )
    customer_layout = layout_of(non_guest_reviews, "customer_id")
    partial_aggs = (
        customer_layout.deal(reviews_with_group, "asin")
        .groupBy("product_group", "customer_id", "part")
        .agg(
            *named_exprs(
                n="count(*)", n_products="count(DISTINCT asin)", helpful="sum(helpful)"
            )
        )
    )
    reviewer_stats = (
        partial_aggs.repartition(customer_layout.width, "customer_id")
        .groupBy("product_group", "customer_id")
        .agg(
            *named_exprs(
                n_reviews="sum(n)",
                n_products="sum(n_products)",
                helpful_sum="coalesce(sum(helpful), 0)",
            )
        )
    )
    ranked = top_k(
        reviewer_stats, ["product_group"], ["n_reviews DESC", "customer_id"], k
    )
    return ranked.select(
        "product_group", "rank", "customer_id", "n_reviews", "n_products", "helpful_sum"
    )


def reviewer_profiles(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per customer with activity, mean rating, helpful vote share and most reviewed product group."""
    valid_votes_filter = f"FILTER (WHERE votes > 0 AND {HAS_VALID_VOTES})"
    customer_reviews = reviews.where("customer_id IS NOT NULL")
    reviews_with_group = even_join(
        customer_reviews,
        products.select("asin", "product_group"),
        "asin",
        "customer_id",
        "left",
    )
    customer_layout = layout_of(customer_reviews, "customer_id")
    partial_aggs = (
        customer_layout.deal(reviews_with_group, "asin")
        .groupBy("customer_id", "part", "product_group")
        .agg(
            *named_exprs(
                n="count(*)",
                n_products="count(DISTINCT asin)",
                first_date="min(review_date)",
                last_date="max(review_date)",
                n_ratings="count(rating)",
                rating_sum="sum(rating)",
                helpful=f"sum(helpful) {valid_votes_filter}",
                votes=f"sum(votes) {valid_votes_filter}",
            )
        )
    )
    # Each product falls into exactly one salt bucket per customer, so the partial distinct counts can be summed.
    repartitioned = partial_aggs.repartition(customer_layout.width, "customer_id")
    group_sort_key = "struct(-sum(n) OVER (PARTITION BY customer_id, product_group), product_group) AS place"
    return (
        repartitioned.selectExpr("*", group_sort_key)
        .groupBy("customer_id")
        .agg(
            *named_exprs(
                n_reviews="sum(n)",
                n_products="sum(n_products)",
                first_review_date="min(first_date)",
                last_review_date="max(last_date)",
                mean_rating="try_divide(sum(rating_sum), sum(n_ratings))",
                helpful_share="sum(helpful) / sum(votes)",
                favourite_group="min_by(product_group, place) FILTER (WHERE product_group IS NOT NULL)",
            )
        )
    )


def approx_heavy_reviewers(reviews: DataFrame, one_in: int = 5000) -> DataFrame:
    """Find customers who wrote at least 1 / ``one_in`` of the reviews, using fixed-size frequent-item sketches.

    There are no false negatives. Counts are overestimated by at most a quarter of the threshold, so customers just
    below it may be included. Tasks shuffle sketches instead of per-customer counts; these are merged in two stages.
    """
    customer_ids = reviews.where("customer_id IS NOT NULL").select("customer_id")
    # A sketch tracking m items has a maximum error of 3.5 * 0.75 / m of the row count.
    max_items_tracked = 11 * int(one_in)
    shard_sketches = customer_ids.groupBy(
        expr(f"spark_partition_id() % {SKETCH_SHARDS} AS shard")
    ).agg(
        *named_exprs(
            sketch=f"approx_top_k_accumulate(customer_id, {max_items_tracked})"
        )
    )
    # Combining zero sketches fails, so group by a constant key to skip the aggregation in empty tasks.
    merged_sketch = shard_sketches.groupBy(lit(True)).agg(
        *named_exprs(sketch=f"approx_top_k_combine(sketch, {max_items_tracked})")
    )
    estimate_expr = f"approx_top_k_estimate(sketch, {2 * int(one_in)})"
    candidates = merged_sketch.selectExpr(
        f"inline({estimate_expr}) AS (customer_id, approx_reviews)"
    )
    return candidates.where(
        col("approx_reviews") * one_in >= customer_ids.selectExpr("count(*)").scalar()
    )


def score_suspicious_reviewers(
    reviews: DataFrame, burst_reviews: int = 3, prior_reviews: int = 3
) -> DataFrame:
    """Return a rating-manipulation score (``suspicion``, 0 to 1) per customer, along with its four input signals.

    * ``burst_share``: fraction of their reviews posted on days when they wrote at least ``burst_reviews``.
    * ``repeat_share``: fraction of their reviews that are for products they had already reviewed.
    * ``disagreement``: mean absolute deviation from others' mean rating of the same product, scaled to 0-1.
    * ``extreme_share``: fraction of their reviews with one or five stars.

    The weighted sum is smoothed with ``prior_reviews`` benign pseudo-reviews, so one or two reviews cannot produce a
    high score. The score prioritizes cases for manual review and is not proof of manipulation.
    """
    valid_reviews = reviews.where(HAS_VALID_RATING)
    non_guest_reviews = valid_reviews.where(IS_NON_GUEST)
    asin_layout, customer_layout = (
        layout_of(non_guest_reviews, key) for key in ("asin", "customer_id")
    )
    customer_product_stats = (
        asin_layout.deal(non_guest_reviews, "customer_id")
        .groupBy("asin", "part", "customer_id")
        .agg(
            *named_exprs(
                n="count(*)",
                total="sum(rating)",
                n_extreme="count_if(rating IN (1, 5))",
            )
        )
    )
    product_totals = valid_reviews.groupBy("asin").agg(
        *named_exprs(all_n="count(*)", all_total="sum(rating)")
    )
    deviations = asin_layout.join(customer_product_stats, product_totals).withColumn(
        "distance",
        expr("abs(total / n - try_divide(all_total - total, all_n - n)) / 4"),
    )
    # There is at most one row per customer and product, and these rows are aggregated without being buffered.
    customer_stats = (
        deviations.repartition(customer_layout.width, "customer_id")
        .groupBy("customer_id")
        .agg(
            *named_exprs(
                n_reviews="sum(n)",
                repeat_share="1 - count(*) / sum(n)",
                disagreement="coalesce(avg(distance), 0)",
                extreme_share="sum(n_extreme) / sum(n)",
            )
        )
    )
    dated_reviews = customer_layout.deal(
        non_guest_reviews.where("review_date IS NOT NULL"), "review_date"
    )
    daily_counts = dated_reviews.groupBy("customer_id", "part", "review_date").agg(
        *named_exprs(n="count(*)")
    )
    burst_counts = (
        daily_counts.where(f"n >= {int(burst_reviews)}")
        .groupBy("customer_id")
        .agg(*named_exprs(n_burst="sum(n)"))
    )
    burst_share_expr = "coalesce(n_burst, 0) / n_reviews AS burst_share"
    signals = customer_stats.join(burst_counts, "customer_id", "left").selectExpr(
        "*", burst_share_expr
    )
    weighted_sum_expr = " + ".join(
        f"{weight}D * {signal}" for signal, weight in SUSPICION_WEIGHTS.items()
    )
    suspicion_expr = f"({weighted_sum_expr}) * n_reviews / (n_reviews + {int(prior_reviews)}) AS suspicion"
    return signals.selectExpr(
        "customer_id", "n_reviews", *SUSPICION_WEIGHTS, suspicion_expr
    )
