"""Rating aggregations by key and over time.

Reviews are pre-aggregated to one row per product and day before window functions are applied, so window partition
size is bounded by the number of days rather than by a product's review count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rankshelf.functions.expressions import named_exprs
from rankshelf.functions.rules import IS_DATED_RATING, IS_NON_GUEST
from rankshelf.operators.filters import Asins, filter_products
from rankshelf.operators.joins import repartition_for_fanout
from rankshelf.operators.layout import layout_of

_CUMULATIVE_WINDOW = (
    "OVER (PARTITION BY asin ORDER BY review_date ROWS UNBOUNDED PRECEDING)"
)
_GROUP_YEAR_KEYS = ("product_group", "review_year")


def filter_dated_ratings(reviews: DataFrame) -> DataFrame:
    """Keep reviews that have both a date and a rating, and add a ``review_year`` column."""
    return reviews.where(IS_DATED_RATING).withColumn(
        "review_year", expr("CAST(year(review_date) AS bigint)")
    )


def aggregate_ratings(reviews: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``n_ratings``, ``rating_sum`` and ``mean_rating`` per key."""
    agg_exprs = named_exprs(
        n_ratings="count(rating)", rating_sum="sum(rating)", mean_rating="avg(rating)"
    )
    return reviews.groupBy(*keys).agg(*agg_exprs)


def rating_sum(reviews: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the sum of ratings per key."""
    return aggregate_ratings(reviews, keys).select(*keys, "rating_sum")


def rating_count(reviews: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the number of ratings per key."""
    return aggregate_ratings(reviews, keys).select(*keys, "n_ratings")


def rating_mean(reviews: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the mean rating per key."""
    return aggregate_ratings(reviews, keys).select(*keys, "mean_rating")


def rating_list(reviews: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``aggregate_ratings`` columns plus each key's ``ratings`` as an ascending string such as ``1,5,5``.

    Only one count per distinct rating is shuffled. The counts are expanded into the string in the final projection.
    """
    rating_counts = (
        reviews.where("rating IS NOT NULL")
        .groupBy(*keys, "rating")
        .agg(*named_exprs(n="count(*)"))
    )
    histograms = rating_counts.groupBy(*keys).agg(
        *named_exprs(
            runs="sort_array(collect_list(struct(rating, n)))",
            n_ratings="sum(n)",
            rating_sum="sum(rating * n)",
        )
    )
    return histograms.selectExpr(
        *keys,
        "substr(array_join(transform(runs, run -> repeat(concat(',', run.rating), int(run.n))), ''), 2) AS ratings",
        "n_ratings",
        "rating_sum",
        "rating_sum / n_ratings AS mean_rating",
    )


def yearly_rating(reviews: DataFrame, asins: Asins = None) -> DataFrame:
    """Compute ``aggregate_ratings`` per product and calendar year."""
    return aggregate_ratings(
        filter_dated_ratings(filter_products(reviews, asins)), ["asin", "review_year"]
    )


def _aggregate_daily_ratings(reviews: DataFrame, asins: Asins = None) -> DataFrame:
    return aggregate_ratings(
        filter_products(reviews.where(IS_DATED_RATING), asins), ["asin", "review_date"]
    )


def _trailing_window_sql(start_days_ago: int, end_days_ago: int) -> str:
    frame = f"RANGE BETWEEN {int(start_days_ago)} PRECEDING AND {int(end_days_ago)} PRECEDING"
    return f"OVER (PARTITION BY asin ORDER BY review_date {frame})"


def daily_rating(reviews: DataFrame, asins: Asins = None) -> DataFrame:
    """Return the mean rating per product and review date."""
    return _aggregate_daily_ratings(reviews, asins).selectExpr(
        "asin", "review_date", "n_ratings AS n_reviews", "mean_rating"
    )


def trailing_rating(
    reviews: DataFrame, asins: Asins = None, days: int = 90
) -> DataFrame:
    """Return the rolling ``days``-day mean rating and the cumulative mean per product and review date."""
    rolling_window = _trailing_window_sql(days - 1, 0)
    return _aggregate_daily_ratings(reviews, asins).selectExpr(
        "asin",
        "review_date",
        f"sum(n_ratings) {rolling_window} AS n_recent",
        f"sum(rating_sum) {rolling_window} / sum(n_ratings) {rolling_window} AS recent_mean",
        f"sum(n_ratings) {_CUMULATIVE_WINDOW} AS n_to_date",
        f"sum(rating_sum) {_CUMULATIVE_WINDOW} / sum(n_ratings) {_CUMULATIVE_WINDOW} AS mean_to_date",
    )


def detect_review_bursts(
    reviews: DataFrame, min_reviews: int = 5, days: int = 30
) -> DataFrame:
    """Find days when a product got at least ``min_reviews`` reviews and more than its prior ``days``-day total."""
    prior_window = _trailing_window_sql(days, 1)
    daily_stats = _aggregate_daily_ratings(reviews).selectExpr(
        "asin",
        "review_date",
        "n_ratings AS n_reviews",
        "mean_rating",
        f"coalesce(sum(n_ratings) {prior_window}, 0) AS n_prior",
        f"sum(rating_sum) {prior_window} / sum(n_ratings) {prior_window} AS prior_mean",
    )
    return daily_stats.where(f"n_reviews >= {int(min_reviews)} AND n_reviews > n_prior")


def rating_evolution(
    products: DataFrame, reviews: DataFrame, asins: Asins = None
) -> DataFrame:
    """Return each product's cumulative mean rating for every day in the overall date range of ``reviews``.

    The mean is computed only on days with new ratings and forward-filled in between.
    """
    date_range = reviews.selectExpr(
        "struct(min(review_date) AS first_day, max(review_date) AS last_day)"
    ).scalar()
    selected_asins = filter_products(products, asins).select("asin")
    seed_rows = selected_asins.select(
        "asin",
        date_range["first_day"].alias("review_date"),
        *named_exprs(n_ratings="0L"),
    )
    change_points = repartition_for_fanout(
        _aggregate_daily_ratings(reviews, selected_asins).unionByName(
            seed_rows, allowMissingColumns=True
        ),
        "asin",
    )
    date_window = "OVER (PARTITION BY asin ORDER BY review_date, n_ratings)"
    intervals = change_points.withColumn("last_day", date_range["last_day"]).selectExpr(
        "asin",
        "review_date AS since",
        f"coalesce(date_sub(lead(review_date) {date_window}, 1), last_day) AS until",
        f"sum(n_ratings) {date_window} AS n_so_far",
        f"try_divide(sum(rating_sum) {date_window}, sum(n_ratings) {date_window}) AS running_mean",
    )
    return intervals.where("since <= until").selectExpr(
        "asin",
        "explode(sequence(since, until)) AS review_date",
        "n_so_far AS n_ratings",
        "running_mean",
    )


def rating_without_repeats(reviews: DataFrame) -> DataFrame:
    """Return each product's mean rating before and after deduplicating to the latest review per customer.

    Anonymous reviews cannot be attributed to a customer, so they are all kept.
    """
    rated_reviews = reviews.where("rating IS NOT NULL").withColumn(
        "person", expr(f"IF({IS_NON_GUEST}, customer_id, NULL)")
    )
    reviewer_stats = rated_reviews.groupBy("asin", "person").agg(
        *named_exprs(
            n="count(*)",
            total="sum(rating)",
            latest="max_by(rating, struct(review_date, review_seq))",
        )
    )
    deduped_count_expr = "sum(IF(person IS NULL, n, 1))"
    return reviewer_stats.groupBy("asin").agg(
        *named_exprs(
            n_ratings="sum(n)",
            mean_rating="sum(total) / sum(n)",
            n_kept=deduped_count_expr,
            kept_mean=f"sum(IF(person IS NULL, total, latest)) / {deduped_count_expr}",
        )
    )


def group_year_rating_rollup(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return review volume, distinct reviewers and mean rating per group and year, with subtotals and a grand total.

    Distinct counts are not additive. Each product and customer is therefore counted in every (group, year) cell it
    appears in, and also flagged on its first occurrence per group, per year and overall. These flags can be summed.
    """
    product_groups = products.where("product_group IS NOT NULL").select(
        "asin", "product_group"
    )
    dated_reviews = filter_dated_ratings(reviews)
    agg_exprs = named_exprs(
        n="count(*)", total="sum(rating)", fives="count_if(rating = 5)"
    )
    layout = layout_of(dated_reviews, "asin")
    yearly_stats = dated_reviews.groupBy("asin", "review_year").agg(*agg_exprs)
    by_product = yearly_stats.repartition(layout.width, "asin").join(
        product_groups, "asin"
    )
    customer_reviews = layout.join(
        layout.deal(dated_reviews.where("customer_id IS NOT NULL"), "customer_id"),
        product_groups,
    )
    by_customer = (
        customer_reviews.select(*_GROUP_YEAR_KEYS, "customer_id")
        .distinct()
        .repartition(layout.width, "customer_id")
    )
    group_year_counts = _aggregate_group_year_counts(
        by_product, "asin", "n", "total", "fives"
    ).unionByName(
        _aggregate_group_year_counts(by_customer, "customer_id"),
        allowMissingColumns=True,
    )
    rollup_levels = group_year_counts.selectExpr(
        """stack(4, 'group_year', product_group, review_year, asin.in_cell, customer_id.in_cell,
                    'group', product_group, NULL, asin.in_group, customer_id.in_group,
                    'year', NULL, review_year, asin.in_year, customer_id.in_year,
                    'total', NULL, NULL, asin.overall, customer_id.overall
           ) AS (level, product_group, review_year, n_products, n_customers)""",
        "n",
        "total",
        "fives",
    )
    return rollup_levels.groupBy("level", *_GROUP_YEAR_KEYS).agg(
        *named_exprs(
            n_reviews="sum(n)",
            n_products="sum(n_products)",
            n_customers="coalesce(sum(n_customers), 0)",
            mean_rating="sum(total) / sum(n)",
            five_star_share="sum(fives) / sum(n)",
        )
    )


def _aggregate_group_year_counts(
    df: DataFrame, entity_col: str, *sum_cols: str
) -> DataFrame:
    """Return, per group and year, the ``sum_cols`` totals and a struct named ``entity_col`` with four additive counts.

    ``df`` must have one row per entity, group and year.
    """
    previous_group = f"lag(product_group) OVER (PARTITION BY {entity_col} ORDER BY product_group) AS previous_group"
    previous_year = f"lag(review_year) OVER (PARTITION BY {entity_col} ORDER BY review_year) AS previous_year"
    counts_expr = """struct(
        count(*) AS in_cell,
        count_if(previous_group IS DISTINCT FROM product_group) AS in_group,
        count_if(previous_year IS DISTINCT FROM review_year) AS in_year,
        count_if(previous_group IS NULL) AS overall)"""
    agg_exprs = {entity_col: counts_expr} | {name: f"sum({name})" for name in sum_cols}
    return (
        df.selectExpr("*", previous_group, previous_year)
        .groupBy(*_GROUP_YEAR_KEYS)
        .agg(*named_exprs(**agg_exprs))
    )
