"""Sales rank distributions, correlations and history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from rankshelf.dump.records import parse_record_texts
from rankshelf.functions.expressions import named_exprs
from rankshelf.functions.rules import HAS_DECLARED_RATING
from rankshelf.operators.filters import filter_ranked
from rankshelf.operators.joins import skew_join
from rankshelf.operators.ranking import top_k, compute_rank_counts
from rankshelf.operators.timeline import asof_join, build_validity_intervals
from rankshelf.sources.scratch import materialize

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)


def salesrank_quantiles(
    products: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute exact sales rank percentiles per product group using the nearest-rank method."""
    ranked_products = filter_ranked(products).where("product_group IS NOT NULL")
    group_sizes = ranked_products.groupBy("product_group").agg(
        *named_exprs(n_products="count(*)")
    )
    rank_counts = skew_join(
        compute_rank_counts(ranked_products, ["product_group"], "salesrank"),
        group_sizes,
        "product_group",
    )
    candidates = rank_counts.withColumn(
        "percentile", explode(lit(list(percentiles)).cast("array<bigint>"))
    )
    position_expr = "greatest((percentile * n_products + 99) DIV 100, 1)"
    quantiles = candidates.where(
        f"{position_expr} BETWEEN n_smaller + 1 AND n_smaller + n_equal"
    )
    return quantiles.select("product_group", "percentile", "n_products", "salesrank")


def rank_review_correlation(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the Spearman correlation of sales rank with review count and with declared rating, per group."""
    eligible_products = filter_ranked(products).where(
        f"product_group IS NOT NULL AND {HAS_DECLARED_RATING}"
    )
    with_review_counts = eligible_products.join(
        reviews.groupBy("asin").agg(*named_exprs(n_reviews="count(*)")), "asin", "left"
    )
    measures = ("salesrank", "n_reviews", "avg_rating")
    observations = with_ranks = materialize(
        with_review_counts.fillna(0, ["n_reviews"]).select("product_group", *measures),
        "rank-points",
    )
    for measure in measures:
        average_ranks = compute_rank_counts(
            observations, ["product_group"], measure
        ).selectExpr(
            "product_group",
            measure,
            f"n_smaller + (n_equal + 1) / 2 AS {measure}_position",
        )
        with_ranks = skew_join(with_ranks, average_ranks, ["product_group", measure])
    return with_ranks.groupBy("product_group").agg(
        *named_exprs(
            n_products="count(*)",
            count_correlation=_safe_corr_sql(
                "salesrank_position", "n_reviews_position"
            ),
            rating_correlation=_safe_corr_sql(
                "salesrank_position", "avg_rating_position"
            ),
        )
    )


def _safe_corr_sql(x: str, y: str) -> str:
    """Build a Pearson correlation SQL expression that is null if either variable is constant.

    In that case the built-in ``corr`` would raise in ANSI mode or return floating-point noise.
    """
    has_variance = f"min({x}) < max({x}) AND min({y}) < max({y})"
    return f"IF({has_variance}, round(covar_pop({x}, {y}) / (stddev_pop({x}) * stddev_pop({y})), 9), NULL)"


def salesrank_movers(
    old_products: DataFrame, new_products: DataFrame, k: int = 10
) -> DataFrame:
    """Return the products whose rank improved (``up``) or worsened (``down``) by the largest factor, per new group."""
    old_ranks = old_products.where("salesrank >= 1").selectExpr(
        "asin", "salesrank AS old_salesrank"
    )
    new_ranks = new_products.where("salesrank >= 1 AND product_group IS NOT NULL")
    joined = new_ranks.withColumnRenamed("salesrank", "new_salesrank").join(
        old_ranks, "asin"
    )
    rank_changes = joined.where("old_salesrank <> new_salesrank").selectExpr(
        "*",
        "IF(new_salesrank < old_salesrank, 'up', 'down') AS direction",
        "greatest(old_salesrank, new_salesrank) / least(old_salesrank, new_salesrank) AS factor",
    )
    ranked = top_k(
        rank_changes, ["product_group", "direction"], ["factor DESC", "asin"], k
    )
    return ranked.select(
        "product_group",
        "direction",
        "rank",
        "asin",
        "old_salesrank",
        "new_salesrank",
        "factor",
    )


def get_fetched_ranks(record_feed: DataFrame) -> DataFrame:
    """Return ``(asin, fetched_at, fetch_id, salesrank)``, keeping the highest fetch id per product and timestamp."""
    fetches = parse_record_texts(record_feed, ["salesrank"]).where("asin IS NOT NULL")
    latest_fetch_exprs = named_exprs(
        fetch_id="max(fetch_id)", salesrank="max_by(salesrank, fetch_id)"
    )
    return fetches.groupBy("asin", "fetched_at").agg(*latest_fetch_exprs)


def build_salesrank_history(record_feed: DataFrame) -> DataFrame:
    """Build validity intervals for each product's sales rank. Null and unranked (-1) values also get intervals."""
    intervals = build_validity_intervals(
        get_fetched_ranks(record_feed), "asin", "fetched_at", "salesrank"
    )
    return intervals.withColumnRenamed("n_rows", "n_fetches")


def reviews_with_rank_asof(
    review_feed: DataFrame, record_feed: DataFrame, products: DataFrame
) -> DataFrame:
    """Join each review event to its product's sales rank as of the posting time.

    ``rank_source`` is ``fetch`` if the product had been fetched by then, otherwise ``catalog`` if it is in
    ``products``, otherwise ``none``.
    """
    events = review_feed.select("event_id", "asin", "posted_at").where(
        "asin IS NOT NULL AND posted_at IS NOT NULL"
    )
    events_with_fetch = asof_join(
        events.distinct(),
        get_fetched_ranks(record_feed),
        "asin",
        "posted_at",
        "fetched_at",
    )
    catalog_ranks = products.selectExpr("asin", "true AS is_stored", "salesrank")
    return skew_join(events_with_fetch, catalog_ranks, "asin", "left").selectExpr(
        "event_id",
        "asin",
        "posted_at",
        "CASE WHEN latest IS NOT NULL THEN 'fetch' WHEN is_stored THEN 'catalog' ELSE 'none' END AS rank_source",
        "latest.fetch_id",
        "IF(latest IS NULL, salesrank, latest.salesrank) AS salesrank",
    )
