"""Best-selling and top-rated products.

``match`` sets how group names are matched (see ``filters.group_name``), ``groups`` restricts a report to the given
groups, and ``ties`` lists the tie-breaking sort expressions.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rankshelf.analytics.ratings import aggregate_ratings
from rankshelf.functions.expressions import named_exprs
from rankshelf.functions.rules import (
    CATALOG_ORDER,
    HAS_DECLARED_RATING,
    HAS_VALID_RATING,
    MAIN_GROUPS,
)
from rankshelf.operators.filters import (
    GroupMatch,
    filter_group,
    filter_ranked,
    group_name,
    match_substrings,
)
from rankshelf.operators.ranking import top_k, top_k_asc, top_k_desc


def _filter_by_groups(
    products: DataFrame, groups: Iterable[str] | None, match: GroupMatch
) -> DataFrame:
    group_col = col("product_group")
    condition = (
        group_col.isNotNull() if groups is None else group_col.isin(list(groups))
    )
    return products.withColumn("product_group", group_name(match)).where(condition)


def _filter_by_group(products: DataFrame, group: str, match: GroupMatch) -> DataFrame:
    group_products = filter_group(products, group, match)
    return (
        group_products
        if match == "contains"
        else group_products.withColumn("product_group", lit(group))
    )


def best_sellers(
    products: DataFrame, group: str, k: int = 10, match: GroupMatch = "token"
) -> DataFrame:
    """Return the ``k`` products with the best (lowest) sales rank in one group."""
    ranked = top_k_asc(
        _filter_by_group(filter_ranked(products), group, match),
        "salesrank",
        k,
        CATALOG_ORDER,
    )
    return ranked.select("rank", "asin", "product_group", "salesrank")


def top_rated(
    products: DataFrame, group: str, k: int = 10, match: GroupMatch = "token"
) -> DataFrame:
    """Return the top ``k`` products in one group by declared average rating, regardless of review count."""
    ranked = top_k_desc(
        _filter_by_group(products.where(HAS_DECLARED_RATING), group, match),
        "avg_rating",
        k,
        CATALOG_ORDER,
    )
    return ranked.select("rank", "asin", "product_group", "avg_rating")


def best_sellers_by_group(
    products: DataFrame,
    groups: Iterable[str] | None = None,
    k: int = 10,
    match: GroupMatch = "token",
    ties: Sequence[str] = CATALOG_ORDER,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute ``best_sellers`` for multiple groups in one pass. ``keep`` lists extra product columns to include."""
    ranked = top_k(
        _filter_by_groups(filter_ranked(products), groups, match),
        ["product_group"],
        ["salesrank", *ties],
        k,
    )
    return ranked.select("product_group", "rank", "asin", *keep, "salesrank")


def top_rated_by_group(
    products: DataFrame,
    groups: Iterable[str] | None = None,
    k: int = 10,
    match: GroupMatch = "token",
    ties: Sequence[str] = CATALOG_ORDER,
) -> DataFrame:
    """Compute ``top_rated`` for multiple groups in one pass."""
    rated_products = _filter_by_groups(
        products.where(HAS_DECLARED_RATING), groups, match
    )
    ranked = top_k(rated_products, ["product_group"], ["avg_rating DESC", *ties], k)
    return ranked.select("product_group", "rank", "asin", "avg_rating")


def top_rated_group_contains(
    products: DataFrame, search_texts: Iterable[str] = MAIN_GROUPS, k: int = 10
) -> DataFrame:
    """For each search text, return the top-rated products whose group name contains it. A product can match several."""
    matches = match_substrings(
        products.where(HAS_DECLARED_RATING),
        "product_group",
        search_texts,
        "search_text",
    )
    ranked = top_k(matches, ["search_text"], ["avg_rating DESC", *CATALOG_ORDER], k)
    return ranked.select("search_text", "rank", "asin", "product_group", "avg_rating")


def top_helpful_positive(
    products: DataFrame, reviews: DataFrame, k: int = 10, min_rating: int = 4
) -> DataFrame:
    """Return the top ``k`` products by mean helpful votes on positive reviews with at least one helpful vote."""
    positive_reviews = reviews.where(f"rating >= {int(min_rating)} AND helpful > 0")
    helpful_stats = positive_reviews.groupBy("asin").agg(
        *named_exprs(n_reviews="count(*)", mean_helpful="avg(helpful)")
    )
    ranked = top_k_desc(
        helpful_stats.join(products, "asin"), "mean_helpful", k, CATALOG_ORDER
    )
    return ranked.select("rank", "asin", "n_reviews", "mean_helpful")


def top_rated_weighted(
    products: DataFrame, reviews: DataFrame, k: int = 10, prior_ratings: int = 10
) -> DataFrame:
    """Return the top ``k`` products per group by the Bayesian average of their stored review ratings.

    The prior is ``prior_ratings`` pseudo-ratings at the global mean, so a single five-star review cannot dominate.
    """
    valid_reviews = reviews.where(HAS_VALID_RATING)
    global_mean = valid_reviews.selectExpr("avg(rating)").scalar()
    score = (col("rating_sum") + prior_ratings * global_mean) / (
        col("n_ratings") + prior_ratings
    )
    scored = (
        aggregate_ratings(valid_reviews, ["asin"])
        .join(_filter_by_groups(products, None, "token"), "asin")
        .withColumn("score", score)
    )
    ranked = top_k(scored, ["product_group"], ["score DESC", *CATALOG_ORDER], k)
    return ranked.select("product_group", "rank", "asin", "n_ratings", "score")
