"""Data quality and integrity checks for a stored catalog."""

from pyspark.sql import DataFrame

from rankshelf.functions.expressions import named_exprs
from rankshelf.functions.rules import HAS_VALID_RATING, HAS_VALID_VOTES

# The source rounds averages to half stars, so a correct value differs from the true mean by at most this much.
AVG_RATING_TOLERANCE = 0.25


def review_header_audit(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reconcile each product's declared review counts and average rating with its stored reviews."""
    actual_stats = reviews.groupBy("asin").agg(
        *named_exprs(n_reviews="count(*)", mean_rating="avg(rating)")
    )
    declared_stats = products.select(
        "asin", "reviews_total", "reviews_downloaded", "avg_rating"
    )
    return (
        declared_stats.join(actual_stats, "asin", "left")
        .fillna(0, ["n_reviews"])
        .selectExpr(
            "*",
            "reviews_total - n_reviews AS n_missing",
            "reviews_downloaded = n_reviews AS downloaded_ok",
            f"abs(avg_rating - mean_rating) <= {AVG_RATING_TOLERANCE} AS average_ok",
        )
    )


def catalog_integrity(
    products: DataFrame, reviews: DataFrame, edges: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return ``(table_name, rule, n_rows, n_bad)`` per referential and value rule, scanning each child table once."""
    is_incomplete = (
        "has_details AND (title IS NULL OR product_group IS NULL OR salesrank IS NULL)"
    )
    product_counts = products.agg(
        *named_exprs(n_rows="count(*)", missing_detail=f"count_if({is_incomplete})")
    )
    review_counts = _count_violations(
        _count_identical_rows(reviews.drop("review_seq")),
        products,
        bad_rating=f"IF({HAS_VALID_RATING}, 0, n)",
        bad_helpful=f"IF({HAS_VALID_VOTES}, 0, n)",
        repeated="n - 1",
    )
    edge_counts = _count_violations(
        _count_identical_rows(edges.drop("similar_pos")),
        products,
        self_link="IF(similar_asin = asin, n, 0)",
        repeated="n - 1",
    )
    category_counts = _count_violations(
        categories.selectExpr("*", "1L AS n"),
        products,
        missing_id="IF(category_id IS NULL, n, 0)",
    )
    return (
        _unpivot_rule_counts("products", product_counts)
        .unionByName(_unpivot_rule_counts("reviews", review_counts))
        .unionByName(_unpivot_rule_counts("similar_edges", edge_counts))
        .unionByName(_unpivot_rule_counts("categories", category_counts))
    )


def _count_identical_rows(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(*named_exprs(n="count(*)"))


def _count_violations(df: DataFrame, products: DataFrame, **rules: str) -> DataFrame:
    """Return one row with ``n_rows``, ``orphan`` and each rule's total. Each input row represents ``n`` stored rows."""
    count_exprs = {"n_rows": "n", **rules}
    asin_counts = df.groupBy("asin").agg(
        *named_exprs(**{name: f"sum({expr})" for name, expr in count_exprs.items()})
    )
    with_orphans = asin_counts.join(
        products.selectExpr("asin", "true AS is_known"), "asin", "left"
    ).selectExpr(*count_exprs, "IF(is_known, 0, n_rows) AS orphan")
    return with_orphans.agg(
        *named_exprs(
            **{name: f"coalesce(sum({name}), 0)" for name in with_orphans.columns}
        )
    )


def _unpivot_rule_counts(table_name: str, counts: DataFrame) -> DataFrame:
    unpivoted = counts.unpivot("n_rows", None, "rule", "n_bad")
    return unpivoted.selectExpr(
        f"'{table_name}' AS table_name", "rule", "n_rows", "n_bad"
    )
