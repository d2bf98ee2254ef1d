"""Estimate sales ranks by linear regression on the logarithm of the rank."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, expr, greatest, least, lit

from rankshelf.functions.expressions import named_exprs
from rankshelf.models.holdout import IS_HELD_OUT
from rankshelf.operators.joins import skew_join
from rankshelf.sources.scratch import save

FEATURES = (
    "group_level",
    "1D",
    "log1p(n_reviews)",
    "pow(log1p(n_reviews), 2)",
    "double(n_reviews = 0)",
    "log1p(n_listings)",
)


def predict_salesrank(
    products: DataFrame, reviews: DataFrame, edges: DataFrame
) -> DataFrame:
    """Predict the sales rank of every product with details from its group, review count and incoming link count.

    Predictions are clipped between rank 1 and the worst rank in the training data.
    """
    review_counts = reviews.groupBy("asin").agg(*named_exprs(n_reviews="count(*)"))
    link_targets = edges.where("asin <> similar_asin").selectExpr(
        "similar_asin AS asin"
    )
    in_degrees = link_targets.groupBy("asin").agg(*named_exprs(n_listings="count(*)"))
    base_features = (
        products.where("has_details")
        .selectExpr("asin", "product_group", "salesrank", f"{IS_HELD_OUT} AS held_out")
        .withColumn(
            "target", expr("IF(NOT held_out AND salesrank >= 1, ln(salesrank), NULL)")
        )
        .join(review_counts, "asin", "left")
        .join(in_degrees, "asin", "left")
        .fillna(0, ["n_reviews", "n_listings"])
    )
    saved = save(
        base_features,
        "rank-features",
        mean="coalesce(avg(target), 0)",
        worst="coalesce(max(target), 0)",
    )
    group_means = saved.rows.groupBy("product_group").agg(
        *named_exprs(group_level="avg(target)")
    )
    features_df = skew_join(saved.rows, group_means, "product_group", "left").fillna(
        saved.totals["mean"], ["group_level"]
    )
    log_rank = fit_least_squares(
        features_df.where("target IS NOT NULL"), FEATURES, "target"
    )
    clipped_log_rank = greatest(least(log_rank, lit(saved.totals["worst"])), lit(0.0))
    return features_df.select(
        "asin",
        "held_out",
        "salesrank",
        exp(clipped_log_rank).alias("predicted_salesrank"),
    )


def fit_least_squares(
    train_df: DataFrame, features: Sequence[str], target: str, ridge: float = 1e-3
) -> Column:
    """Fit a ridge regression on the SQL expressions in ``features`` and return the prediction as a column.

    A single aggregation computes the normal equations, whose size depends only on the number of features.
    """
    cross_products = ", ".join(
        f"coalesce(sum(({x}) * ({y})), 0D)"
        for x in features
        for y in (*features, target)
    )
    normal_equations = np.reshape(
        train_df.selectExpr(f"array({cross_products})").first()[0], (len(features), -1)
    )
    weights = np.linalg.lstsq(
        normal_equations[:, :-1] + ridge * np.eye(len(features)),
        normal_equations[:, -1],
    )[0]
    return expr(
        " + ".join(
            f"({feature}) * {weight!r}D"
            for feature, weight in zip(features, weights.tolist())
        )
    )
