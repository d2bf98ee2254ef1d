"""Predict a review's rating and helpfulness as a global mean plus one learned offset per factor."""

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, coalesce, col, expr, lit

from rankshelf.functions.rules import HAS_VALID_RATING, HAS_VALID_VOTES, IS_NON_GUEST
from rankshelf.models.holdout import CUTOFF_DATE
from rankshelf.operators.layout import layout_of
from rankshelf.sources.scratch import save

# Factors in fitting order, each mapped to the pseudo-count that shrinks its offsets toward zero.
RATING_FACTORS = {"asin": 3.0, "person": 3.0}
HELPFULNESS_FACTORS = {"rating": 10.0, "person": 1.5}

MIN_VOTES = 3

# Broadcast a factor's offsets when it has at most this many distinct values.
LOW_CARDINALITY_THRESHOLD = 100_000

_PERSON_EXPR = f"IF({IS_NON_GUEST}, customer_id, NULL) AS person"


def predict_by_offsets(
    train_df: DataFrame,
    test_df: DataFrame,
    target: str,
    factors: Mapping[str, float],
    bounds: tuple[float, float],
    salt_columns: Sequence[str] = (),
) -> DataFrame:
    """Fit ``target`` on ``train_df`` and add a ``prediction`` column, clipped to ``bounds``, to ``test_df``.

    Each factor's offsets are damped means of the residuals left by the preceding factors. Null and unseen values get
    offset 0. With no training rows, the prediction is the midpoint of the bounds. Hot keys are salted by the other
    factors and ``salt_columns`` to spread their rows across tasks.
    """
    low, high = bounds
    global_mean = train_df.agg(coalesce(avg(target), lit((low + high) / 2))).first()[0]
    train_df, test_df = (
        df.withColumn("prediction", lit(global_mean)) for df in (train_df, test_df)
    )
    keys = train_df.select(*factors).union(test_df.select(*factors))
    for factor, damping in factors.items():
        offset_expr = expr(
            f"sum({target} - prediction) / (count(*) + {float(damping)}D) AS shift"
        )
        offsets = save(
            train_df.dropna(subset=[factor]).groupBy(factor).agg(offset_expr),
            "offsets",
            n_rows="count(*)",
        )
        if offsets.totals["n_rows"] <= LOW_CARDINALITY_THRESHOLD:
            joined = [
                df.join(broadcast(offsets.rows), factor, "left")
                for df in (train_df, test_df)
            ]
        else:
            layout, salt_by = layout_of(keys, factor), ", ".join(
                [*factors, *salt_columns]
            )
            joined = [
                layout.join(layout.deal(df, salt_by), offsets.rows, "left")
                for df in (train_df, test_df)
            ]
        train_df, test_df = map(_apply_offset, joined)
    return test_df.withColumn(
        "prediction",
        expr(f"least(greatest(prediction, {float(low)}D), {float(high)}D)"),
    )


def _apply_offset(joined: DataFrame) -> DataFrame:
    return joined.withColumn(
        "prediction", expr("prediction + coalesce(shift, 0)")
    ).drop("shift")


def predict_ratings(
    reviews: DataFrame, cutoff: datetime.date = CUTOFF_DATE
) -> DataFrame:
    """Predict the rating of each review on or after ``cutoff`` from its product's and customer's earlier ratings."""
    valid_reviews = reviews.where(HAS_VALID_RATING).selectExpr("*", _PERSON_EXPR)
    is_before_cutoff = col("review_date") < cutoff
    train_df = valid_reviews.where(is_before_cutoff)
    test_df = valid_reviews.where(~is_before_cutoff)
    predictions = predict_by_offsets(
        train_df, test_df, "rating", RATING_FACTORS, (1, 5), ["review_seq"]
    )
    return predictions.selectExpr(
        "asin", "review_seq", "customer_id", "rating", "prediction AS predicted_rating"
    )


def predict_review_helpfulness(
    reviews: DataFrame, cutoff: datetime.date = CUTOFF_DATE
) -> DataFrame:
    """Predict the share of helpful votes for each review on or after ``cutoff`` from its rating and author.

    ``helpful_share`` is the observed share, which is null for reviews with fewer than ``MIN_VOTES`` votes.
    """
    share_expr = f"IF(votes >= {MIN_VOTES} AND {HAS_VALID_VOTES}, helpful / votes, NULL) AS helpful_share"
    labeled_reviews = reviews.selectExpr("*", share_expr, _PERSON_EXPR)
    is_before_cutoff = col("review_date") < cutoff
    train_df = labeled_reviews.where(is_before_cutoff).where(
        "helpful_share IS NOT NULL"
    )
    test_df = labeled_reviews.where(~is_before_cutoff)
    predictions = predict_by_offsets(
        train_df, test_df, "helpful_share", HELPFULNESS_FACTORS, (0, 1), ["review_seq"]
    )
    return predictions.selectExpr(
        "asin", "review_seq", "helpful_share", "prediction AS predicted_share"
    )
