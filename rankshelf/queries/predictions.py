"""Queries that train models on the stored catalog and return their predictions."""

from pyspark.sql import DataFrame, SparkSession

from rankshelf.models import (
    link_prediction,
    rating_bias,
    recommendations,
    review_outcomes,
    salesrank,
    segments,
    title_groups,
)
from rankshelf.sources.catalog import Catalog


def debiased_product_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's rating adjusted for reviewer bias."""
    return rating_bias.compute_debiased_ratings(Catalog(spark, folder).table("reviews"))


def predict_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Predict ratings for reviews from 2024 onwards, training on earlier reviews."""
    return review_outcomes.predict_ratings(Catalog(spark, folder).table("reviews"))


def predict_review_helpfulness(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the helpful-vote ratio for reviews from 2024 onwards, training on earlier reviews."""
    return review_outcomes.predict_review_helpfulness(
        Catalog(spark, folder).table("reviews")
    )


def predict_salesrank(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the sales rank of every product with details, including unranked products."""
    return salesrank.predict_salesrank(
        *Catalog(spark, folder).tables("products", "reviews", "similar_edges")
    )


def predict_group_from_title(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each product's group from its title, to impute missing groups and detect misclassified products."""
    return title_groups.predict_group_from_title(
        Catalog(spark, folder).table("products")
    )


def predict_similar_links(spark: SparkSession, folder: str) -> DataFrame:
    """Predict five similar products for each product that has no similar-product list or is in the holdout set."""
    tables = Catalog(spark, folder).tables(
        "products", "similar_edges", "reviews", "categories"
    )
    return link_prediction.predict_similar_links(*tables)


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend 10 products per customer, excluding those the customer reviewed before 2024."""
    return recommendations.recommend_products(
        *Catalog(spark, folder).tables("reviews", "products")
    )


def reviewer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into five segments by review volume, rating behaviour and helpfulness."""
    return segments.reviewer_segments(Catalog(spark, folder).table("reviews"))
