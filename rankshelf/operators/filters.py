"""Row filters and projections over the typed tables. Keys and names are always treated as literals, never as SQL."""

from collections.abc import Iterable, Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, contains, explode, lit

from rankshelf.functions import text
from rankshelf.functions.rules import IS_RANKED
from rankshelf.operators.joins import skew_join

Asins = Iterable[str] | DataFrame | None
GroupMatch = Literal["token", "exact", "contains"]


def filter_products(df: DataFrame, asins: Asins) -> DataFrame:
    """Filter rows by ``asins``: one ASIN, a list of ASINs, a DataFrame with an ``asin`` column, or None to keep all.

    A list is pushed down to the Parquet scan. A DataFrame is semi-joined, so it can be of any size.
    """
    if asins is None:
        return df
    if isinstance(asins, DataFrame):
        return skew_join(df, asins.select("asin").distinct(), "asin", "left_semi")
    return df.where(
        col("asin").isin([asins] if isinstance(asins, str) else list(asins))
    )


def filter_rating_equals(reviews: DataFrame, rating: int = 5) -> DataFrame:
    """Return reviews with exactly ``rating`` stars."""
    return reviews.where(col("rating") == rating)


def filter_rating_below(reviews: DataFrame, rating: int = 5) -> DataFrame:
    """Return reviews with fewer than ``rating`` stars."""
    return reviews.where(col("rating") < rating)


def filter_ranked(products: DataFrame) -> DataFrame:
    """Return products that have a sales rank. Rank 0 counts as ranked."""
    return products.where(IS_RANKED)


def group_name(match: GroupMatch) -> Column:
    """Return the product group key: the first token (``Video Games`` becomes ``Video``) or the full name."""
    if match == "token":
        return text.token_at("product_group", 0)
    if match == "exact":
        return col("product_group")
    raise ValueError(f"Groups are told apart by 'token' or 'exact', not by {match!r}")


def filter_group(
    products: DataFrame, group: str, match: GroupMatch = "token"
) -> DataFrame:
    """Return products whose group matches ``group`` by first token, exact name or substring, according to ``match``."""
    if match == "contains":
        return filter_group_contains(products, group)
    return products.where(group_name(match) == group)


def filter_group_contains(products: DataFrame, search_text: str) -> DataFrame:
    """Return products whose group name contains ``search_text`` (case-sensitive)."""
    return products.where(col("product_group").contains(search_text))


def project_columns(
    df: DataFrame, columns: Iterable[str] | Mapping[str, str]
) -> DataFrame:
    """Select the listed columns. A mapping from old to new names also renames them."""
    selected = df.select(*columns)
    return (
        selected.toDF(*columns.values()) if isinstance(columns, Mapping) else selected
    )


def match_substrings(
    df: DataFrame, column: str, substrings: Iterable[str], output_column: str
) -> DataFrame:
    """Return each row once per distinct literal substring found in ``column``, with the match in ``output_column``."""
    exploded = df.withColumn(
        output_column,
        explode(lit(list(dict.fromkeys(substrings))).cast("array<string>")),
    )
    return exploded.where(contains(column, output_column))
