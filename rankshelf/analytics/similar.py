"""Reports on similar-product edges."""

from pyspark.sql import DataFrame

from rankshelf.functions.expressions import named_exprs
from rankshelf.operators.filters import Asins, filter_products, filter_ranked
from rankshelf.operators.joins import skew_join


def join_source_rank(edges: DataFrame, products: DataFrame) -> DataFrame:
    """Add the source product's sales rank as ``source_salesrank``. Edges from unknown products are dropped."""
    return skew_join(
        edges, products.selectExpr("asin", "salesrank AS source_salesrank"), "asin"
    )


def join_similar_rank(edges: DataFrame, products: DataFrame) -> DataFrame:
    """Add the similar product's sales rank as ``salesrank``. Edges to unknown products are dropped."""
    ranked_edges = skew_join(
        edges, products.selectExpr("asin AS similar_asin", "salesrank"), "similar_asin"
    )
    return ranked_edges.select(*edges.columns, "salesrank")


def filter_better_ranked(ranked_edges: DataFrame, products: DataFrame) -> DataFrame:
    """Keep edges whose similar product has a smaller sales rank than the edge's existing ``source_salesrank``."""
    return join_similar_rank(ranked_edges, products).where(
        "salesrank < source_salesrank AND similar_asin <> asin"
    )


def better_selling_similar(
    products: DataFrame,
    edges: DataFrame,
    asins: Asins = None,
    ranked_only: bool = False,
) -> DataFrame:
    """Return the similar products that outsell each source product.

    Ranks are compared numerically, so an unranked product (-1) appears to outsell all others unless ``ranked_only``.
    """
    eligible_products = filter_ranked(products) if ranked_only else products
    return filter_better_ranked(
        join_source_rank(filter_products(edges, asins), eligible_products),
        eligible_products,
    )


def find_dangling_similar_edges(edges: DataFrame, products: DataFrame) -> DataFrame:
    """Return edges to products missing from the catalog, with the number of referencing products as ``n_sources``."""
    dangling = skew_join(
        edges, products.selectExpr("asin AS similar_asin"), "similar_asin", "left_anti"
    )
    source_counts = dangling.groupBy("similar_asin").agg(
        *named_exprs(n_sources="count(DISTINCT asin)")
    )
    return skew_join(dangling, source_counts, "similar_asin").select(
        "asin", "similar_pos", "similar_asin", "n_sources"
    )
