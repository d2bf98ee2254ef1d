"""Construction of the similar-product graph and local neighbourhood metrics.

A *link* is a deduplicated edge from a similar-product list that is not a self-loop and has both endpoints in the
catalog.
"""

from pyspark.sql import DataFrame

from rankshelf.functions.expressions import named_exprs
from rankshelf.operators.filters import filter_ranked
from rankshelf.operators.joins import skew_join
from rankshelf.operators.ranking import top_k
from rankshelf.sources.scratch import materialize


def _filter_catalog_edges(edges: DataFrame, products: DataFrame) -> DataFrame:
    valid_edges = edges.where("asin <> similar_asin").selectExpr(
        "asin AS source", "similar_asin AS target"
    )
    for endpoint in ("source", "target"):
        valid_edges = skew_join(
            valid_edges,
            products.selectExpr(f"asin AS {endpoint}"),
            endpoint,
            "left_semi",
        )
    return valid_edges.select("source", "target")


def get_catalog_links(edges: DataFrame, products: DataFrame) -> DataFrame:
    """Return the distinct links between catalog products as ``(source, target)``."""
    return _filter_catalog_edges(edges, products).distinct()


def get_neighbour_pairs(edges: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per pair of linked products, with ``low < high``.

    ``upward`` is true if low links to high, and ``downward`` if high links to low.
    """
    pair_keys = named_exprs(
        low="least(source, target)", high="greatest(source, target)"
    )
    direction_flags = named_exprs(
        upward="bool_or(source < target)", downward="bool_or(source > target)"
    )
    return (
        _filter_catalog_edges(edges, products).groupBy(*pair_keys).agg(*direction_flags)
    )


def similar_degrees(edges: DataFrame, products: DataFrame) -> DataFrame:
    """Count each product's outgoing, incoming and mutual links, and its outgoing links to other product groups."""
    pairs = get_neighbour_pairs(edges, products)
    for endpoint in ("low", "high"):
        pairs = skew_join(
            pairs,
            products.selectExpr(
                f"asin AS {endpoint}", f"product_group AS {endpoint}_group"
            ),
            endpoint,
        )
    endpoints = pairs.selectExpr(
        "stack(2, low, upward, downward, high, downward, upward) AS (asin, lists, is_listed)",
        "low_group <> high_group AS crosses",
    )
    degrees = endpoints.groupBy("asin").agg(
        *named_exprs(
            n_out="count_if(lists)",
            n_in="count_if(is_listed)",
            n_mutual="count_if(lists AND is_listed)",
            n_out_other_group="count_if(lists AND crosses)",
        )
    )
    return products.select("asin").join(degrees, "asin", "left").fillna(0)


def two_hop_better_sellers(
    edges: DataFrame, products: DataFrame, k: int = 5
) -> DataFrame:
    """For each ranked product, return the top ``k`` products within two hops that outsell it.

    Any top-``k`` product two hops away is also among the top ``k`` direct links of the intermediate product. Pruning
    to those before the join is therefore lossless, and avoids an in-degree times out-degree row explosion at hubs.
    """
    ranked_products = filter_ranked(products)
    links = get_catalog_links(edges, products)
    links_with_rank = skew_join(
        links, ranked_products.selectExpr("asin AS target", "salesrank"), "target"
    )
    one_hop = top_k(links_with_rank, ["source"], ["salesrank", "target"], k).drop(
        "rank"
    )
    two_hop = skew_join(
        links.toDF("source", "middle"),
        one_hop.withColumnRenamed("source", "middle"),
        "middle",
    )
    candidates = one_hop.selectExpr("*", "1L AS hops").unionByName(
        two_hop.drop("middle").selectExpr("*", "2L AS hops")
    )
    source_ranks = ranked_products.selectExpr("asin AS source", "salesrank AS own_rank")
    better_sellers = skew_join(candidates, source_ranks, "source").where(
        "salesrank < own_rank"
    )
    deduplicated = better_sellers.groupBy("source", "target", "salesrank").agg(
        *named_exprs(hops="min(hops)")
    )
    top_sellers = top_k(deduplicated, ["source"], ["salesrank", "target"], k)
    return top_sellers.selectExpr(
        "source AS asin", "rank", "target AS other_asin", "salesrank", "hops"
    )


def similar_triangles(edges: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each product's neighbour count, triangle count and local clustering coefficient.

    Each edge is oriented from its lower-degree to its higher-degree endpoint. This bounds the out-degree by
    sqrt(2 * pairs), leaves hubs with very few outgoing edges, and finds each triangle once, at its lowest-ordered edge.
    """
    pairs = materialize(
        get_neighbour_pairs(edges, products).select("low", "high"), "neighbours"
    )
    degrees = (
        pairs.selectExpr("explode(array(low, high)) AS asin")
        .groupBy("asin")
        .agg(*named_exprs(n_neighbours="count(*)"))
    )
    for endpoint in ("low", "high"):
        pairs = skew_join(pairs, degrees.toDF(endpoint, f"{endpoint}_degree"), endpoint)
    oriented_edges = pairs.selectExpr(
        "IF(low_degree <= high_degree, low, high) AS tail",
        "IF(low_degree <= high_degree, high, low) AS head",
    )
    adjacency = oriented_edges.groupBy("tail").agg(
        *named_exprs(heads="collect_list(head)")
    )
    edge_neighbours = skew_join(
        adjacency.selectExpr("*", "explode(heads) AS head"),
        adjacency.toDF("head", "next_heads"),
        "head",
    )
    triangles = edge_neighbours.selectExpr(
        "tail", "head", "explode(array_intersect(heads, next_heads)) AS apex"
    )
    triangle_nodes = triangles.selectExpr("explode(array(tail, head, apex)) AS asin")
    triangle_counts = triangle_nodes.groupBy("asin").agg(
        *named_exprs(n_triangles="count(*)")
    )
    product_counts = (
        products.select("asin")
        .join(degrees, "asin", "left")
        .join(triangle_counts, "asin", "left")
        .fillna(0)
    )
    clustering_sql = "try_divide(2 * n_triangles, double(n_neighbours) * (n_neighbours - 1)) AS clustering"
    return product_counts.selectExpr("*", clustering_sql)
