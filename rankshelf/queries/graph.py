"""Queries over the similar-product graph."""

from pyspark.sql import DataFrame, SparkSession

from rankshelf.graph import clusters, links, pagerank, paths
from rankshelf.queries.shared_sql import LINKS_CTE
from rankshelf.sources.catalog import Catalog


def _load_graph_tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    return Catalog(spark, folder).tables("similar_edges", "products")


def similar_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's out-degree, in-degree, and counts of reciprocal and outgoing cross-group edges."""
    return links.similar_degrees(*_load_graph_tables(spark, folder))


SIMILAR_DEGREES_SQL = f"""{LINKS_CTE}
SELECT asin,
       (SELECT count(*) FROM links l WHERE l.asin = p.asin) AS n_out,
       (SELECT count(*) FROM links l WHERE l.similar_asin = p.asin) AS n_in,
       (SELECT count(*) FROM links l JOIN links r ON r.asin = l.similar_asin AND r.similar_asin = l.asin
        WHERE l.asin = p.asin) AS n_mutual,
       (SELECT count(*) FROM links l JOIN products t ON t.asin = l.similar_asin
        WHERE l.asin = p.asin AND t.product_group <> p.product_group) AS n_out_other_group
FROM products p
"""


def two_hop_better_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """For each product, return the top 5 products within two hops that have a better sales rank."""
    return links.two_hop_better_sellers(*_load_graph_tables(spark, folder))


TWO_HOP_BETTER_SELLERS_SQL = f"""{LINKS_CTE},
walks AS (
    SELECT asin, similar_asin AS other_asin, 1 AS hops FROM links
    UNION ALL SELECT a.asin, b.similar_asin, 2 FROM links a JOIN links b ON b.asin = a.similar_asin
)
SELECT w.asin, row_number() OVER (PARTITION BY w.asin ORDER BY t.salesrank, other_asin) AS rank,
       other_asin, t.salesrank, min(hops)::BIGINT AS hops
FROM walks w JOIN ranked s ON s.asin = w.asin JOIN ranked t ON t.asin = other_asin
WHERE t.salesrank < s.salesrank GROUP BY w.asin, other_asin, t.salesrank QUALIFY rank <= 5
"""


def similar_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's triangle count and local clustering coefficient."""
    return links.similar_triangles(*_load_graph_tables(spark, folder))


SIMILAR_TRIANGLES_SQL = f"""{LINKS_CTE},
near AS (SELECT DISTINCT * FROM neighbours),
degrees AS (SELECT asin, count(*) AS n FROM near GROUP BY asin),
closed AS (
    SELECT a.asin, count(*) AS t FROM near a
    JOIN near b ON b.asin = a.similar_asin JOIN near c ON c.asin = b.similar_asin AND c.similar_asin = a.asin
    WHERE b.asin < c.asin GROUP BY a.asin
)
SELECT asin, coalesce(n, 0) AS n_neighbours, coalesce(t, 0) AS n_triangles,
       CASE WHEN n >= 2 THEN n_triangles / (n * (n - 1) / 2) END AS clustering
FROM products LEFT JOIN degrees USING (asin) LEFT JOIN closed USING (asin)
"""


def better_seller_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Greedily follow each ranked product's best-selling neighbour until the sales rank stops improving."""
    return paths.find_better_seller_chains(*_load_graph_tables(spark, folder))


BETTER_SELLER_CHAINS_SQL = f"""{LINKS_CTE},
successors AS (
    SELECT l.asin AS end_asin, t.asin AS next_asin, t.salesrank
    FROM links l JOIN ranked s ON s.asin = l.asin JOIN ranked t ON t.asin = similar_asin WHERE t.salesrank < s.salesrank
    QUALIFY row_number() OVER (PARTITION BY l.asin ORDER BY t.salesrank, t.asin) = 1
), walks AS (
    SELECT asin, asin AS end_asin, salesrank AS end_salesrank, 0::BIGINT AS hops FROM ranked
    UNION ALL SELECT asin, next_asin, salesrank, hops + 1 FROM walks JOIN successors USING (end_asin)
)
SELECT * FROM walks ANTI JOIN successors USING (end_asin)
"""


def hops_to_best_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the shortest path length from each product to any top-10 best seller."""
    return paths.hops_to_best_seller(*_load_graph_tables(spark, folder))


def similar_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the similar-product graph."""
    return clusters.find_similar_components(*_load_graph_tables(spark, folder))


def similar_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities in the similar-product graph."""
    return clusters.detect_similar_communities(*_load_graph_tables(spark, folder))


def similar_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's PageRank in the similar-product graph."""
    return pagerank.similar_pagerank(*_load_graph_tables(spark, folder))
