"""Recommend popular products from the product clusters (``taste``) in each customer's review history."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from rankshelf.functions.expressions import named_exprs
from rankshelf.functions.rules import IS_NON_GUEST
from rankshelf.models.holdout import CUTOFF_DATE
from rankshelf.models.tastes import learn_product_clusters
from rankshelf.operators.joins import skew_join
from rankshelf.operators.layout import layout_of
from rankshelf.operators.ranking import top_k, compute_rank_counts
from rankshelf.sources.scratch import Workspace, materialize

# Number of ranking entries packed into one row (a page). Affects only the query plan, never the result.
PLACES_PER_ROW = 32
ALL_TASTES = "0L"


def recommend_products(
    reviews: DataFrame,
    products: DataFrame,
    k: int = 10,
    cutoff: datetime.date = CUTOFF_DATE,
) -> DataFrame:
    """Return each customer's top ``k`` products among those that only other customers reviewed before ``cutoff``.

    A product's score is its share of all reviews, plus its share of its cluster's reviews times that cluster's share
    of the customer's reviews. The ranking within a cluster is the same for every customer, so one who has reviewed n
    of its products only needs its top n + ``k`` as candidates. The result is identical to scoring every product.
    """
    train_reviews = (
        reviews.where(col("review_date") < cutoff)
        .where(IS_NON_GUEST)
        .select("customer_id", "asin")
    )
    with Workspace() as workspace:
        layout = layout_of(train_reviews, "asin", workspace)
        catalog_reviews = layout.join(
            layout.deal(train_reviews, "customer_id"),
            products.select("asin"),
            "left_semi",
        )
        deduplicated = catalog_reviews.repartition(
            layout.width, "customer_id"
        ).distinct()
        with_counts = deduplicated.selectExpr(
            "*", "count(*) OVER (PARTITION BY customer_id) AS list_length"
        )
        history = workspace.save(with_counts, "histories", n="greatest(count(*), 1)")
        popularity = workspace.materialize(
            _popularity(history.rows, learn_product_clusters(history.rows, workspace)),
            "popularity",
        )
        rankings = workspace.materialize(
            _build_popularity_rankings(popularity), "charts"
        )

        seen_products = layout.join(
            layout.deal(history.rows, "customer_id"), _get_product_ranks(rankings)
        )
        unseen_ranks = _first_unseen_ranks(
            seen_products.repartition(layout.width, "customer_id"), k
        )
        candidates = _generate_candidates(unseen_ranks, rankings).repartition(
            layout.width, "customer_id"
        )
        ranked = top_k(
            _prune_candidates(candidates, history.totals["n"], k),
            ["customer_id"],
            ["score DESC", "asin"],
            k,
        )
        return materialize(
            ranked.select("customer_id", "rank", "asin"), "recommendations"
        )


def _popularity(history: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return each product's cluster (``taste``), the cluster's review count, and the product's ``popularity``.

    ``popularity`` is the product's review count plus a hash-based fraction that breaks ties.
    """
    counts = history.groupBy("asin").agg(
        *named_exprs(product="xxhash64(asin)", n_customers="count(*)")
    )
    clustered = counts.join(clusters, "product", "left").withColumn(
        "taste", coalesce("taste", "product")
    )
    cluster_sizes = clustered.groupBy("taste").agg(
        *named_exprs(taste_size="sum(n_customers)")
    )
    popularity_expr = (
        "n_customers + pmod(product, 1000000007) / 1000000007 AS popularity"
    )
    return skew_join(clustered, cluster_sizes, "taste").selectExpr(
        "asin", "taste", "taste_size", popularity_expr
    )


def _build_popularity_rankings(popularity: DataFrame) -> DataFrame:
    """Assign each product a unique zero-based rank (``place``) within its cluster and overall (``ALL_TASTES``)."""
    stack_expr = (
        f"stack(2, taste, taste_size, {ALL_TASTES}, NULL) AS (taste, taste_size)"
    )
    entries = popularity.selectExpr(
        "asin", "popularity", "-popularity AS obscurity", stack_expr
    )
    with_rank_counts = entries.join(
        compute_rank_counts(entries, ["taste"], "obscurity"), ["taste", "obscurity"]
    )
    rank_expr = "int(n_smaller + row_number() OVER (PARTITION BY taste, obscurity ORDER BY asin) - 1) AS place"
    return with_rank_counts.selectExpr(
        "taste", "taste_size", rank_expr, "asin", "popularity"
    )


def _get_product_ranks(rankings: DataFrame) -> DataFrame:
    """Return one row per product with its cluster rank (``place``) and overall rank (``overall_place``)."""
    overall_ranks = rankings.where("taste_size IS NULL").selectExpr(
        "asin", "place AS overall_place"
    )
    return (
        rankings.where("taste_size IS NOT NULL")
        .drop("popularity")
        .join(overall_ranks, "asin")
    )


def _first_unseen_ranks(seen_products: DataFrame, k: int) -> DataFrame:
    """Return, per customer and ranking, the reviewed product count ``n`` and the top ``k`` unseen ranks (``places``)."""
    stack_expr = f"stack(2, taste, taste_size, place, {ALL_TASTES}, NULL, overall_place) AS (taste, taste_size, place)"
    seen_ranks = seen_products.selectExpr("customer_id", "list_length", stack_expr)
    seen_expr = f"collect_list(place) FILTER (WHERE place < list_length + {int(k)})"
    unseen_expr = f"slice(array_except(sequence(0, int(count(*)) + {int(k) - 1}), {seen_expr}), 1, {int(k)})"
    return seen_ranks.groupBy("customer_id", "list_length", "taste", "taste_size").agg(
        *named_exprs(n="count(*)", places=unseen_expr)
    )


def _generate_candidates(unseen_ranks: DataFrame, rankings: DataFrame) -> DataFrame:
    """Look up the products at the unseen ranks, as one best-first ``offers`` array per customer and ranking page."""
    pages = rankings.groupBy("taste", expr(f"place DIV {PLACES_PER_ROW} AS page")).agg(
        *named_exprs(
            entries="sort_array(collect_list(struct(place, asin, popularity)))"
        )
    )
    page_expr = f"explode(array_distinct(transform(places, place -> place DIV {PLACES_PER_ROW}))) AS page"
    candidates_expr = f"array_compact(transform(places, place -> get(entries, int(place - page * {PLACES_PER_ROW})))) AS offers"
    with_pages = skew_join(
        unseen_ranks.selectExpr("*", page_expr), pages, ["taste", "page"]
    )
    return with_pages.selectExpr(
        "customer_id", "list_length", "n", "taste_size", candidates_expr
    )


def _prune_candidates(candidates: DataFrame, n_reviews: int, k: int) -> DataFrame:
    """Return ``(customer_id, asin, score)``, dropping candidates outscored by ``k`` others from one ranking page."""
    weight_expr = (
        f"(coalesce(n / (list_length + 1) / taste_size, 0D) + 1 / {n_reviews})"
    )
    threshold_expr = f"max(get(offers, {int(k) - 1}).popularity * {weight_expr}) OVER (PARTITION BY customer_id) AS bar"
    exploded = candidates.selectExpr("*", threshold_expr).selectExpr(
        "customer_id", "bar", f"{weight_expr} AS weight", "inline(offers)"
    )
    scored = exploded.withColumn("score", expr("popularity * weight")).where(
        "bar IS NULL OR score >= bar"
    )
    return scored.groupBy("customer_id", "asin").agg(*named_exprs(score="max(score)"))
