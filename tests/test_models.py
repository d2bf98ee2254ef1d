"""Test the models for holdout accuracy, label leakage and complete output on edge-case data."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from rankshelf import Catalog
from rankshelf.models import (
    link_prediction,
    recommendations,
    review_outcomes,
    salesrank,
    title_groups,
)
from rankshelf.queries import predictions
from rankshelf.queries.shared_sql import LINKS_CTE
from tests.support import (
    assert_dataframes_equal,
    create_df,
    collect_sorted_rows,
    settings,
    query_duckdb_rows,
)

HOLDOUT_FILTER = "review_date >= DATE '2024-01-01'"
NON_GUEST_FILTER = "customer_id <> 'A0GUEST000000'"
HISTORY_CTE = f"""WITH history AS (
    SELECT DISTINCT customer_id, asin FROM reviews JOIN products USING (asin) WHERE {NON_GUEST_FILTER} AND NOT {HOLDOUT_FILTER}
)"""


@pytest.fixture(params=["medium", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def _query_scalar(data_dir, result, sql):
    return query_duckdb_rows(data_dir, sql, result=result.toArrow())[0][0]


def _update_where(df, condition, **values):
    return df.withColumns(
        {
            name: expr(f"IF({condition}, {value}, {name})")
            for name, value in values.items()
        }
    )


def _ranked_items_by_owner(rows):
    """Group sorted ``(owner, rank, item)`` rows by owner, asserting distinct items and consecutive ranks from 1."""
    items_by_owner = {}
    for owner, rank, item in rows:
        items_by_owner.setdefault(owner, set()).add(item)
        assert rank == len(items_by_owner[owner])
    return items_by_owner


def test_debiased_ratings_match_ridge_solution(spark, folder):
    sql = f"SELECT asin, customer_id, rating FROM reviews WHERE rating BETWEEN 1 AND 5 AND {NON_GUEST_FILTER}"
    asins, customers, ratings = zip(*query_duckdb_rows(folder, sql))
    (unique_asins, product_idx), (_, customer_idx) = (
        np.unique(keys, return_inverse=True) for keys in (asins, customers)
    )
    deviation = np.array(ratings) - np.mean(ratings)
    product_bias = np.zeros(len(unique_asins))
    for _ in range(500):
        customer_bias = np.bincount(
            customer_idx, deviation - product_bias[product_idx]
        ) / (np.bincount(customer_idx) + 5)
        product_bias = np.bincount(
            product_idx, deviation - customer_bias[customer_idx]
        ) / (np.bincount(product_idx) + 5)
    actual_asins, counts, means, adjusted = zip(
        *collect_sorted_rows(predictions.debiased_product_ratings(spark, folder))
    )
    assert (list(actual_asins), list(counts)) == (
        unique_asins.tolist(),
        np.bincount(product_idx).tolist(),
    )
    np.testing.assert_allclose(means, np.bincount(product_idx, ratings) / counts)
    np.testing.assert_allclose(adjusted, np.mean(ratings) + product_bias, rtol=1e-3)


def test_rating_predictions_beat_mean_baseline(spark, medium):
    mean_sql = f"(SELECT avg(rating) FROM reviews WHERE rating BETWEEN 1 AND 5 AND NOT {HOLDOUT_FILTER})"
    rmse_ratio_sql = f"SELECT sqrt(sum((rating - predicted_rating) ^ 2) / sum((rating - {mean_sql}) ^ 2)) FROM result"
    assert (
        _query_scalar(
            medium, predictions.predict_ratings(spark, medium), rmse_ratio_sql
        )
        <= 0.92
    )


def test_helpfulness_predictions_beat_mean_baseline(spark, medium):
    votes_filter = "votes >= 3 AND helpful BETWEEN 0 AND votes"
    mean_sql = f"(SELECT avg(helpful / votes) FROM reviews WHERE {votes_filter} AND NOT {HOLDOUT_FILTER})"
    rmse_ratio_sql = f"SELECT sqrt(sum((helpful_share - predicted_share) ^ 2) / sum((helpful_share - {mean_sql}) ^ 2)) FROM result"
    assert (
        _query_scalar(
            medium,
            predictions.predict_review_helpfulness(spark, medium),
            rmse_ratio_sql,
        )
        <= 0.9
    )


@pytest.mark.parametrize(
    ("model", "bounds", "cases", "hidden"),
    [
        (
            review_outcomes.predict_ratings,
            (1, 5),
            "rating BETWEEN 1 AND 5",
            {"rating": "6 - rating"},
        ),
        (
            review_outcomes.predict_review_helpfulness,
            (0, 1),
            "true",
            {"votes": "50", "helpful": "1"},
        ),
    ],
)
def test_predicts_all_holdout_reviews_without_label_leakage(
    spark, awkward, model, bounds, cases, hidden
):
    reviews = Catalog(spark, awkward).table("reviews")
    key_columns = ("asin", "review_seq")
    result = model(reviews)
    prediction_col = col(result.columns[-1])
    expected = reviews.where(f"{HOLDOUT_FILTER} AND {cases}")
    assert_dataframes_equal(
        result.where(prediction_col.between(*bounds)).select(*key_columns),
        expected.select(*key_columns),
    )
    assert_dataframes_equal(
        model(_update_where(reviews, HOLDOUT_FILTER, **hidden)).select(
            *key_columns, prediction_col
        ),
        result.select(*key_columns, prediction_col),
    )


def test_salesrank_predictions_beat_group_mean_baseline(spark, medium):
    rmse_ratio_sql = """
        WITH ranked AS (
            SELECT held_out, ln(result.salesrank) AS actual, ln(predicted_salesrank) AS predicted,
                   avg(actual) FILTER (NOT held_out) OVER (PARTITION BY product_group) AS usual
            FROM result JOIN products USING (asin) WHERE result.salesrank >= 1
        )
        SELECT sqrt(sum((actual - predicted) ^ 2) / sum((actual - usual) ^ 2)) FROM ranked WHERE held_out"""
    assert (
        _query_scalar(
            medium, predictions.predict_salesrank(spark, medium), rmse_ratio_sql
        )
        <= 0.75
    )


def test_predicts_salesrank_for_all_detailed_products_without_label_leakage(
    spark, awkward
):
    products, *other_tables = Catalog(spark, awkward).tables(
        "products", "reviews", "similar_edges"
    )
    result = salesrank.predict_salesrank(products, *other_tables).drop("salesrank")
    valid_predictions = result.where("predicted_salesrank BETWEEN 1 AND 1e19")
    assert_dataframes_equal(
        valid_predictions.select("asin"), products.where("has_details").select("asin")
    )
    perturbed_products = _update_where(products, "product_id % 5 = 0", salesrank="77")
    assert_dataframes_equal(
        salesrank.predict_salesrank(perturbed_products, *other_tables).drop(
            "salesrank"
        ),
        result,
    )


def test_group_predictions_beat_majority_class_baseline(spark, medium):
    accuracy_gain_sql = """SELECT avg((predicted_group = product_group)::INT - (product_group = 'Book')::INT)
              FROM result WHERE held_out"""
    assert (
        _query_scalar(
            medium,
            predictions.predict_group_from_title(spark, medium),
            accuracy_gain_sql,
        )
        >= 0.15
    )


def test_group_predictions_depend_only_on_title(spark):
    training = [
        (1, "Novel", "Book"),
        (2, "Long novel", "Book"),
        (None, "Live album", "Music"),
        (3, None, "Toy"),
    ]
    title_variants = [
        (5, "LIVE Album", "Toy"),
        (10, "live album", "Toy"),
        (4, "live, album!", None),
    ]
    unseen_titles = [(15, "", "Toy"), (20, "Unseen", "Toy")]
    rows = [
        (f"P{n}", product_id, True, *rest)
        for n, (product_id, *rest) in enumerate(
            training + title_variants + unseen_titles
        )
    ]
    result = collect_sorted_rows(
        title_groups.predict_group_from_title(create_df(spark, "products", rows))
    )
    assert [row[-1] for row in result] == [
        "Book",
        "Book",
        "Music",
        "Music",
        "Music",
        "Music",
        "Book",
        "Book",
    ]
    assert [asin for asin, held_out, *_ in result if held_out] == [
        "P4",
        "P5",
        "P7",
        "P8",
    ]


def test_link_prediction_recall_on_holdout(spark, medium):
    recall_sql = f"""{LINKS_CTE} SELECT count(rank) / count(*) FROM links JOIN products USING (asin)
                 LEFT JOIN result USING (asin, similar_asin) WHERE product_id % 5 = 0"""
    assert (
        _query_scalar(
            medium, predictions.predict_similar_links(spark, medium), recall_sql
        )
        >= 0.2
    )


def test_predicts_five_links_for_each_product_without_training_links(spark, awkward):
    products, edges, *other_tables = Catalog(spark, awkward).tables(
        "products", "similar_edges", "reviews", "categories"
    )
    rows = collect_sorted_rows(
        link_prediction.predict_similar_links(products, edges, *other_tables).drop(
            "held_out"
        )
    )
    expected_asins_sql = f"""{LINKS_CTE} SELECT asin FROM products
                  WHERE has_details AND (product_id % 5 = 0 OR asin NOT IN (SELECT asin FROM links))"""
    catalog_asins = {asin for (asin,) in collect_sorted_rows(products, "asin")}
    links_by_asin = _ranked_items_by_owner(rows)
    assert links_by_asin.keys() == {
        asin for (asin,) in query_duckdb_rows(awkward, expected_asins_sql)
    }
    assert all(
        len(predicted & catalog_asins - {asin}) == 5
        for asin, predicted in links_by_asin.items()
    )
    training_edges = edges.join(
        products.where("product_id % 5 = 0"), "asin", "left_anti"
    )
    assert (
        collect_sorted_rows(
            link_prediction.predict_similar_links(
                products, training_edges, *other_tables
            ).drop("held_out")
        )
        == rows
    )


def test_link_predictions_match_brute_force_scoring(spark, awkward):
    all_pairs_sql = f"""{LINKS_CTE},
        visible AS (FROM links WHERE asin NOT IN (SELECT asin FROM products WHERE product_id % 5 = 0)),
        circles AS (
            SELECT 1::DOUBLE AS weight, 'list ' || asin AS circle, similar_asin AS asin FROM visible
            UNION SELECT 1, 'category ' || category_id, asin FROM categories
            UNION SELECT 0.05, 'customer ' || customer_id, asin FROM reviews WHERE {NON_GUEST_FILTER}
            UNION SELECT 0.001, 'catalog', asin FROM products
        ), standing AS (
            SELECT p.asin, count(similar_asin) + 1 AS n FROM products p LEFT JOIN visible ON similar_asin = p.asin
            GROUP BY ALL
        ), shares AS (
            SELECT circle, asin, weight * n / (sum(n) OVER (PARTITION BY circle) + 30) AS score
            FROM circles JOIN standing USING (asin)
        ), reasons AS (
            SELECT a.asin, b.asin AS other, b.score FROM shares a JOIN shares b USING (circle) WHERE a.asin <> b.asin
            UNION ALL SELECT similar_asin, asin, 1 FROM visible
        )
        SELECT asin, row_number() OVER (PARTITION BY asin ORDER BY max(score) DESC, other) AS rank, other
        FROM reasons JOIN products USING (asin) WHERE has_details AND asin NOT IN (SELECT asin FROM visible)
        GROUP BY asin, other QUALIFY rank <= 5"""
    actual = predictions.predict_similar_links(spark, awkward).drop("held_out")
    assert collect_sorted_rows(actual) == sorted(
        query_duckdb_rows(awkward, all_pairs_sql)
    )


def test_recommendations_beat_popularity_baseline(spark, medium):
    lift_sql = f"""{HISTORY_CTE},
        chart AS (SELECT asin, count(*) AS n FROM history GROUP BY asin ORDER BY n DESC, asin LIMIT 150),
        popular AS (
            SELECT customer_id, asin FROM (FROM (SELECT DISTINCT customer_id FROM history), chart)
            ANTI JOIN history USING (customer_id, asin)
            QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, asin) <= 10
        ), later AS (FROM reviews WHERE {HOLDOUT_FILTER})
        SELECT (SELECT count(*) FROM result SEMI JOIN later USING (customer_id, asin))
             / (SELECT count(*) FROM popular SEMI JOIN later USING (customer_id, asin))"""
    assert (
        _query_scalar(medium, predictions.recommend_products(spark, medium), lift_sql)
        >= 1.5
    )


def test_recommendations_are_unseen_complete_and_independent_of_tile_size(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(recommendations, "PLACES_PER_ROW", 4)
    reviews, products = Catalog(spark, awkward).tables("reviews", "products")
    sql = f"{HISTORY_CTE} SELECT customer_id, list(asin) FROM history GROUP BY 1"
    histories = {
        customer: set(asins) for customer, asins in query_duckdb_rows(awkward, sql)
    }
    reviewed_asins = set().union(*histories.values())
    k = len(reviewed_asins) - max(map(len, histories.values())) + 1
    rows = collect_sorted_rows(recommendations.recommend_products(reviews, products, k))
    recommended = _ranked_items_by_owner(rows)
    for customer, history in histories.items():
        assert recommended[customer] <= reviewed_asins - history and len(
            recommended[customer]
        ) == min(k, len(reviewed_asins - history))
    monkeypatch.setattr(recommendations, "PLACES_PER_ROW", 1000)
    assert (
        collect_sorted_rows(
            recommendations.recommend_products(
                reviews.where(f"NOT {HOLDOUT_FILTER}"), products, k
            )
        )
        == rows
    )


def test_segments_have_low_inertia_and_are_deterministic(spark, medium):
    rows = collect_sorted_rows(predictions.reviewer_segments(spark, medium))
    reviewer_stats_sql = f"""SELECT customer_id, count(*), avg(rating), avg(helpful) FROM reviews
                  WHERE rating BETWEEN 1 AND 5 AND helpful >= 0 AND {NON_GUEST_FILTER} GROUP BY 1 ORDER BY 1"""
    assert [row[:4] for row in rows] == query_duckdb_rows(medium, reviewer_stats_sql)
    _, n_reviews, rating, helpful, segment = map(np.array, zip(*rows))
    features = np.column_stack([np.log(n_reviews), rating, np.log1p(helpful)])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segment) == set(range(5))
    assert (
        sum(
            features[segment == s].var(axis=0).sum() * (segment == s).sum()
            for s in range(5)
        )
        <= 0.47 * features.size
    )
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": 5,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        assert collect_sorted_rows(predictions.reviewer_segments(spark, medium)) == rows
