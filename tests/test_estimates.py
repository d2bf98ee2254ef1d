"""Test sketch-based estimates against exact counts, and suspicion scores against synthetic fraud cases."""

import datetime as dt
import math

import pytest

from rankshelf.analytics import customers, salesrank
from rankshelf.queries import categories, sales
from rankshelf.queries import customers as customer_queries
from tests.support import create_df, collect_sorted_rows, query_duckdb_rows


@pytest.fixture(params=["medium", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_category_reviewers_within_five_percent(spark, folder):
    sql = """SELECT category_id, count(DISTINCT customer_id) AS n FROM categories JOIN reviews USING (asin)
             WHERE category_id IS NOT NULL GROUP BY ALL HAVING n > 0"""
    estimates = dict(
        collect_sorted_rows(categories.approx_category_reviewers(spark, folder))
    )
    assert estimates == pytest.approx(
        dict(query_duckdb_rows(folder, sql)), rel=0.05, abs=2
    )


def test_approx_quantiles_within_half_a_percentile(spark, folder):
    sql = """SELECT product_group, list(salesrank) FROM products
             WHERE salesrank <> -1 AND product_group IS NOT NULL GROUP BY 1"""
    ranks_by_group = dict(query_duckdb_rows(folder, sql))
    rows = collect_sorted_rows(sales.approx_salesrank_quantiles(spark, folder))
    assert [row[:2] for row in rows] == [
        (group, p)
        for group in sorted(ranks_by_group)
        for p in (1, 10, 25, 50, 75, 90, 99)
    ]
    for group, percentile, n, rank in rows:
        assert n == len(ranks_by_group[group]) and rank in ranks_by_group[group]
        assert sum(other < rank for other in ranks_by_group[group]) <= math.ceil(
            (percentile + 0.5) * n / 100
        )
        assert sum(other <= rank for other in ranks_by_group[group]) >= math.floor(
            (percentile - 0.5) * n / 100
        )
    assert rows == sorted(rows, key=lambda row: (row[0], row[3], row[1]))


def test_quantiles_preserve_bigint_precision(spark):
    products = create_df(
        spark, "products", [{"product_group": "Book", "salesrank": 123456789012345677}]
    )
    assert collect_sorted_rows(salesrank.salesrank_quantiles(products, [50])) == [
        ("Book", 50, 1, 123456789012345677)
    ]


def _assert_heavy_hitter_estimates(estimates, exact_counts, one_in):
    threshold = sum(exact_counts.values()) / one_in
    assert {
        customer for customer, n in exact_counts.items() if n >= threshold
    } <= estimates.keys()
    for customer, estimate in estimates.items():
        assert exact_counts[customer] >= threshold / 2 and abs(
            estimate - exact_counts[customer]
        ) <= math.ceil(threshold / 4)


def test_approx_heavy_reviewers(spark, folder):
    sql = "SELECT customer_id, count(*) FROM reviews WHERE customer_id IS NOT NULL GROUP BY 1"
    exact_counts = dict(query_duckdb_rows(folder, sql))
    _assert_heavy_hitter_estimates(
        dict(
            collect_sorted_rows(customer_queries.approx_heavy_reviewers(spark, folder))
        ),
        exact_counts,
        5000,
    )


def test_approx_heavy_reviewers_when_sketch_capacity_is_exceeded(spark):
    customer_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 3 = 1 THEN 'c' || floor(sqrt(id % 2500)) ELSE string(id) END"
    reviews = spark.range(0, 90_000, 1, 7).selectExpr(f"{customer_expr} AS customer_id")
    exact_counts = dict(collect_sorted_rows(reviews.groupBy("customer_id").count()))
    _assert_heavy_hitter_estimates(
        dict(
            collect_sorted_rows(customers.approx_heavy_reviewers(reviews, one_in=100))
        ),
        exact_counts,
        100,
    )


def test_fraudulent_reviewers_score_highest(spark):
    # The accounts and their review patterns are synthetic.
    start_date = dt.date(2024, 1, 1)
    normal_rows = [
        (f"P{p}", start_date + dt.timedelta(9 * p + c), f"A{c}", 4 + (p + c) % 2)
        for p in range(8)
        for c in range(10)
    ]
    review_bombing_rows = [(f"P{p}", start_date, "bomber", 1) for p in range(8)]
    ballot_stuffing_rows = [
        ("P0", start_date + dt.timedelta(n), "stuffer", 5) for n in range(8)
    ]
    all_rows = [
        *normal_rows,
        *review_bombing_rows,
        *ballot_stuffing_rows,
        ("P1", start_date, "upset once", 1),
    ]
    reviews = create_df(
        spark,
        "reviews",
        [(asin, seq, *rest) for seq, (asin, *rest) in enumerate(all_rows)],
    )
    scores = dict(
        collect_sorted_rows(
            customers.score_suspicious_reviewers(reviews), "customer_id", "suspicion"
        )
    )
    assert 1 >= scores.pop("bomber") > scores.pop("stuffer") > 2 * max(scores.values())
