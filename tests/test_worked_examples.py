"""Test report boundary cases on a small synthetic catalog against hand-computed results."""

import datetime as dt

import pytest

from rankshelf.analytics import ratings
from rankshelf.functions.rules import GUEST_ACCOUNT as GUEST
from rankshelf.queries import discover_queries
from tests.sample_dump import to_line_rows
from tests.support import assert_rows_equal, create_df, write_tables


def day(offset: int) -> dt.date:
    return dt.date(2020, 1, 1) + dt.timedelta(offset)


INPUT_TABLES = {
    "products": [
        ("01", 1, True, "One", "Book", 30, 2, 4, 3.0),
        ("02", None, True, "Two", "Book", 10, None, 1, 4.0),
        ("03", 3, True, "Three", "Book", 10, 5, None, 4.0),
        ("04", 4, True, None, "Audio Book", -1, 0, 0, 5.0),
    ],
    "reviews": [
        ("01", 1, day(0), "ann", 5, 4, 3),
        ("01", 2, day(89), GUEST, 3, 3, 3),
        ("01", 3, day(90), GUEST, 4, 1, 2),
        ("01", 4, None, "ann", 1, 0, 0),
        ("02", 1, day(400), "bob", 6, None, None),
        ("gone", 1, day(5), "ann", 2, 4, 1),
    ],
    "similar_edges": [
        ("01", 1, "02"),
        ("01", 2, "02"),
        ("01", 3, "01"),
        ("01", 4, "gone"),
        ("01", 5, "04"),
        ("02", 1, "03"),
        ("02", 2, "01"),
        ("04", 1, "02"),
    ],
    "categories": [
        ("01", 1, 1, "Root", 1),
        ("01", 1, 2, "b", 2),
        ("01", 2, 1, "Root", 1),
        ("01", 2, 2, "Gap", None),
        ("01", 2, 3, "Leaf", 3),
        ("04", 1, 1, "Root", 1),
        ("04", 1, 2, "B", 2),
    ],
    "product_requests": [(1, "04"), (2, "4"), (3, None)],
    "dump_lines": to_line_rows(
        "Id: 1\nASIN: 01\n title: my rating: ok\n group: Toy\n salesrank: 90"
    ),
}

EXPECTED_RESULTS = {
    "trailing_rating": [
        ("01", day(0), 1, 5.0, 1, 5.0),
        ("01", day(89), 2, 4.0, 2, 4.0),
        ("01", day(90), 2, 3.5, 3, 4.0),
        ("02", day(400), 1, 6.0, 1, 6.0),
        ("gone", day(5), 1, 2.0, 1, 2.0),
    ],
    "rating_without_repeats": [
        ("01", 4, 3.25, 3, 4.0),
        ("02", 1, 6.0, 1, 6.0),
        ("gone", 1, 2.0, 1, 2.0),
    ],
    "rating_list": [
        ("01", "1,3,4,5", 4, 13, 3.25),
        ("02", "6", 1, 6, 6.0),
        ("gone", "2", 1, 2, 2.0),
    ],
    "yearly_rating_lists": [
        ("01", 2020, "3,4,5", 3, 12, 4.0),
        ("02", 2021, "6", 1, 6, 6.0),
        ("gone", 2020, "2", 1, 2, 2.0),
    ],
    "join_product_reviews": [
        ("01", 1, "Book", 30, day(0), "ann", 5, 4, 3),
        ("01", 2, "Book", 30, day(89), GUEST, 3, 3, 3),
    ],
    "lookup_products": [
        (1, "04", True, None, "Audio Book", -1, "ASIN: 04  salesrank: -1"),
        (2, "4", False),
        (3, None, False),
    ],
    "project_columns": [
        ("01", "Book", 30),
        ("02", "Book", 10),
        ("03", "Book", 10),
        ("04", "Audio Book", -1),
    ],
    "review_header_audit": [
        ("01", 2, 4, 3.0, 4, 3.25, -2, True, True),
        ("02", None, 1, 4.0, 1, 6.0, None, True, False),
        ("03", 5, None, 4.0, 0, None, 5, None, None),
        ("04", 0, 0, 5.0, 0, None, 0, True, None),
    ],
    "catalog_integrity": [
        ("products", "missing_detail", 4, 1),
        ("reviews", "orphan", 6, 1),
        ("reviews", "bad_rating", 6, 1),
        ("reviews", "bad_helpful", 6, 2),
        ("reviews", "repeated", 6, 0),
        ("similar_edges", "orphan", 8, 0),
        ("similar_edges", "self_link", 8, 1),
        ("similar_edges", "repeated", 8, 1),
        ("categories", "orphan", 7, 0),
        ("categories", "missing_id", 7, 1),
    ],
    "product_scorecard": [
        ("01", 4, 3.25, day(90), 1, 3, 4, 1),
        ("02", 1, 6.0, day(400), None, 1, 2, 0),
        ("03", 0, None, None, None, 1, 0, 0),
        ("04", 0, None, None, None, None, 1, None),
    ],
    "top_rated_weighted": [("Book", 1, "01", 4, (13 + 10 * 3) / 14)],
    "top_rated_group_contains": [
        ("Book", 1, "04", "Audio Book", 5.0),
        ("Book", 2, "03", "Book", 4.0),
        ("Book", 3, "02", "Book", 4.0),
        ("Book", 4, "01", "Book", 3.0),
    ],
    "group_year_rating_rollup": [
        ("group_year", "Book", 2020, 3, 1, 2, 4.0, 1 / 3),
        ("group_year", "Book", 2021, 1, 1, 1, 6.0, 0.0),
        ("year", None, 2020, 3, 1, 2, 4.0, 1 / 3),
        ("year", None, 2021, 1, 1, 1, 6.0, 0.0),
        ("group", "Book", None, 4, 2, 3, 4.5, 0.25),
        ("total", None, None, 4, 2, 3, 4.5, 0.25),
    ],
    "salesrank_movers": [("Toy", "down", 1, "01", 30, 90, 3.0)],
    "filter_lines_by_tag": [
        (1, 2, "ASIN", "01", "01", 1),
        (1, 3, "rating", "ok", "ok", 1),
        (1, 4, "group", "Toy", "Toy", 1),
        (1, 5, "salesrank", "90", "90", 1),
    ],
    "category_tree": [(1, 2, "B", 2, 2)],
    "category_rollup": [(1, 2, 4, 3.25, 30), (2, 2, 4, 3.25, 30), (3, 1, 4, 3.25, 30)],
    "best_sellers_by_category": [(1, 1, "01", 30), (2, 1, "01", 30), (3, 1, "01", 30)],
    "top_reviewers_by_group": [
        ("Book", 1, "ann", 2, 1, 3),
        ("Book", 2, "bob", 1, 1, 0),
    ],
    "reviewer_profiles": [
        ("ann", 3, 2, day(0), day(5), 8 / 3, 0.5, "Book"),
        ("bob", 1, 1, day(400), day(400), 6.0, None, "Book"),
        (GUEST, 2, 1, day(89), day(90), 3.5, 1.0, "Book"),
    ],
    "similar_degrees": [
        ("01", 2, 1, 1, 1),
        ("02", 2, 2, 1, 0),
        ("03", 0, 1, 0, 0),
        ("04", 1, 1, 0, 1),
    ],
    "two_hop_better_sellers": [("01", 1, "02", 10, 1), ("01", 2, "03", 10, 2)],
    "similar_triangles": [
        ("01", 2, 1, 1.0),
        ("02", 3, 1, 1 / 3),
        ("03", 1, 0, None),
        ("04", 2, 1, 1.0),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report(spark, folder, name):
    assert_rows_equal(discover_queries()[name](spark, folder), EXPECTED_RESULTS[name])


def test_review_burst_must_exceed_trailing_30_day_baseline(spark):
    day_offsets = [0] * 5 + [30] * 5 + [61] * 5 + [200] * 4
    reviews_df = create_df(
        spark,
        "reviews",
        [("01", seq, day(offset), None, 2) for seq, offset in enumerate(day_offsets)],
    )
    assert_rows_equal(
        ratings.detect_review_bursts(reviews_df),
        [("01", day(0), 5, 2.0, 0), ("01", day(61), 5, 2.0, 0)],
    )


def test_editions_require_identical_review_sets(spark, tmp_path):
    reviewers_by_asin = {
        "first": "abc",
        "reissue": "cbaa",
        "other": "abcd",
        "short": "ab",
        "short too": "ab",
    }
    reviews = [
        (asin, seq, day(0), name, 5)
        for asin, names in reviewers_by_asin.items()
        for seq, name in enumerate(names)
    ]
    editions_df = discover_queries()["shared_review_editions"](
        spark, write_tables(tmp_path, {"reviews": reviews})
    )
    assert_rows_equal(
        editions_df, [("first", "first", 2, 3), ("reissue", "first", 2, 3)]
    )


def test_link_evidence_counts_distinct_reviewers_and_categories(spark, tmp_path):
    reviewers_by_asin = {
        "01": ["ann", "ann", "bob", GUEST, None],
        "04": ["ann", "cy", GUEST, None],
    }
    reviews = [
        (asin, seq, None, name)
        for asin, names in reviewers_by_asin.items()
        for seq, name in enumerate(names)
    ]
    links_df = discover_queries()["similar_link_evidence"](
        spark, write_tables(tmp_path, INPUT_TABLES | {"reviews": reviews})
    )
    expected = [
        ("01", "02", True, 0, 0.0, 0),
        ("01", "04", False, 1, 1 / 3, 2),
        ("02", "01", True, 0, 0.0, 0),
        ("02", "03", False, 0, None, 0),
        ("04", "02", False, 0, 0.0, 0),
    ]
    assert_rows_equal(links_df, expected)
