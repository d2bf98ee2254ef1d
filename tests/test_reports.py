"""Test the standard reports on a sample dump against hand-computed results."""

import datetime as dt

import pytest
from rankshelf.analytics import leaders, ratings, reviews, salesrank, similar
from rankshelf.operators.filters import filter_products
from rankshelf.plans import dump_reports
from rankshelf.plans.load import load_catalog
from tests.sample_dump import (
    SAMPLE_DUMP,
    INCREMENTAL_DUMP,
    to_line_rows,
    write_dump_files,
)
from tests.support import assert_rows_equal, create_df, collect_sorted_rows, settings

NOTES_ASIN = "0000000011"


@pytest.fixture(scope="module")
def catalog(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("sample")
    return load_catalog(
        spark,
        write_dump_files(base_dir / "dump", SAMPLE_DUMP),
        str(base_dir / "catalog"),
    )


def _values_by_rank(ranked_df, column):
    return [value for _, value in collect_sorted_rows(ranked_df, "rank", column)]


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (reviews.helpful_five_star_reviews, [1]),
        (reviews.helpful_below_five_reviews, [5, 2, 3, 7, 6]),
        (reviews.highest_rated_reviews, [1, 3, 4, 7, 6]),
        (reviews.most_helpful_reviews, [5, 1, 2, 3, 7]),
    ],
)
def test_review_rankings(catalog, report, expected):
    assert (
        _values_by_rank(report(catalog.table("reviews"), [NOTES_ASIN]), "review_seq")
        == expected
    )


def test_review_extremes(catalog):
    extremes_df = reviews.review_extremes(catalog.table("reviews"), NOTES_ASIN, k=3)
    assert [
        seq
        for *_, seq in collect_sorted_rows(extremes_df, "side", "rank", "review_seq")
    ] == [1, 3, 7, 5, 2, 6]


def test_ties_are_broken_by_review_sequence(spark):
    stars = [5, 5, 1, 4, 1, 5]
    helpful_votes = [2, 1, 1, 1, 0, 1]
    years = [2002, 2002, 2003, 2003, 2004, 2004]
    rows = [
        ("P", n + 1, dt.date(years[n], 6, 1), f"A{n}", stars[n], 9, helpful_votes[n])
        for n in range(6)
    ]
    tied_df = create_df(spark, "reviews", rows[::-1])
    assert _values_by_rank(
        reviews.helpful_five_star_reviews(tied_df), "review_seq"
    ) == [1, 2, 6]
    assert _values_by_rank(
        reviews.helpful_below_five_reviews(tied_df), "review_seq"
    ) == [3, 4, 5]
    assert _values_by_rank(reviews.highest_rated_reviews(tied_df), "review_seq") == [
        1,
        2,
        6,
        4,
        3,
    ]
    assert _values_by_rank(reviews.most_helpful_reviews(tied_df), "review_seq") == [
        1,
        2,
        3,
        4,
        6,
    ]
    assert _values_by_rank(
        reviews.review_extremes(tied_df).where("side = 'low'"), "review_seq"
    ) == [3, 5, 4, 1, 2]
    assert collect_sorted_rows(
        ratings.yearly_rating(tied_df), "review_year", "mean_rating"
    ) == [(2002, 5.0), (2003, 2.5), (2004, 3.0)]


def test_similar_edges_are_directed(spark):
    salesrank_by_asin = {"1": 200, "2": 152, "3": 201, "4": 122, "5": 1002, "9": 50}
    products_df = create_df(
        spark, "asin string, salesrank bigint", salesrank_by_asin.items()
    )
    edges_df = create_df(
        spark,
        "similar_edges",
        [("1", 1, "2"), ("1", 2, "3"), ("5", 1, "2"), ("9", 1, "4")],
    )
    assert_rows_equal(
        similar.better_selling_similar(products_df, edges_df),
        [("1", 1, "2", 200, 152), ("5", 1, "2", 1002, 152)],
    )


def test_correlation_is_null_for_constant_column(spark):
    columns = (
        "string(id) AS asin",
        "string(floor(sqrt(id))) AS product_group",
        "id AS salesrank",
        "4D AS avg_rating",
    )
    products_df = spark.range(1, 3600, 1, 7).selectExpr(*columns)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        result_df = salesrank.rank_review_correlation(
            products_df, create_df(spark, "reviews", [])
        )
        assert_rows_equal(
            result_df, [(str(root), 2 * root + 1, None, None) for root in range(1, 60)]
        )


def test_better_selling_similar_includes_unranked_unless_ranked_only(catalog):
    products_df, edges_df = catalog.tables("products", "similar_edges")
    music_row = (NOTES_ASIN, 1, "B000000022", 500, 100)
    unranked_row = (NOTES_ASIN, 3, "0000000044", 500, -1)
    assert_rows_equal(
        similar.better_selling_similar(products_df, edges_df), [music_row, unranked_row]
    )
    assert_rows_equal(
        similar.better_selling_similar(products_df, edges_df, ranked_only=True),
        [music_row],
    )
    assert_rows_equal(
        similar.find_dangling_similar_edges(edges_df, products_df),
        [(NOTES_ASIN, 5, "9999999999", 1)],
    )


def test_ratings_over_time(catalog):
    products_df, reviews_df = catalog.tables("products", "reviews")
    assert_rows_equal(
        ratings.yearly_rating(reviews_df, [NOTES_ASIN]),
        [(NOTES_ASIN, 2001, 4, 15, 3.75), (NOTES_ASIN, 2002, 3, 8, 8 / 3)],
    )
    daily_rows = collect_sorted_rows(
        ratings.rating_evolution(products_df, reviews_df, [NOTES_ASIN]).drop("asin")
    )
    assert len(daily_rows) == 732
    assert daily_rows[:3] == [
        (dt.date(2000, 12, 31), 0, None),
        (dt.date(2001, 1, 1), 0, None),
        (dt.date(2001, 1, 2), 2, 3.5),
    ]
    assert daily_rows[-1] == (dt.date(2003, 1, 1), 7, 23 / 7)


def test_group_rankings(catalog):
    products_df, reviews_df = catalog.tables("products", "reviews")
    assert _values_by_rank(leaders.best_sellers(products_df, "Book"), "asin") == [
        NOTES_ASIN,
        "0000000077",
    ]
    assert _values_by_rank(leaders.best_sellers(products_df, "Video"), "salesrank") == [
        0,
        500,
    ]
    assert _values_by_rank(
        leaders.best_sellers(products_df, "Video", match="exact"), "salesrank"
    ) == [0]
    assert _values_by_rank(leaders.top_rated(products_df, "Book"), "asin") == [
        "0000000044",
        NOTES_ASIN,
        "0000000077",
    ]
    assert _values_by_rank(
        leaders.top_rated(products_df, "Game", match="contains"), "product_group"
    ) == ["Video Games"]
    assert _values_by_rank(
        leaders.top_helpful_positive(products_df, reviews_df), "mean_helpful"
    ) == [7.0, 5.0, 1.0]


def test_dump_reports_use_first_record_and_its_declared_total(spark):
    lines_df = create_df(
        spark, "dump_lines", to_line_rows(SAMPLE_DUMP, INCREMENTAL_DUMP)
    )
    yearly_df = dump_reports.build_report(
        "dump_yearly_rating", lines_df, [NOTES_ASIN, "0000000100"]
    )
    assert_rows_equal(
        yearly_df,
        [
            (NOTES_ASIN, 2001, 4, 15, 3.75),
            (NOTES_ASIN, 2002, 3, 8, 8 / 3),
            ("0000000100", 2004, 1, 3, 3.0),
        ],
    )
    better_selling_df = dump_reports.build_report(
        "dump_better_selling_similar", lines_df, [NOTES_ASIN]
    )
    assert collect_sorted_rows(better_selling_df, "label") == [
        ("ASIN: 0000000044  salesrank: -1",),
        ("ASIN: B000000022  salesrank: 100",),
    ]


@pytest.mark.parametrize("asins", [[], ["11"], ["x' OR '1'='1"], ["b000000022"]])
def test_asins_are_compared_as_exact_strings(catalog, asins):
    assert filter_products(catalog.table("products"), asins).isEmpty()
