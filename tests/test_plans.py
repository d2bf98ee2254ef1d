"""Test the physical plan properties that performance at scale depends on."""

import pytest

from rankshelf import Catalog
from rankshelf.analytics import reviews
from rankshelf.operators.joins import skew_join
from rankshelf.queries import discover_queries
from tests.support import get_physical_plan, settings, written_plans

QUERIES = discover_queries()

# Lower the thresholds so that a few thousand rows are not broadcast and count as a skewed partition.
LARGE_DATA_CONF = {
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


def _final_plan(df):
    df.collect()
    return get_physical_plan(df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_unlike_regular_join(spark, how):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 2 = 0, 0, id % 500) AS key", "xxhash64(id) AS value"
    )
    lookup_df = spark.range(1000).selectExpr("id % 400 AS key").groupBy("key").count()
    with settings(spark, LARGE_DATA_CONF):
        assert "skew=true" not in _final_plan(
            skewed_df.join(lookup_df, "key", how).groupBy("key").max()
        )
        assert "skew=true" in _final_plan(
            skew_join(skewed_df, lookup_df, "key", how).groupBy("key").max()
        )


@pytest.mark.parametrize(
    "name",
    [
        "helpful_five_star_reviews",
        "review_extremes",
        "best_sellers_by_group",
        "top_rated_group_contains",
        "top_rated_weighted",
        "best_sellers_by_category",
        "top_reviewers_by_group",
        "two_hop_better_sellers",
        "sql_product_reports",
        "sql_group_reports",
    ],
)
def test_grouped_top_k_applies_partial_limit_before_shuffle(spark, small, name):
    plan = get_physical_plan(QUERIES[name](spark, small))
    assert plan.count(", Partial") == plan.count("Window [") > 0


@pytest.mark.parametrize("name", ["top_k_desc", "best_sellers", "top_helpful_positive"])
def test_global_top_k_avoids_full_sort(spark, small, name):
    assert "TakeOrderedAndProject" in get_physical_plan(QUERIES[name](spark, small))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_physical_plan(
            reviews.helpful_five_star_reviews(
                Catalog(spark, small).table("reviews"), ["01", "02"]
            )
        )
    assert (
        "EqualTo(rating,5)" in plan
        and "In(asin, [01,02])" in plan
        and "votes" not in plan
    )
    assert plan.count("Exchange") == 1


def test_parse_reviews_avoids_join(spark, small):
    plan = get_physical_plan(QUERIES["parse_reviews"](spark, small))
    assert "Join" not in plan and plan.count("Exchange") == 3


@pytest.mark.parametrize(
    "name", ["run_all_reports", "load_catalog", "stream_helpful_reviews"]
)
def test_write_plans_have_no_unscalable_operators(spark, awkward, name):
    with written_plans() as writes:
        QUERIES[name](spark, awkward)
    unscalable_operators = (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "EvalPython",
        "Exchange SinglePartition",
    )
    assert writes and not [
        operator
        for _, plan in writes
        for operator in unscalable_operators
        if operator in plan
    ]


def test_review_extremes_uses_single_scan_and_shuffle(spark, small):
    plan = get_physical_plan(QUERIES["review_extremes"](spark, small))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
