"""Test that the optimizations limiting shuffle and task size take effect without changing results."""

import re

import pytest
from rankshelf.models import recommendations
from rankshelf.operators import sets
from rankshelf.queries import discover_queries
from tests.support import create_df, get_physical_plan, collect_sorted_rows

QUERIES = discover_queries()


def _all_read_from_cache(plans, column):
    matching_plans = [plan for columns, plan in plans if column in columns]
    return bool(matching_plans) and all(
        "InMemoryTableScan" in plan for plan in matching_plans
    )


def test_popularity_ties_get_distinct_ranks(spark):
    rows = [("a", 7, 5, 1.5), ("b", 7, 5, 1.5), ("c", 7, 5, 3.5)]
    popularity_df = create_df(
        spark, "asin string, taste bigint, taste_size bigint, popularity double", rows
    )
    rankings_df = recommendations._build_popularity_rankings(popularity_df)
    assert collect_sorted_rows(rankings_df.where("taste = 7"), "place", "asin") == [
        (0, "c"),
        (1, "a"),
        (2, "b"),
    ]


def _has_salted_join(plans, key="asin"):
    return any(
        re.search(rf"SortMergeJoin \[{key}#\d+L?, part#", plan) for _, plan in plans
    )


def test_pairs_that_cannot_reach_min_overlap_are_not_materialized(spark, monkeypatch):
    materialized = {}
    original_materialize = sets.materialize
    monkeypatch.setattr(sets, "COMMON_LIMITS", (4,))

    def materialize_spy(df, label):
        materialized[label] = original_materialize(df, label)
        return materialized[label]

    monkeypatch.setattr(sets, "materialize", materialize_spy)
    owners_by_member = {0: [0, 1, 2, 3, 4], 1: [0, 1, 5, 6], 2: [5, 6, 7]}
    rows = [
        (owner, member)
        for member, owners in owners_by_member.items()
        for owner in owners
    ]
    result_df = sets.top_k_overlaps(
        create_df(spark, "owner bigint, member bigint", rows), 5, 2
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 1, 2),
        (1, 1, 0, 2),
        (5, 1, 6, 2),
        (6, 1, 5, 2),
    ]
    assert collect_sorted_rows(materialized["rare-pairs"], "owner", "other") == [
        (0, 1),
        (5, 6),
    ]


def test_only_candidate_sets_are_compared(spark, monkeypatch):
    compared_owners = set()
    original_count_shared = sets.count_shared

    def count_shared_spy(pairs, members):
        compared_owners.update(
            owner for (owner,) in collect_sorted_rows(members, "owner")
        )
        return original_count_shared(pairs, members)

    monkeypatch.setattr(sets, "count_shared", count_shared_spy)
    members_by_owner = {0: [1, 2, 3], 1: [1, 2, 3, 4], 2: [5, 6, 7]}
    rows = [
        (owner, member)
        for owner, members in members_by_owner.items()
        for member in members
    ]
    assert collect_sorted_rows(
        sets.find_similar_sets(
            create_df(spark, "owner bigint, member bigint", rows), 0.5
        )
    ) == [(0, 1, 0.75)]
    assert compared_owners == {0, 1}


def test_link_evidence_joins_set_sizes_only_once(spark, awkward):
    assert (
        get_physical_plan(QUERIES["similar_link_evidence"](spark, awkward)).count(
            "LeftOuter"
        )
        == 2
    )
