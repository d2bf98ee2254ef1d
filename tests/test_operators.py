"""Test the generic operators against brute-force Python implementations."""

import datetime as dt
from collections import Counter
from itertools import combinations, groupby
from random import Random

import pytest

from rankshelf.operators import sets
from rankshelf.operators.joins import skew_join
from rankshelf.operators.ranking import top_k, compute_rank_counts
from rankshelf.operators.timeline import (
    asof_join,
    merge_sessions,
    build_validity_intervals,
)
from tests.support import (
    assert_rows_equal,
    assert_dataframes_equal,
    create_df,
    settings,
)

# Daylight saving time starts in Berlin on this date, which must not affect timestamp_ntz values.
DST_START_DATE = dt.datetime(2024, 3, 31)
BERLIN_TIMEZONE_CONF = {"spark.sql.session.timeZone": "Europe/Berlin"}
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def _timestamp_at(minutes: float) -> dt.datetime:
    return DST_START_DATE + dt.timedelta(minutes=minutes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    left_df = create_df(
        spark, "key string, x bigint", [("a", 1), ("a", 2), ("b", 3), (None, 4)]
    )
    lookup_df = create_df(
        spark, "key string, y bigint", [("a", 5), ("a", 6), ("c", 7), (None, 8)]
    )
    assert_dataframes_equal(
        skew_join(left_df, lookup_df, "key", how), left_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_with_small_and_large_k(spark, k):
    df = spark.range(4000).selectExpr("IF(id < 3998, 'hot', 'cold') AS key", "id")
    expected = [("hot", 3998 - rank, rank) for rank in range(1, k + 1)] + [
        ("cold", 3999, 1),
        ("cold", 3998, 2),
    ]
    assert_rows_equal(top_k(df, ["key"], ["id DESC"], k), expected)


def test_compute_rank_counts(spark):
    rng = Random(1)
    values = [
        -(2**63),
        -5,
        0,
        0,
        0,
        1,
        2**63 - 1,
        *range(10**6, 10**6 + 3000, 100),
        *range(10**17, 10**17 + 5),
    ]
    rows = [(rng.choice("ab"), rng.choice(values)) for _ in range(300)]
    counts = Counter(rows)
    expected = [
        (key, value, n, sum(k == key and v < value for k, v in rows))
        for (key, value), n in counts.items()
    ]
    df = create_df(spark, "key string, value bigint", [*rows, ("a", None)])
    assert_rows_equal(compute_rank_counts(df, ["key"], "value"), expected)


def test_asof_join(spark):
    rng = Random(2)
    changes = sorted(
        {(rng.choice("abc"), _timestamp_at(rng.randrange(30, 300))) for _ in range(40)}
    )
    events = [
        (rng.choice("abd"), _timestamp_at(rng.randrange(330))) for _ in range(200)
    ] + changes[:5]
    expected = [
        (key, ts, max((t for k, t in changes if k == key and t <= ts), default=None))
        for key, ts in events
    ]
    with settings(spark, BERLIN_TIMEZONE_CONF | MANY_PARTITIONS_CONF):
        left_df, right_df = (
            create_df(spark, "key string, time timestamp_ntz", rows)
            for rows in (events, changes)
        )
        joined_df = asof_join(left_df, right_df, "key", "time", "time")
        assert_rows_equal(
            joined_df.selectExpr("key", "time", "latest.time AS since"), expected
        )


def test_asof_join_distributes_identical_timestamps_across_partitions(spark):
    events_df = create_df(
        spark,
        "key string, time timestamp_ntz, id bigint",
        [("a", _timestamp_at(5), n) for n in range(1600)],
    )
    changes_df = create_df(
        spark,
        "key string, time timestamp_ntz",
        [("a", _timestamp_at(minute)) for minute in (4, 5, 6)],
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        joined_df = asof_join(events_df, changes_df, "key", "time", "time")
        assert_rows_equal(
            joined_df.selectExpr("id", "latest.time"),
            [(n, _timestamp_at(5)) for n in range(1600)],
        )
    timeline_df = spark.read.parquet(
        *(path for path in joined_df.inputFiles() if "/timeline-" in path)
    )
    assert max(size for _, size in timeline_df.groupBy("slot").count().collect()) < 200


def test_validity_intervals_span_partition_boundaries(spark):
    rng = Random(3)
    values_by_key = {
        "steady": [1] * 30 + [2],
        "restless": [1, 2, None],
        "constant": [None],
    }
    minutes_by_key = {key: sorted(rng.sample(range(300), 170)) for key in values_by_key}
    rows = [
        (key, _timestamp_at(minute), rng.choice(values_by_key[key]))
        for key in values_by_key
        for minute in minutes_by_key[key]
    ]
    expected = []
    for key, history in groupby(rows, key=lambda row: row[0]):
        runs = [list(run) for _, run in groupby(history, key=lambda row: row[2])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (key, run[0][1], end, run[0][2], len(run))
            for run, end in zip(runs, end_times)
        ]
    with settings(spark, BERLIN_TIMEZONE_CONF | MANY_PARTITIONS_CONF):
        observations_df = create_df(
            spark, "key string, time timestamp_ntz, value bigint", rows
        )
        assert_rows_equal(
            build_validity_intervals(observations_df, "key", "time", "value"), expected
        )


def test_sessions_split_only_when_gap_is_exceeded(spark):
    intervals = [
        (0, 0),
        (30, 30),
        (60.001, 60.001),
        (100, 250),
        (140, 140),
        (275, 280),
        (400, 400),
    ]
    schema = (
        "key string, session_start timestamp_ntz, session_end timestamp_ntz, n bigint"
    )
    with settings(spark, BERLIN_TIMEZONE_CONF):
        merged_df = merge_sessions(
            create_df(
                spark,
                schema,
                [
                    ("a", _timestamp_at(start), _timestamp_at(end), 1)
                    for start, end in intervals
                ],
            ),
            "key",
            1800,
            ["n"],
        )
        expected = [(0, 30, 2), (60.001, 60.001, 1), (100, 280, 3), (400, 400, 1)]
        assert_rows_equal(
            merged_df,
            [
                ("a", _timestamp_at(start), _timestamp_at(end), n)
                for start, end, n in expected
            ],
        )


def _random_skewed_sets(seed: int) -> dict[int, set[int]]:
    """Generate sets with three high-frequency members, one very large set, duplicates and near-duplicates."""
    rng = Random(seed)
    sets_by_owner = {
        owner: {member for member in range(3) if rng.random() < 0.8}
        | set(rng.sample(range(3, 70), rng.randint(0, 9)))
        for owner in range(60)
    }
    sets_by_owner |= {owner: sets_by_owner[owner % 4] for owner in range(60, 70)}
    sets_by_owner |= {
        owner: sets_by_owner[owner - 60] ^ set(rng.sample(range(70), 2))
        for owner in range(70, 90)
    }
    return sets_by_owner | {90: set(range(70))}


def _create_membership_df(spark, sets_by_owner):
    return create_df(
        spark,
        "owner bigint, member bigint",
        [(owner, member) for owner in sets_by_owner for member in sets_by_owner[owner]],
    )


@pytest.mark.parametrize("limits", [(1,), (7,), (30,), (1000,), (3, 10, 1000)])
def test_top_k_overlaps_is_exact_for_any_frequency_threshold(
    spark, monkeypatch, limits
):
    monkeypatch.setattr(sets, "COMMON_LIMITS", limits)
    monkeypatch.setattr(sets, "PAIRS_PER_ROW", 5)
    monkeypatch.setattr(sets, "TILE_ROWS", 8)
    sets_by_owner = _random_skewed_sets(4)
    expected = []
    for owner, members in sets_by_owner.items():
        neighbors = sorted(
            (-len(members & sets_by_owner[other]), other)
            for other in sets_by_owner
            if other != owner
        )
        expected += [
            (owner, rank, other, -n)
            for rank, (n, other) in enumerate(neighbors[:5], 1)
            if -n >= 2
        ]
    assert_rows_equal(
        sets.top_k_overlaps(_create_membership_df(spark, sets_by_owner), 5, 2), expected
    )


@pytest.mark.parametrize(
    ("seed", "threshold", "min_size"),
    [(5, 0.5, 5), (6, 0.25, 1), (7, 0.8, 3), (8, 1.0, 1)],
)
def test_find_similar_sets_returns_all_matching_pairs(
    spark, monkeypatch, seed, threshold, min_size
):
    monkeypatch.setattr(sets, "TILE_ROWS", 8)
    sets_by_owner = _random_skewed_sets(seed)
    eligible_owners = [
        owner for owner in sets_by_owner if len(sets_by_owner[owner]) >= min_size
    ]
    pairs = [
        (
            x,
            y,
            len(sets_by_owner[x] & sets_by_owner[y])
            / len(sets_by_owner[x] | sets_by_owner[y]),
        )
        for x, y in combinations(eligible_owners, 2)
    ]
    expected = [pair for pair in pairs if pair[2] >= threshold]
    assert_rows_equal(
        sets.find_similar_sets(
            _create_membership_df(spark, sets_by_owner), threshold, min_size
        ),
        expected,
    )


def _random_overlapping_sets(n_owners: int) -> dict[int, set[int]]:
    """Generate small sets of high-frequency members, the worst case for a self-join on member."""
    rng = Random(9)
    return {owner: set(rng.choices(range(60), k=6)) for owner in range(n_owners)}


@pytest.fixture
def pairs_formed(monkeypatch):
    """Record the output row count of each join that generates candidate pairs."""
    counts = []

    def with_row_count(join_fn):
        def wrapper(left_df, right_df, on, *args):
            joined_df = join_fn(left_df, right_df, on, *args)
            if on in ("member", "subset") and "other" in joined_df.columns:
                counts.append(joined_df.count())
            return joined_df

        return wrapper

    monkeypatch.setattr(sets, "tiled_join", with_row_count(sets.tiled_join))
    monkeypatch.setattr(sets, "skew_join", with_row_count(sets.skew_join))
    return counts


def test_top_k_overlaps_scales_near_linearly_on_small_sets_of_frequent_members(
    spark, pairs_formed
):
    pair_counts = []
    for n_owners in (1200, 2400):
        pairs_formed.clear()
        sets.top_k_overlaps(
            _create_membership_df(spark, _random_overlapping_sets(n_owners)), 5, 2
        )
        pair_counts.append(sum(pairs_formed))
    assert 0 < pair_counts[1] < 2.5 * pair_counts[0]


def test_find_similar_sets_limits_candidates_on_small_sets_of_frequent_members(
    spark, pairs_formed
):
    sets_by_owner = {
        owner: members
        for owner, members in _random_overlapping_sets(1200).items()
        if len(members) >= 5
    }
    pairs = (
        (
            x,
            y,
            len(sets_by_owner[x] & sets_by_owner[y])
            / len(sets_by_owner[x] | sets_by_owner[y]),
        )
        for x, y in combinations(sets_by_owner, 2)
    )
    expected = [pair for pair in pairs if pair[2] >= 0.5]
    assert_rows_equal(
        sets.find_similar_sets(_create_membership_df(spark, sets_by_owner), 0.5, 5),
        expected,
    )
    assert sum(pairs_formed) < 6 * len(expected)
