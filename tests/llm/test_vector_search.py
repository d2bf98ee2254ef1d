"""Test pruned top-k inner product search against brute-force scoring of every pair."""

import numpy as np
import pytest

from rankshelf.llm.vector_search import (
    NO_SCORE,
    ShardSearch,
    Vectors,
    quantize,
    top_inner_products,
)
from tests.llm.corpus import create_df

SCHEMA = "vec_id long, vector array<long>"


def brute_force_search(queries, items, k):
    results = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(x * y for x, y in zip(query, item)), item_id)
            for item_id, item in items
            if item_id != query_id
        )
        results += [
            (query_id, rank, item_id, -neg_score)
            for rank, (neg_score, item_id) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


def run_and_verify_search(spread_of_lengths: float, scale: int) -> dict[str, int]:
    """Query 4,000 vectors with 40 of them, check against brute force, and return the counts of inner products computed."""
    rng = np.random.default_rng(1)
    directions = rng.normal(size=(4000, 3))
    scale_factors = (
        scale
        * rng.lognormal(0, spread_of_lengths, 4000)
        / np.linalg.norm(directions, axis=1)
    )
    items = Vectors(
        rng.permutation(4000), (directions * scale_factors[:, None]).astype(np.int64)
    )
    queries = items.take(np.arange(40))
    search = ShardSearch(queries, np.full(40, NO_SCORE), k=3, skip_own_id=True)
    search.scan(items)

    query_indices, item_ids, scores = search.best
    rows = list(zip(items.ids.tolist(), items.rows.tolist()))
    assert sorted(
        zip(queries.ids[query_indices], np.tile([1, 2, 3], 40), item_ids, scores)
    ) == brute_force_search(rows[:40], rows, 3)
    return search.n_verified


@pytest.mark.parametrize(
    "spread_of_lengths, scale", [(0, 200), (1.5, 50), (0, 400_000_000)]
)
def test_shard_search_is_exact_and_prunes_candidates(spread_of_lengths, scale):
    n_verified = run_and_verify_search(spread_of_lengths, scale)
    assert sum(n_verified.values()) < 0.6 * 40 * 4000
    assert spread_of_lengths or n_verified["coordinates"]


def test_potential_ties_are_not_pruned():
    run_and_verify_search(spread_of_lengths=0, scale=2)


def test_search_across_blocks_and_shards_handles_ties_and_edge_cases(spark):
    rng = np.random.default_rng(2)
    rows = list(
        enumerate(
            (rng.normal(size=(300, 4)) * rng.lognormal(2, 1, (300, 1)))
            .astype(int)
            .tolist()
        )
    )
    rows += [(300 + i, [90, 90, 0, 0]) for i in range(150)]
    rows += [(-1, [0, 0, 0, 0]), (-2, []), (-3, [5000, 1]), (-3, [5000, 1])]
    invalid_rows = [(500, None), (501, [9999, None, 0, 0]), (None, [9999, 9999, 0, 0])]
    queries = rows[:450:25] + rows[450:]
    actual_df = top_inner_products(
        create_df(spark, queries + invalid_rows, SCHEMA),
        create_df(spark, rows + invalid_rows, SCHEMA),
        k=4,
        skip_own_id=True,
        queries_per_block=8,
        items_per_shard=64,
    )
    assert sorted(map(tuple, actual_df.collect())) == brute_force_search(
        queries[:-1], rows, 4
    )


def test_fewer_than_k_items_and_empty_inputs(spark):
    rows = [(1, [1]), (2, [-2]), (3, [30])]
    vectors_df = create_df(spark, rows, SCHEMA)
    empty_df = create_df(spark, [], SCHEMA)
    actual_df = top_inner_products(
        vectors_df, vectors_df, k=5, skip_own_id=True, items_per_shard=1
    )
    assert sorted(map(tuple, actual_df.collect())) == brute_force_search(rows, rows, 5)
    assert top_inner_products(vectors_df, empty_df, k=5).collect() == []
    assert top_inner_products(empty_df, vectors_df, k=5).collect() == []


def test_quantize(spark):
    vectors = [[0.5, -0.001], [1.0, None], [float("nan")], [float("-inf")], None, []]
    embeddings_df = create_df(
        spark, enumerate(vectors), "vec_id long, embedding array<float>"
    ).orderBy("vec_id")
    assert [
        row[0] for row in embeddings_df.select(quantize("embedding")).collect()
    ] == [[128, -1], None, None, None, None, []]
