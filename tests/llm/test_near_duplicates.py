"""Test near-duplicate detection against brute-force pairwise comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from rankshelf.llm.components import connected_components
from rankshelf.llm.minhash import MinHasher
from rankshelf.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_df,
    sort_rows,
    generate_text,
    tokenize,
)


def shingles(text: str | None, size: int) -> set[tuple]:
    words = tokenize(text)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
        if words
    }


def find_connected_components(edges) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def generate_edge_case_docs() -> list[tuple[int, str]]:
    """Generate near-threshold variants, a chain of cumulative edits, texts sharing a prefix, and a pair at Jaccard 0.8."""
    rng, texts = random.Random(1), []

    def replace_random_words(words: list[str], n_changes: int) -> list[str]:
        positions = rng.sample(range(len(words)), n_changes)
        return [
            f"new{rng.random()}" if pos in positions else word
            for pos, word in enumerate(words)
        ]

    texts += [
        replace_random_words(generate_text(50, 100).split(), rng.randrange(1, 7))
        for _ in range(120)
    ]
    texts.append(generate_text(51, 100).split())
    for _ in range(25):
        texts.append(replace_random_words(texts[-1], 3))
    texts += [
        generate_text(52, 80).split()
        + generate_text(100 + seed, rng.randrange(5, 30)).split()
        for seed in range(60)
    ]
    texts += [
        list("abcde"),
        list("ABCDEF"),
        list("pqrs"),
        list("pqrst"),
        ["one"],
        ["x"] * 9,
        ["x"] * 5,
    ]
    return list(zip(rng.sample(range(100, 1000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize("shingle_words, places_per_block", [(2, 16), (5, 512)])
def test_groups_match_brute_force(spark, shingle_words, places_per_block):
    rows = EDGE_CASE_ROWS + generate_edge_case_docs()
    shingle_sets = [(doc_id, shingles(text, shingle_words)) for doc_id, text in rows]
    candidates = [
        (doc_id, doc_shingles)
        for doc_id, doc_shingles in shingle_sets
        if doc_shingles and doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(candidates, 2)
        if 5 * len(x & y) >= 4 * len(x | y)
    ]
    component_ids = find_connected_components(edges)
    actual_df = find_near_duplicate_groups(
        documents(spark, rows), MinHasher(shingle_words), places_per_block
    )
    assert sort_rows(actual_df.collect()) == sort_rows(
        (
            doc_id,
            len(doc_shingles),
            component_ids.get(doc_id, doc_id),
            component_ids.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, doc_shingles in shingle_sets
    )


def test_minhash_signatures_estimate_jaccard_similarity():
    hasher = MinHasher(shingle_words=1, bands=200)
    words = [f"w{i}" for i in range(400)]
    signature_a, signature_b = hasher.signatures(
        hasher.shingle_sets(pa.array([" ".join(words[:300]), " ".join(words[100:])]))
    )
    assert (signature_a == signature_b).mean() == pytest.approx(0.5, abs=0.05)


def test_deduplication_keeps_one_unmodified_row_per_group(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        set(EDGE_CASE_ROWS[1:])
    )


def test_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []


def test_connected_components_with_chain_star_and_degenerate_edges(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (-1, -2),
        (-2, -1),
    ]
    components_df = connected_components(
        create_df(spark, [*edges, (900, 900), (901, None)], "a long, b long")
    ).rows
    expected = [
        (node, component_id)
        for node, component_id in find_connected_components(edges).items()
        if node != component_id
    ]
    assert sort_rows(components_df.collect()) == sort_rows(expected)
