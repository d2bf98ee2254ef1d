"""Test phrase index search and decontamination against a brute-force scan of every document for every phrase."""

import random

import pytest

from rankshelf.llm.decontamination import contamination, drop_contaminated
from rankshelf.llm.phrase_index import build_index, search_index
from rankshelf.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_df,
    sort_rows,
    generate_text,
    tokenize,
)

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEM_SCHEMA = "item_id string, text string"
RNG = random.Random(1)
DOCS = EDGE_CASE_ROWS + [
    (100 + i, " ".join(RNG.choices("abcD", k=RNG.randrange(30)))) for i in range(60)
]
# Synthetic benchmark items.
BENCHMARK_ITEMS = [
    (f"q{i}", ", ".join(RNG.choices("Abcd", k=RNG.randrange(3, 9)))) for i in range(8)
]
BENCHMARK_ITEMS += [
    ("short", "ONE!"),
    ("none", "?"),
    ("null", None),
    (None, generate_text(11, 5)),
]
BENCHMARK_ITEMS += [("accents", "s 1984 Ünïcode İstanbul")]
BENCHMARK_ITEMS += [
    ("twice", generate_text(10, 12)),
    ("twice", generate_text(10, 12)),
    ("end", " ".join(generate_text(7, 30_000).split()[-6:])),
]


def find_expected_matches(
    doc_terms: list[str], item_terms: list[str], window: int | None, slop: int
) -> set[tuple[int, int]]:
    length = min(window or len(item_terms), len(item_terms))
    matches = set()
    for phrase in (
        item_terms[offset : offset + length]
        for offset in range(len(item_terms) - length + 1)
        if length
    ):
        for start in (pos for pos, term in enumerate(doc_terms) if term == phrase[0]):
            positions = iter(range(start, min(start + length + slop, len(doc_terms))))
            matched_positions = [
                next((pos for pos in positions if doc_terms[pos] == term), None)
                for term in phrase
            ]
            if None not in matched_positions:
                matches.add((start, matched_positions[-1] + 1))
    return matches


@pytest.mark.parametrize("window, slop", [(None, 0), (4, 0), (None, 2), (5, 1)])
def test_phrase_and_proximity_matches(spark, window, slop):
    index = materialize(build_index(documents(spark, DOCS), segment_bytes=300), "index")
    spans = search_index(
        index,
        create_df(spark, BENCHMARK_ITEMS, ITEM_SCHEMA),
        window,
        slop,
        block_bytes=250,
    ).collect()
    assert {
        (row.doc_id, row.item_id, pos)
        for row in spans
        for pos in range(row.start, row.end)
    } == {
        (doc_id, item_id, pos)
        for doc_id, text in DOCS
        for item_id, item_text in BENCHMARK_ITEMS
        for span in find_expected_matches(
            tokenize(text, TERM_PATTERN),
            tokenize(item_text, TERM_PATTERN),
            window,
            slop,
        )
        for pos in range(*span)
    }


def test_reports_and_drops_contaminated_documents(spark):
    expected = []
    for doc_id, text in DOCS:
        terms = tokenize(text, TERM_PATTERN)
        spans = [
            (item_id, span)
            for item_id, item_text in BENCHMARK_ITEMS
            for span in find_expected_matches(
                terms, tokenize(item_text, TERM_PATTERN), 4, 0
            )
        ]
        n_matched = len({pos for _, span in spans for pos in range(*span)})
        expected.append(
            (
                doc_id,
                len(terms),
                n_matched,
                sorted({item_id for item_id, _ in spans} - {None}),
                n_matched > 0,
            )
        )
    docs_df = documents(spark, DOCS)
    benchmark_df = create_df(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)
    assert sort_rows(
        contamination(docs_df, benchmark_df, window=4).drop("spans").collect()
    ) == sort_rows(expected)

    clean_df = drop_contaminated(docs_df, benchmark_df, window=4)
    assert clean_df.columns == docs_df.columns
    assert sort_rows(clean_df.select("doc_id").collect()) == sort_rows(
        row[:1] for row in expected if not row[-1]
    )


def test_empty_benchmark_or_corpus(spark, odd_docs, no_docs):
    report = contamination(odd_docs, create_df(spark, [], ITEM_SCHEMA)).collect()
    assert len(report) == len(EDGE_CASE_ROWS) and not any(
        row.contaminated for row in report
    )
    assert (
        contamination(no_docs, create_df(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)).collect()
        == []
    )
