"""Tests for sequence packing: sum-of-squares bin selection, packing efficiency and document reconstruction."""

import random
from collections import Counter

import numpy as np
import pytest

from rankshelf.llm.packing import (
    assemble_sequences,
    pack_documents,
    pack_by_sum_of_squares,
)
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows


@pytest.mark.parametrize("open_early", [True, False])
def test_each_placement_minimizes_sum_of_squares(open_early):
    capacity = 12
    sizes = np.array(random.Random(1).choices(range(1, 13), k=300))
    sequence_ids, offsets = pack_by_sum_of_squares(sizes, capacity, open_early)
    loads = Counter()

    def compute_placement_cost(sequence_id: int, size: int) -> int:
        load_histogram = Counter(
            load
            for load in (loads + Counter({sequence_id: size})).values()
            if load < capacity
        )
        return sum(count**2 for count in load_histogram.values())

    for index in np.argsort(-sizes, kind="stable"):
        candidates = [
            sequence_id
            for sequence_id, load in loads.items()
            if load + sizes[index] <= capacity
        ]
        candidates += [len(loads)] * (open_early or not candidates)
        assert (
            sequence_ids[index] in candidates
            and offsets[index] == loads[sequence_ids[index]]
        )
        assert compute_placement_cost(sequence_ids[index], sizes[index]) == min(
            compute_placement_cost(candidate, sizes[index]) for candidate in candidates
        )
        loads[sequence_ids[index]] += sizes[index]


def test_chunks_reconstruct_documents_and_pack_contiguously(
    odd_docs, subwords, library_ids
):
    packed_df = pack_documents(odd_docs, subwords, capacity=200, docs_per_shard=5)
    chunks = packed_df.collect()
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            row.length,
            np.frombuffer(row.ids, "<u4").tolist(),
        )
        for row in chunks
    ]
    tokenized_docs = [
        (doc_id, library_ids(text) + [1]) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sort_rows(actual) == sort_rows(
        (
            doc_id,
            start // 200,
            start,
            len(ids[start : start + 200]),
            ids[start : start + 200],
        )
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 200)
    )
    for sequence in assemble_sequences(packed_df).collect():
        sequence_chunks = sorted(
            (row for row in chunks if row.sequence_id == sequence.sequence_id),
            key=lambda row: row.offset,
        )
        assert sequence.length <= 200 and sequence.ids == b"".join(
            row.ids for row in sequence_chunks
        )
        assert (
            sequence.offsets
            == np.cumsum([0] + [row.length for row in sequence_chunks])[:-1].tolist()
        )

    repartitioned_df = pack_documents(
        odd_docs.repartition(3), subwords, capacity=200, docs_per_shard=5
    )
    assert sort_rows(repartitioned_df.collect()) == sort_rows(chunks)


def test_sequence_count_is_near_optimal(spark, medium, subwords):
    packed_df = pack_documents(
        spark.read.parquet(f"{medium}/documents.parquet"), subwords
    )
    n_sequences, lower_bound = packed_df.selectExpr(
        "count(DISTINCT sequence_id)", "ceil(sum(length) / 4096)"
    ).first()
    assert n_sequences <= lower_bound + 1


def test_empty_input(no_docs, subwords):
    assert pack_documents(no_docs, subwords).collect() == []
