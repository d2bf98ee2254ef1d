"""Pack documents into training sequences with the Sum-of-Squares bin packing algorithm (Csirik et al., 2006).

Let ``N(g)`` be the number of open sequences with room for ``g`` more tokens. Each piece is assigned to the sequence
that minimizes the sum of ``N(g) ** 2``. This keeps gaps of every size available, so later pieces tend to fit exactly.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from rankshelf.functions.expressions import named_exprs
from rankshelf.llm.batches import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    iter_text_slices,
)
from rankshelf.llm.subwords import BpeTokenizer

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
NO_SEQUENCE = np.iinfo(np.int32).max


def pack_by_sum_of_squares(
    sizes: np.ndarray, capacity: int, open_early: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence ID and offset of each piece, placing longer pieces first and breaking ties by best fit.

    If ``open_early`` is true, opening a new sequence is always a candidate. Otherwise, a new sequence is opened only
    when the piece fits in none of the open ones.
    """
    gap_counts = np.zeros(capacity, np.int32)
    sequences_by_gap: dict[int, list[int]] = defaultdict(list)
    sequence_ids = np.zeros(len(sizes), np.int64)
    offsets = np.zeros(len(sizes), np.int64)
    n_sequences = 0
    for index in np.argsort(-sizes, kind="stable"):
        size = int(sizes[index])
        # Change in the sum of squares, indexed by the remaining gap. The old gap's count is decremented and the new
        # gap's count is incremented, unless the sequence becomes full.
        cost_deltas = 2 * (gap_counts[: capacity - size] - gap_counts[size:] + 1)
        cost_deltas[:1] -= 1
        cost_deltas[gap_counts[size:] == 0] = NO_SEQUENCE
        min_delta = cost_deltas.min(initial=NO_SEQUENCE)
        if (
            min_delta == NO_SEQUENCE
            or open_early
            and 2 * gap_counts[capacity - size] + 1 < min_delta
        ):
            gap, sequence_id = capacity, n_sequences
            n_sequences += 1
        else:
            gap = int(cost_deltas.argmin()) + size
            sequence_id = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        if gap > size:
            sequences_by_gap[gap - size].append(sequence_id)
            gap_counts[gap - size] += 1
        sequence_ids[index], offsets[index] = sequence_id, capacity - gap
    return sequence_ids, offsets


def _split_into_pieces(
    docs: pa.RecordBatch, tokenizer: BpeTokenizer, capacity: int, end_id: int
) -> pa.RecordBatch:
    encoded = tokenizer.encode(docs["text"])
    token_ids = np.insert(encoded.values, encoded.offsets[1:], end_id).astype("<u4")
    n_tokens = encoded.lengths + 1
    n_pieces = -(-n_tokens // capacity)
    doc_idx = np.repeat(np.arange(len(docs)), n_pieces)
    piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    lengths = np.minimum(n_tokens[doc_idx] - piece_idx * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": lengths,
            "ids": Ragged(token_ids, lengths_to_offsets(lengths)).to_bytes(),
        }
    )


def _append_placement(
    pieces: pa.RecordBatch, sequence_ids: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    return pieces.append_column("sequence_id", pa.array(sequence_ids)).append_column(
        "offset", pa.array(offsets)
    )


def _pack_shard(
    batches: Iterable[pa.RecordBatch],
    tokenizer: BpeTokenizer,
    capacity: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    """Pack the documents of one shard into sequences.

    Full pieces are emitted immediately as their own sequences, so less than one sequence per document is buffered.
    """
    buffered, next_id = [], None
    for docs in iter_text_slices(batches):
        if next_id is None:
            next_id = docs["shard"][0].as_py() << 32
        pieces = _split_into_pieces(docs, tokenizer, capacity, end_id)
        is_full = np.asarray(pieces["length"]) == capacity
        n_full = int(is_full.sum())
        yield _append_placement(
            pieces.filter(is_full),
            next_id + np.arange(n_full),
            np.zeros(n_full, np.int64),
        )
        buffered.append(pieces.filter(~is_full))
        next_id += n_full
        release_memory()
    if not buffered:
        return

    # Opening sequences early pays off on an unbounded stream. A shard is finite, so try both strategies.
    sizes = np.concatenate([pieces["length"] for pieces in buffered])
    plans = (
        pack_by_sum_of_squares(sizes, capacity, open_early)
        for open_early in (True, False)
    )
    sequence_ids, offsets = min(plans, key=lambda plan: plan[0].max(initial=0))
    bounds = lengths_to_offsets(np.array([len(pieces) for pieces in buffered]))
    for start, stop in zip(bounds, bounds[1:]):
        yield _append_placement(
            buffered.pop(0), next_id + sequence_ids[start:stop], offsets[start:stop]
        )
    release_memory()


def pack_documents(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    capacity: int = 4096,
    end_id: int = 1,
    docs_per_shard: int = 8192,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack the tokens into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, into full pieces and a remainder. The result has one
    ``PIECE_SCHEMA`` row per piece: ``start`` is its position in the document, ``offset`` is its position in the
    sequence, and ``ids`` holds the token IDs as little-endian 32-bit integers.

    Documents are hash-partitioned into shards of about ``docs_per_shard`` documents, each packed by one task. Every
    shard therefore gets the same length distribution regardless of source, and the result does not depend on the
    input's partitioning or order.

    A null or empty text produces only ``end_id``. Every row is packed, including duplicates and rows with a null
    ``doc_id``. Pieces of equal length are placed in ``doc_id`` order. Other columns are ignored, and an empty input
    produces an empty result.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, not {capacity}")
    n_shards = max(-(-docs.count() // docs_per_shard), 1)
    shard = pmod(xxhash64("doc_id", "text"), lit(n_shards)).cast("int").alias("shard")
    sharded_df = docs.select(col("doc_id").cast("long"), "text", shard).repartitionById(
        n_shards, "shard"
    )
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    return sharded_df.sortWithinPartitions("doc_id", "text").mapInArrow(
        lambda batches: _pack_shard(batches, tokenizer_bc.value, capacity, end_id),
        PIECE_SCHEMA,
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``length``, its ``ids``, and its pieces' ``doc_ids`` and ``offsets``."""
    grouped_df = pieces.groupBy("sequence_id").agg(
        *named_exprs(
            length="sum(length)",
            parts="array_sort(collect_list(struct(offset, doc_id, ids)))",
        )
    )
    return grouped_df.selectExpr(
        "sequence_id",
        "length",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )
