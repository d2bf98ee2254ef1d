"""Positional inverted index for exact and proximity phrase search over a corpus.

The index is partitioned by document into segments of a few megabytes of text. A posting list is therefore bounded by
the segment size, however frequent its term, and each match is found within a single task. Building the index requires
no shuffle.

Terms are runs of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from rankshelf.llm.batches import (
    Ragged,
    slice_by_size,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    split_words,
    iter_text_slices,
)

SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# A row with a non-empty term holds that term's segment-relative positions. A row with an empty term holds document
# metadata: its number within the segment, its ID, its word count, and a single position, that of its first word.
INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.string(),
        "positions": pa.list_(pa.int32()),
        "doc_no": pa.int32(),
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
    }
)
CANDIDATES_PER_BATCH = 1 << 20
POSITION_BITS = 32


def _build_segment_batch(segment: int, **columns) -> pa.RecordBatch:
    n_rows = len(columns["term"])
    columns["segment"] = np.full(n_rows, segment)
    arrays = [
        columns.get(field.name, pa.nulls(n_rows, field.type)) for field in INDEX_SCHEMA
    ]
    return pa.record_batch(arrays, INDEX_SCHEMA)


def _build_index_segments(
    segment_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segment, docs in enumerate(
        iter_text_slices(batches, segment_bytes), TaskContext.get().partitionId() << 32
    ):
        terms, words = split_words(docs["text"], SEPARATORS)
        yield _build_segment_batch(
            segment,
            term=pa.repeat("", len(docs)),
            positions=Ragged(
                words.offsets[:-1].astype(np.int32), np.arange(len(docs) + 1)
            ).to_arrow(),
            doc_no=np.arange(len(docs), dtype=np.int32),
            doc_id=docs["doc_id"],
            n_words=words.lengths,
        )
        sorted_keys = np.sort(
            (words.values.astype(np.int64) << POSITION_BITS)
            + np.arange(len(words.values))
        )
        postings = Ragged(
            sorted_keys.astype(np.int32), lengths_to_offsets(np.bincount(words.values))
        )
        yield _build_segment_batch(
            segment, term=terms.view(pa.string()), positions=postings.to_arrow()
        )
        del terms, words, sorted_keys, postings
        release_memory()


def build_index(docs: DataFrame, segment_bytes: int = 6 << 20) -> DataFrame:
    """Build a positional inverted index over the ``text`` column, returning rows of ``INDEX_SCHEMA``.

    Segment IDs are assigned during execution, so write the result out (for example as Parquet) and search the stored
    table. Every row is indexed as a separate document, including duplicates and rows with a null ``doc_id``. A null
    text has no words, and a text longer than ``segment_bytes`` gets its own segment. Other columns are ignored.
    """
    texts_df = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    return texts_df.mapInArrow(
        partial(_build_index_segments, segment_bytes), from_arrow_schema(INDEX_SCHEMA)
    )


class Phrases(NamedTuple):
    """Query phrases for a block of benchmark items.

    Each matrix holds the phrases of one length, one per row: the item index followed by the term IDs.
    """

    item_ids: pa.Array
    terms: pa.Array
    matrices: list[np.ndarray]

    @classmethod
    def from_texts(
        cls, item_ids: pa.Array, texts: pa.Array, window: int | None
    ) -> "Phrases":
        """Extract each item's distinct n-grams of ``window`` words, or the whole item if it fits in the window."""
        terms, words = split_words(texts, SEPARATORS)
        phrase_lengths = words.lengths.clip(max=window)
        matrices = []
        for length in np.unique(phrase_lengths[phrase_lengths > 0]):
            items = np.flatnonzero(phrase_lengths == length)
            n_phrases = words.lengths[items] - length + 1
            phrases = words.values[
                concat_ranges(words.offsets[items], n_phrases)[:, None]
                + np.arange(length)
            ]
            matrices.append(
                np.unique(
                    np.column_stack(
                        [np.repeat(items, n_phrases).astype(np.int32), phrases]
                    ),
                    axis=0,
                )
            )
        return cls(item_ids, terms.view(pa.string()), matrices)


class Postings:
    """Posting lists from one segment, restricted to the terms in a block of phrases."""

    def __init__(self, rows: pa.Table, terms: pa.Array):
        row_indices = pc.index_in(terms, rows["term"].cast(pa.string()))
        self.lists = Ragged.from_arrow(
            rows["positions"].take(row_indices).combine_chunks().fill_null([])
        )
        self._keys = np.append(
            (self.lists.owners() << POSITION_BITS) + self.lists.values, 1 << 62
        )

    def next_position(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after its given position, or a value past the segment if none."""
        base_keys = terms.astype(np.int64) << POSITION_BITS
        return (
            self._keys[np.searchsorted(self._keys, base_keys + positions)] - base_keys
        )

    def occurrences(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the row index in ``phrases``, first position and last position of each match, in bounded batches."""
        term_freqs = self.lists.lengths[phrases]
        matchable_idx = np.flatnonzero(term_freqs.min(axis=1) > 0)
        phrases = phrases[matchable_idx]
        term_freqs = term_freqs[matchable_idx]
        rarest_first = np.argsort(term_freqs, axis=1)
        for batch in slice_by_size(
            term_freqs.min(axis=1) * (slop + 1), CANDIDATES_PER_BATCH
        ):
            anchors = self.lists.take(
                np.take_along_axis(phrases[batch], rarest_first[batch, :1], 1).ravel()
            )
            row_idx = anchors.owners() + batch.start
            start = anchors.values - rarest_first[row_idx, 0]
            for offsets in rarest_first.T[1:]:
                expected = start + offsets[row_idx]
                in_range = (
                    self.next_position(
                        phrases[row_idx, offsets[row_idx]], expected - slop
                    )
                    <= expected + slop
                )
                row_idx = row_idx[in_range]
                start = start[in_range]
            row_idx, start, last = self._in_order(phrases, row_idx, start, slop)
            yield matchable_idx[row_idx], start, last

    def _in_order(
        self,
        phrases: np.ndarray,
        row_idx: np.ndarray,
        latest_start: np.ndarray,
        slop: int,
    ):
        """Keep the candidates whose terms occur in order, returning their row indices and first and last positions.

        Every term of a candidate must already be within ``slop`` of its expected position.
        """
        if not slop:
            return row_idx, latest_start, latest_start + phrases.shape[1] - 1
        row_idx = np.repeat(row_idx, slop + 1)
        start = (latest_start[:, None] - np.arange(slop + 1)).ravel()
        last = start - 1
        for offset, terms in enumerate(phrases.T):
            last = self.next_position(terms[row_idx], last + 1)
            in_range = last <= start + offset + (slop if offset else 0)
            row_idx = row_idx[in_range]
            start = start[in_range]
            last = last[in_range]
        return row_idx, start, last


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge spans of the same item that overlap by at least one word. Each column is an (item, start, end) span."""
    item, start, end = spans[:, np.lexsort(spans[::-1])]
    base_keys = item << POSITION_BITS
    running_max_end = np.maximum.accumulate(np.append(-1, base_keys + end))
    group_starts = np.flatnonzero(base_keys + start >= running_max_end[:-1])
    return np.stack(
        [
            item[group_starts],
            start[group_starts],
            np.maximum.reduceat(end, group_starts),
        ]
    )


def _search_segment(phrases: Phrases, slop: int, rows: pa.Table) -> pa.Table:
    docs = rows.filter(pc.equal(rows["term"], "")).sort_by("doc_no")
    bounds = lengths_to_offsets(docs["n_words"].to_numpy())
    postings = Postings(rows, phrases.terms)
    spans = np.empty((3, 0), np.int64)
    for matrix in phrases.matrices:
        for row_idx, start, last in postings.occurrences(matrix[:, 1:], slop):
            in_one_doc = last < bounds[np.searchsorted(bounds, start, "right")]
            spans = _merge_overlapping_spans(
                np.hstack(
                    [
                        spans,
                        np.stack([matrix[row_idx, 0], start, last + 1])[:, in_one_doc],
                    ]
                )
            )
    item, start, end = spans
    doc = np.searchsorted(bounds, start, "right") - 1
    doc_cols = {name: docs[name].take(doc) for name in ("segment", "doc_no", "doc_id")}
    return pa.table(
        doc_cols
        | dict(
            item_id=phrases.item_ids.take(item),
            start=start - bounds[doc],
            end=end - bounds[doc],
        )
    )


def _iter_item_blocks(
    items: DataFrame, block_bytes: int
) -> Iterator[tuple[list, list[str]]]:
    """Yield at least one block of item IDs and texts. A block ends once its size reaches ``block_bytes``."""
    item_ids, texts, n_bytes = [], [], 0
    for item_id, text in (
        items.select("item_id", "text").where("text != ''").toLocalIterator()
    ):
        if n_bytes >= block_bytes:
            yield item_ids, texts
            item_ids, texts, n_bytes = [], [], 0
        item_ids.append(item_id)
        texts.append(text)
        n_bytes += len(text.encode())
    yield item_ids, texts


def search_index(
    index: DataFrame,
    items: DataFrame,
    window: int | None = None,
    slop: int = 0,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Find the occurrences of each item's ``text`` in the index.

    The result has the columns ``segment``, ``doc_no``, ``doc_id``, ``item_id``, ``start`` and ``end``. ``start``
    (inclusive) and ``end`` (exclusive) are zero-based word offsets in the document.

    A phrase is a whole item or, if ``window`` is set, any n-gram of that many words from it. A phrase matches where
    its words occur in order with at most ``slop`` intervening words in total. Overlapping matches of the same item
    are merged.

    Items are broadcast in blocks of ``block_bytes``, and only the postings of their terms are shuffled. Within a
    segment, candidates come from the posting list of the phrase's rarest term. They are then filtered against the
    remaining lists, rarest first, each shifted by its term's offset in the phrase. An item with no words matches
    nothing, and duplicate items are reported separately.
    """
    if slop < 0 or window is not None and window < 1:
        raise ValueError("slop must be at least 0, and window at least 1")
    spark = index.sparkSession
    id_type = items.schema["item_id"].dataType
    schema = f"segment long, doc_no int, doc_id long, item_id {id_type.simpleString()}, start long, end long"

    def search_block(item_ids: list, texts: list[str]) -> DataFrame:
        phrases = Phrases.from_texts(
            pa.array(item_ids, to_arrow_type(id_type)),
            pa.array(texts, pa.string()),
            window,
        )
        phrases_bc = spark.sparkContext.broadcast(phrases)
        terms_df = spark.createDataFrame(
            pa.table({"term": pa.concat_arrays([phrases.terms, pa.array([""])])})
        )
        segments = index.join(broadcast(terms_df), "term", "left_semi").groupBy(
            "segment"
        )
        return segments.applyInArrow(
            lambda rows: _search_segment(phrases_bc.value, slop, rows), schema
        )

    return reduce(
        DataFrame.unionByName,
        (search_block(*block) for block in _iter_item_blocks(items, block_bytes)),
    )
