"""Executor-side helpers for slicing Arrow batches to a bounded size and viewing texts as flat arrays."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 4 << 20
WHITESPACE_BYTES = b" \t\n\v\f\r"


class Ragged(NamedTuple):
    """A ragged array of numbers in a flat buffer: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array) -> "Ragged":
        """Convert an Arrow list array, which must not contain nulls."""
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(pc.list_value_length(lists).to_numpy()),
        )

    @classmethod
    def from_bytes(cls, texts: pa.Array, dtype=np.uint8) -> "Ragged":
        """Interpret the bytes of each string or binary value as a list of ``dtype``. Nulls become empty lists."""
        binary_values = texts.cast(pa.large_binary()).fill_null(b"")
        if not len(binary_values):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offset_buffer, data_buffer = binary_values.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[
            binary_values.offset : binary_values.offset + len(binary_values) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_owners(
        cls, values: np.ndarray, list_indices: np.ndarray, n_lists: int
    ) -> "Ragged":
        """Group ``values`` into lists by ``list_indices``, preserving their order within each list."""
        return cls(
            values[np.argsort(list_indices, kind="stable")],
            lengths_to_offsets(np.bincount(list_indices, minlength=n_lists)),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    def at(self, index: int) -> np.ndarray:
        """Return the list at ``index``."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def owners(self) -> np.ndarray:
        """Return the index of the list that contains each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the lists at ``indices``."""
        lengths = self.lengths[indices]
        return Ragged(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def sums(self) -> np.ndarray:
        """Return the sum of each list, using a 64-bit dtype."""
        totals = np.zeros(
            len(self.offsets) - 1, np.result_type(self.values.dtype, np.int64)
        )
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_bytes(self) -> pa.Array:
        """Convert to an Arrow binary array holding the bytes of each list."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices of ``sizes`` that total at most ``max_size``. A larger element gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def _slice_by_text_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Yield slices of ``batches`` whose ``column`` holds about ``max_bytes`` bytes. Values are never split."""
    for batch in batches:
        for row_slice in _slice_by_text_bytes(batch[column], max_bytes):
            yield batch[row_slice]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of a text column, treating nulls as empty strings.

    ``func`` is broadcast along with any model it is bound to, so the model's size must not depend on the corpus.
    """
    broadcast_func = SparkSession.active().sparkContext.broadcast(func)

    def apply_to_texts(texts: pa.Array) -> pa.Array:
        row_slices = list(_slice_by_text_bytes(texts, SLICE_BYTES)) or [slice(0)]
        return pa.concat_arrays(
            [
                broadcast_func.value(texts[row_slice].fill_null(""))
                for row_slice in row_slices
            ]
        )

    return arrow_udf(apply_to_texts, return_type)


def release_memory() -> None:
    """Return unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def make_struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array with one field per keyword argument."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte of ``data`` through the lookup ``table``."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE_BYTES, lower: bool = True
) -> tuple[pa.Array, Ragged]:
    """Split ``texts`` into words and dictionary-encode them.

    Returns the distinct words as binary values, and each text as a list of indices into them. A word is a run of
    bytes other than the ASCII ``separators``. If ``lower`` is set, ASCII letters are lowercased.
    """
    data, offsets = Ragged.from_bytes(texts)
    is_word_byte = translate(
        data, bytes(byte not in separators for byte in range(256))
    ).view(bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    word_bytes = data.tobytes().translate(
        bytes(range(256)).lower() if lower else None, separators
    )
    words = (
        Ragged(np.frombuffer(word_bytes, np.uint8), lengths_to_offsets(ends - starts))
        .to_bytes()
        .dictionary_encode()
    )
    return words.dictionary, Ragged(
        words.indices.to_numpy(), np.searchsorted(starts, offsets)
    )
