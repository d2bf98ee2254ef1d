"""Compute shingle sets, MinHash signatures and LSH band keys for batches of text, and verify candidate pairs."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from rankshelf.llm.batches import (
    Ragged,
    slice_by_size,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    make_struct_array,
)

SHINGLE_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SHINGLES_PER_BATCH = 1 << 16
# Signatures only estimate similarity, so prune only pairs more than this many standard deviations below the threshold.
MAX_STD_DEVIATIONS = 4.5
INITIAL_ATTEMPTS = 4


class Sets(NamedTuple):
    """A batch of documents to compare. Documents with the same ``component`` are already known to be connected."""

    doc_id: np.ndarray
    component: np.ndarray
    signatures: np.ndarray
    shingles: Ragged

    @classmethod
    def from_arrow(cls, rows: pa.StructArray) -> "Sets":
        """Build from a non-empty struct array with these fields, the last two encoded by ``MinHasher.describe``."""
        doc_id, component, signatures, shingles = rows.flatten()
        signatures = Ragged.from_bytes(signatures).values.reshape(len(rows), -1)
        return cls(
            doc_id.to_numpy(),
            component.to_numpy(),
            signatures,
            Ragged.from_bytes(shingles, np.uint64),
        )


@dataclass(frozen=True)
class MinHasher:
    """Matches texts whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than ``shingle_words`` has one
    shingle, and a text with no words has none. Shingles are compared by 64-bit hash.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** rows) ** bands``. With the defaults, this
    false negative rate is 2 in 100,000 at the threshold and 4 in 100 million at 0.85. A lower threshold needs fewer
    rows or more bands.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 36
    rows: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "shingle_words, bands and rows must be at least 1, and threshold above 0 and at most 1"
            )

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        """Return each text's distinct shingle hashes in ascending order."""
        vocab, words = split_words(texts)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        offsets = lengths_to_offsets(np.maximum(words.lengths, self.shingle_words))
        padded = np.zeros(offsets[-1] + self.shingle_words, np.uint64)
        padded[concat_ranges(offsets[:-1], words.lengths)] = word_hashes[words.values]
        window_hashes = np.zeros(offsets[-1], np.uint64)
        for shift in range(self.shingle_words):
            window_hashes += padded[shift : shift + len(window_hashes)]
            window_hashes *= SHINGLE_HASH_MULTIPLIER
            window_hashes ^= window_hashes >> 32

        n_shingles = (np.diff(offsets) - self.shingle_words + 1) * (words.lengths > 0)
        shingles = Ragged(
            window_hashes[concat_ranges(offsets[:-1], n_shingles)],
            lengths_to_offsets(n_shingles),
        )
        for index in range(len(texts)):
            shingles.at(index).sort()
        is_first = np.ones(len(shingles.values) + 1, bool)
        is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
        is_first[shingles.offsets] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return Ragged(
            shingles.values[unique_indices],
            np.searchsorted(unique_indices, shingles.offsets),
        )

    def signatures(self, sets: Ragged) -> np.ndarray:
        """Compute each set's MinHash signature using ``bands * rows`` multiply-add hash functions ``a * x + b``."""
        factors, addends = np.random.default_rng(self.seed).integers(
            0, 1 << 32, (2, self.bands * self.rows), np.uint32
        )
        non_empty = np.flatnonzero(sets.lengths)
        min_hashes = np.zeros((len(factors), len(non_empty)), np.uint32)
        for batch_slice in slice_by_size(sets.lengths[non_empty], SHINGLES_PER_BATCH):
            values, offsets = sets.take(non_empty[batch_slice])
            values, starts, hashed = (
                values.astype(np.uint32),
                offsets[:-1],
                np.empty(len(values), np.uint32),
            )
            for factor, addend, min_hash_row in zip(
                factors | 1, addends, min_hashes[:, batch_slice]
            ):
                np.multiply(values, factor, out=hashed)
                hashed += addend
                np.minimum.reduceat(hashed, starts, out=min_hash_row)
        signatures = np.zeros((len(sets.lengths), len(factors)), np.uint32)
        signatures[non_empty] = min_hashes.T
        return signatures

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``n_shingles``, 128-bit shingle set ``fingerprint`` and LSH band keys (``buckets``)."""
        sets = self.shingle_sets(texts)
        weights = (
            np.random.default_rng(self.seed + 1).integers(
                0, 1 << 64, (self.bands, self.rows), np.uint64
            )
            | 1
        )
        band_keys = np.vecdot(
            self.signatures(sets).reshape(-1, self.bands, self.rows), weights
        ).view(np.int64)
        return make_struct_array(
            n_shingles=sets.lengths,
            fingerprint=pa.array(
                [xxhash.xxh3_128_digest(sets.at(index)) for index in range(len(texts))],
                pa.binary(),
            ),
            buckets=Ragged(
                band_keys.ravel(), np.arange(len(texts) + 1) * self.bands
            ).to_arrow(),
        )

    def describe(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``signature``, truncated to the low byte of each MinHash value, and its ``shingles``."""
        sets = self.shingle_sets(texts)
        low_bytes = self.signatures(sets).astype(np.uint8).ravel()
        signature = Ragged(
            low_bytes, np.arange(len(texts) + 1) * self.bands * self.rows
        )
        return make_struct_array(
            signature=signature.to_bytes(), shingles=sets.to_bytes()
        )

    def spanning_links(self, left: Sets, right: Sets) -> Iterator[tuple[int, int]]:
        """Yield the edges of a spanning forest over the components connected by similar pairs across the two groups.

        Signatures prune most pairs, and the rest are verified on their full shingle sets. Candidates are checked in
        descending order of estimated similarity, since one edge makes all other pairs between the same two components
        redundant.
        """
        n_hashes = self.bands * self.rows
        ratio = Fraction(self.threshold).limit_denominator()
        std_dev = math.sqrt(n_hashes * self.threshold * (1 - self.threshold))
        min_matches = n_hashes * self.threshold - MAX_STD_DEVIATIONS * std_dev
        is_self_join = np.array_equal(left.doc_id, right.doc_id)
        components = np.concatenate([left.component, right.component])
        right_components = components[len(left.doc_id) :]
        for index, signature in enumerate(left.signatures):
            candidates = np.flatnonzero(
                right_components[: index if is_self_join else None] != components[index]
            )
            n_matches = (right.signatures[candidates] == signature).sum(
                axis=1, dtype=np.int32
            )
            candidates = candidates[
                np.argsort(-n_matches)[: np.count_nonzero(n_matches >= min_matches)]
            ]
            left_set = left.shingles.at(index)
            batch_size = INITIAL_ATTEMPTS
            while len(candidates):
                batch = candidates[:batch_size]
                candidates = candidates[batch_size:]
                right_sets = right.shingles.take(batch)
                is_shared = (
                    left_set.take(
                        np.searchsorted(left_set, right_sets.values), mode="clip"
                    )
                    == right_sets.values
                )
                n_shared = Ragged(is_shared, right_sets.offsets).sums()
                is_similar = (
                    n_shared * ratio.denominator
                    >= (len(left_set) + right_sets.lengths - n_shared) * ratio.numerator
                )
                for component in np.unique(right_components[batch[is_similar]]):
                    yield components[index], component
                    components[components == component] = components[index]
                candidates = candidates[
                    right_components[candidates] != components[index]
                ]
                batch_size = batch_size * 8
