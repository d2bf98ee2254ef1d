"""Fast subword encoding and token counting, with results identical to the ``tokenizers`` library.

Pre-tokens known to encode as a single token are resolved by lookup. The rest are deduplicated per batch and go through
BPE merging. Vocabulary membership is not sufficient for the lookup, since the merges may not reproduce a vocabulary
entry; ``build_whole_token_lookup`` verifies each entry up front.
"""

import json
import os
import re
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rankshelf.llm.batches import Ragged, lengths_to_offsets, split_words, translate

DEFAULT_VOCABULARY = "word_bpe_49k.json"
# Vectorized merging takes one pass per byte of the longest pre-token, so longer ones fall back to the library.
MAX_VECTORIZED_MERGE_LENGTH = 48
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Normalizer and pre-tokenizer config of end-of-word vocabularies. With these, no pre-token spans whitespace.
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Visible ASCII except the apostrophe, plus Latin-1 letters: unchanged by NFC, and classifiable byte by byte.
PLAIN_WORD_PATTERN = r"^[!-&(-~À-ÖØ-öø-ÿ]+$"
LETTER, DIGIT, SYMBOL = range(3)
BYTE_CLASSES = bytes(
    (
        LETTER
        if byte > 127 or chr(byte).isalpha()
        else DIGIT if chr(byte).isdigit() else SYMBOL
    )
    for byte in range(256)
)
# This byte never occurs in UTF-8, so it distinguishes a special token from identical ordinary text.
SPECIAL_TOKEN_MARKER = b"\xff"


def _build_byte_to_unicode() -> dict[int, str]:
    """Build the byte-level BPE alphabet: visible bytes map to themselves, the rest to code points from 256 up."""
    invisible = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return {
        byte: chr(256 + invisible.index(byte) if byte in invisible else byte)
        for byte in range(256)
    }


BYTE_TO_UNICODE = _build_byte_to_unicode()
UNICODE_TO_BYTE = {ord(character): byte for byte, character in BYTE_TO_UNICODE.items()}


def _token_to_bytes(token: str) -> bytes:
    return token.translate(UNICODE_TO_BYTE).encode("latin-1")


def build_whole_token_lookup(tokenizer: Tokenizer) -> dict[bytes, int]:
    """Map each pre-token that merges into exactly one token to its id, by tokenizing the entire vocabulary."""
    model = tokenizer.model
    alphabet = set(BYTE_TO_UNICODE.values())
    suffix = model.end_of_word_suffix or ""
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    candidates = sorted(
        entry.removesuffix(suffix) for entry in vocabulary if entry.endswith(suffix)
    )
    tokenized = (
        (pre_token, model.tokenize(pre_token))
        for pre_token in candidates
        if alphabet.issuperset(pre_token)
    )
    return {
        _token_to_bytes(pre_token): tokens[0].id
        for pre_token, tokens in tokenized
        if len(tokens) == 1
    }


class MergeRanks:
    """Vectorized hash table from token id pairs to merge ranks. Pairs without a merge map to the sentinel ``none``."""

    def __init__(self, left: np.ndarray, right: np.ndarray):
        self.none = len(left)
        self._bits = self.none.bit_length() + 3
        self._table = np.full(1 << self._bits, self.none, np.int32)
        keys, slots = self._hash(left, right)
        self._keys, ranks = np.append(keys, -1), np.arange(self.none)
        while len(ranks):
            is_free = self._table[slots] == self.none
            self._table[slots[is_free]] = ranks[is_free]
            is_collision = self._table[slots] != ranks
            ranks = ranks[is_collision]
            slots = slots[is_collision] - 1

    def _hash(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.int64) << 32) + right
        return keys, (keys.view(np.uint64) * HASH_MULTIPLIER >> 64 - self._bits).view(
            np.int64
        )

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair."""
        keys, slots = self._hash(left, right)
        ranks = self._table[slots]
        probing = np.flatnonzero((ranks != self.none) & (self._keys[ranks] != keys))
        while len(probing):
            slots[probing] -= 1
            probed_ranks = ranks[probing] = self._table[slots[probing]]
            probing = probing[
                (probed_ranks != self.none)
                & (self._keys[probed_ranks] != keys[probing])
            ]
        return ranks


class BpeTokenizer:
    """A byte-level BPE tokenizer built from the contents of a ``tokenizers`` JSON file.

    No special tokens are added, and there is no truncation or padding. A special token that appears in a text is
    encoded as one token, as in the library.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        hf_tokenizer = Tokenizer.from_str(definition)
        model = config["model"]
        added_tokens = config["added_tokens"]
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError("Only plain byte-level BPE vocabularies are supported")
        if any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError("Only added tokens that match literally are supported")
        self._definition = definition
        self.vocabulary_size = hf_tokenizer.get_vocab_size()
        self._by_words = (config["normalizer"] or {}).get(
            "normalizers"
        ) == WORD_NORMALIZERS and (
            config["pre_tokenizer"].get("pretokenizers") == WORD_PRE_TOKENIZERS
        )

        self._specials = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        lookup = build_whole_token_lookup(hf_tokenizer) | {
            SPECIAL_TOKEN_MARKER + token["content"].encode(): token["id"]
            for token in added_tokens
        }
        self._whole_tokens = pa.array(lookup, pa.binary())
        self._whole_ids = np.fromiter(lookup.values(), np.int32)

        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self._byte_ids = np.array(
            [vocab[character] for character in BYTE_TO_UNICODE.values()], np.int32
        )
        self._last_byte_ids = np.array(
            [vocab[character + suffix] for character in BYTE_TO_UNICODE.values()],
            np.int32,
        )
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            np.int32,
        )
        left_ids, right_ids, self._merge_results = merges.reshape(-1, 3).T
        self._merge_ranks = MergeRanks(left_ids, right_ids)

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_library"}

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        chunks, chunk_indices = self._chunks(texts)
        pre_tokens, pre_token_indices = self._pre_tokens(chunks)
        ids, _ = self._ids(pre_tokens)
        return _expand_indices(chunk_indices, _expand_indices(pre_token_indices, ids))

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token count and how many of those tokens were resolved by lookup, without merging."""
        chunks, chunk_indices = self._chunks(texts)
        pre_tokens, pre_token_indices = self._pre_tokens(chunks)
        ids, is_whole = self._ids(pre_tokens)

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            per_chunk = Ragged(
                values[pre_token_indices.values], pre_token_indices.offsets
            ).sums()
            return Ragged(per_chunk[chunk_indices.values], chunk_indices.offsets).sums()

        return sum_per_text(ids.lengths), sum_per_text(is_whole)

    def _chunks(self, texts: pa.Array) -> tuple[pa.Array, Ragged]:
        """Split texts into independently encodable chunks: distinct words if the config allows, else whole texts."""
        if not self._by_words:
            return texts.fill_null(""), Ragged(
                np.arange(len(texts)), np.arange(len(texts) + 1)
            )
        words, word_indices = split_words(texts, lower=False)
        return words.view(pa.string()), word_indices

    def _pre_tokens(self, chunks: pa.Array) -> tuple[pa.Array, Ragged]:
        """Return the distinct pre-tokens of ``chunks``, and each chunk as a list of indices into them."""
        is_plain = np.zeros(len(chunks), bool)
        if self._by_words:
            is_plain |= np.asarray(pc.match_substring_regex(chunks, PLAIN_WORD_PATTERN))
            for special in self._specials:
                is_plain &= ~np.asarray(pc.match_substring(chunks, special))
        plain_indices = np.flatnonzero(is_plain)
        fallback_indices = np.flatnonzero(~is_plain)
        plain_parts, plain_counts = _split_by_char_class(
            pc.utf8_lower(chunks.take(plain_indices))
        )
        fallback_chunks = (
            chunks.take(fallback_indices).cast(pa.large_binary()).to_pylist()
        )
        fallback_parts = [
            self._split_by_library(chunk.decode(errors="replace"))
            for chunk in fallback_chunks
        ]

        parts = pa.concat_arrays(
            [
                plain_parts,
                pa.array(
                    [part for chunk_parts in fallback_parts for part in chunk_parts],
                    pa.binary(),
                ),
            ]
        )
        parent_indices = np.concatenate(
            [
                np.repeat(plain_indices, plain_counts),
                np.repeat(fallback_indices, list(map(len, fallback_parts))),
            ]
        )
        encoded = parts.dictionary_encode()
        return encoded.dictionary, Ragged.from_owners(
            encoded.indices.to_numpy(), parent_indices, len(chunks)
        )

    def _split_by_library(self, chunk: str) -> list[bytes]:
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        sections = (
            re.split(f"({'|'.join(map(re.escape, self._specials))})", chunk)
            if self._specials
            else [chunk]
        )
        parts = []
        for position, section in enumerate(sections):
            if position % 2:
                parts.append(SPECIAL_TOKEN_MARKER + section.encode())
            elif section:
                normalized = (
                    normalizer.normalize_str(section) if normalizer else section
                )
                parts.extend(
                    _token_to_bytes(pre_token)
                    for pre_token, _ in pre_tokenizer.pre_tokenize_str(normalized)
                )
        return parts

    def _ids(self, pre_tokens: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Return the token ids of each pre-token, and whether it was found in the whole-token lookup."""
        lookup_indices = (
            pc.index_in(pre_tokens, self._whole_tokens).fill_null(-1).to_numpy()
        )
        pre_token_bytes = Ragged.from_bytes(pre_tokens)
        is_whole = lookup_indices >= 0
        is_long = pre_token_bytes.lengths > MAX_VECTORIZED_MERGE_LENGTH
        short_indices = np.flatnonzero(~is_whole & ~is_long)
        results = [
            (self._whole_ids[lookup_indices[is_whole]], np.flatnonzero(is_whole)),
            *self._merge(pre_token_bytes.take(short_indices), short_indices),
        ]
        for index in np.flatnonzero(~is_whole & is_long):
            tokens = self._library.model.tokenize(
                pre_token_bytes.at(index)
                .tobytes()
                .decode("latin-1")
                .translate(BYTE_TO_UNICODE)
            )
            results.append(
                (
                    np.array([token.id for token in tokens], np.int32),
                    np.full(len(tokens), index),
                )
            )
        ids, parent_indices = map(np.concatenate, zip(*results))
        return Ragged.from_owners(ids, parent_indices, len(pre_tokens)), is_whole

    def _merge(self, pre_token_bytes: Ragged, parent_indices: np.ndarray):
        """Apply each pre-token's lowest-rank merge per pass, yielding token ids and parent indices as they finish."""
        no_merge = self._merge_ranks.none
        symbols = self._byte_ids[pre_token_bytes.values]
        lengths = pre_token_bytes.lengths
        last_positions = pre_token_bytes.offsets[1:] - 1
        symbols[last_positions] = self._last_byte_ids[
            pre_token_bytes.values[last_positions]
        ]
        ranks = np.full(len(symbols), no_merge, np.int64)
        ranks[:-1] = self._merge_ranks.of(symbols[:-1], symbols[1:])
        ranks[last_positions] = no_merge
        while len(parent_indices):
            starts = lengths_to_offsets(lengths)[:-1]
            best_merges = np.minimum.reduceat(
                (ranks << 32) + np.arange(len(ranks)), starts
            )
            has_merge = best_merges >> 32 < no_merge
            keep_mask = np.repeat(has_merge, lengths)
            yield symbols[~keep_mask], np.repeat(
                parent_indices[~has_merge], lengths[~has_merge]
            )

            best_ranks = best_merges[has_merge] >> 32
            positions = best_merges[has_merge] & 0xFFFFFFFF
            symbols[positions], ranks[positions], keep_mask[positions + 1] = (
                self._merge_results[best_ranks],
                no_merge,
                False,
            )
            local_positions = positions - starts[has_merge]
            keep_indices = np.flatnonzero(keep_mask)
            symbols = symbols[keep_indices]
            ranks = ranks[keep_indices]
            lengths = lengths[has_merge] - 1
            parent_indices = parent_indices[has_merge]
            positions = lengths_to_offsets(lengths)[:-1] + local_positions
            changed = np.concatenate(
                [
                    positions[local_positions > 0] - 1,
                    positions[local_positions < lengths - 1],
                ]
            )
            ranks[changed] = self._merge_ranks.of(
                symbols[changed], symbols[changed + 1]
            )


def _split_by_char_class(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split plain words into letter runs, symbol runs and single digits. Also return the number of parts per word."""
    data, offsets = Ragged.from_bytes(words)
    classes = translate(data, BYTE_CLASSES)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (classes[1:] != classes[:-1]) | (classes[1:] == DIGIT)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Ragged(data, boundaries).to_bytes(), np.diff(
        np.searchsorted(boundaries, offsets)
    )


def _expand_indices(indices: Ragged, lookup: Ragged) -> Ragged:
    """Replace each index in ``indices`` with the corresponding list in ``lookup``, flattening each row."""
    gathered = lookup.take(indices.values)
    return Ragged(gathered.values, gathered.offsets[indices.offsets])


@cache
def _load_tokenizer_file(path: str) -> BpeTokenizer:
    return BpeTokenizer(Path(path).read_text(encoding="utf-8"))


def load_bpe_tokenizer(path: str | None = None) -> BpeTokenizer:
    """Load the tokenizer at ``path``, defaulting to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.

    Only the driver needs the file, because the operators broadcast the tokenizer.
    """
    return _load_tokenizer_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
