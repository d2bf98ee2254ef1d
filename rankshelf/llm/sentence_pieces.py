"""Token counting that matches the ``sentencepiece`` library, with a fast path for pre-tokens that are a single token.

SentencePiece has no pre-tokenization step and applies merges over the whole text. However, if no vocabulary piece has
a space after a non-space character, merges never cross a word boundary, so each word can be encoded independently
along with its leading spaces.
"""

import re

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from rankshelf.llm.batches import Ragged

# Represents a space in normalized text and in the vocabulary.
SPACE_MARKER = "▁"
PRE_TOKEN_PATTERN = re.compile(f"{SPACE_MARKER}+[^{SPACE_MARKER}]*")


class SentencePieceTokenizer:
    """Tokenizer loaded from the contents of a SentencePiece ``.model`` file.

    As in ``sentencepiece``, no BOS or EOS token is added, and control symbols in the input are treated as plain text.
    """

    def __init__(self, model_proto: bytes):
        self._library = SentencePieceProcessor(model_proto=model_proto)
        pieces = self._library.id_to_piece(list(range(self._library.vocab_size())))
        if any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces):
            raise ValueError(
                "Only vocabularies whose pieces stay within a word are supported"
            )
        if SPACE_MARKER not in pieces or not self._library.normalize("a").startswith(
            SPACE_MARKER
        ):
            raise ValueError(
                "Only vocabularies that put a blank before the first word are supported"
            )
        whole_tokens = (
            piece
            for piece in pieces
            if piece.startswith(SPACE_MARKER) and len(self._merge(piece)) == 1
        )
        self._whole_tokens = frozenset([SPACE_MARKER, *whole_tokens])

    def _merge(self, pre_token: str) -> list[int]:
        """Encode a multi-character pre-token, dropping its leading space because ``sentencepiece`` adds it back."""
        return self._library.encode(pre_token[1:])

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token count and how many of those tokens were whole pre-tokens that needed no merging."""
        pre_tokens = [
            PRE_TOKEN_PATTERN.findall(self._library.normalize(text or ""))
            for text in texts.to_pylist()
        ]
        pre_token_array = pa.array(pre_tokens, pa.list_(pa.string()))
        dict_encoded = pre_token_array.flatten().dictionary_encode()
        words = dict_encoded.dictionary.to_pylist()
        is_whole = np.array([word in self._whole_tokens for word in words], bool)
        n_tokens = np.ones(len(words), np.int64)
        n_tokens[~is_whole] = [
            len(self._merge(words[index])) for index in np.flatnonzero(~is_whole)
        ]
        indices = dict_encoded.indices.to_numpy()
        offsets = pre_token_array.offsets.to_numpy()
        return (
            Ragged(n_tokens[indices], offsets).sums(),
            Ragged(is_whole[indices], offsets).sums(),
        )
