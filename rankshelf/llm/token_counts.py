"""Exact per-document token counts, using the whole-token fast path of ``subwords`` or ``sentence_pieces``."""

from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length

from rankshelf.llm.batches import make_struct_array, make_text_udf
from rankshelf.llm.sentence_pieces import SentencePieceTokenizer
from rankshelf.llm.subwords import BpeTokenizer, load_bpe_tokenizer

TokenCounter = BpeTokenizer | SentencePieceTokenizer


def load_token_counter(path: str) -> TokenCounter:
    """Load a ``sentencepiece`` model if ``path`` ends in ``.model``, otherwise a ``tokenizers`` JSON file."""
    return (
        SentencePieceTokenizer(Path(path).read_bytes())
        if path.endswith(".model")
        else load_bpe_tokenizer(path)
    )


def _count_batch_tokens(tokenizer: TokenCounter, texts: pa.Array) -> pa.StructArray:
    n_tokens, n_whole_tokens = tokenizer.count(texts)
    return make_struct_array(n_tokens=n_tokens, n_whole_tokens=n_whole_tokens)


def count_tokens(
    docs: DataFrame, tokenizer: TokenCounter, limit: int = 2048, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` and ``n_whole_tokens`` to ``docs`` without a shuffle.

    ``n_whole_tokens`` is the number of tokens resolved by lookup, without merging.

    Each row is counted independently, with no deduplication or truncation. Null text is treated as empty (0 tokens).
    Existing columns with one of the four output names are overwritten; all others pass through.
    """
    counts = make_text_udf(
        partial(_count_batch_tokens, tokenizer), "n_tokens long, n_whole_tokens long"
    )(text_col)
    return docs.withColumns(
        {
            "n_bytes": coalesce(octet_length(text_col), lit(0)).cast("long"),
            "n_tokens": counts["n_tokens"],
            "over_limit": counts["n_tokens"] > limit,
            "n_whole_tokens": counts["n_whole_tokens"],
        }
    )
