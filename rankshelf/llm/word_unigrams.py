"""A smoothed word unigram model with exact corpus counts, used as the baseline for language model scores.

Text is split on ASCII whitespace, A to Z are lowercased, and one end token is appended to each text.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from rankshelf.functions.expressions import named_exprs
from rankshelf.llm.batches import (
    Ragged,
    lengths_to_offsets,
    split_words,
    make_struct_array,
    make_text_udf,
    iter_text_slices,
)
from rankshelf.operators.joins import skew_join
from rankshelf.sources.scratch import Workspace, materialize

END = b""
COUNT_BATCH_BYTES = 8 << 20
MAX_COMMON_WORD_LENGTH = 32


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in iter_text_slices(batches, COUNT_BATCH_BYTES):
        words, word_indices = split_words(docs["text"])
        yield pa.record_batch({"word": words, "n": np.bincount(word_indices.values)})
        yield pa.record_batch({"word": [END], "n": [len(docs)]})


def _select_common_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` of the most frequent short words, taking only whole log2 frequency buckets."""
    short_words = counts.where(f"length(word) <= {MAX_COMMON_WORD_LENGTH}").withColumn(
        "level", expr("floor(log2(n))")
    )
    level_counts = sorted(short_words.groupBy("level").count().collect(), reverse=True)
    cumulative_sizes = np.cumsum([size for _, size in level_counts])
    selected_levels = [
        level
        for (level, _), size in zip(level_counts, cumulative_sizes)
        if size <= limit
    ]
    return (
        short_words.where(col("level").isin(selected_levels))
        .select("word", "n")
        .toArrow()
        .combine_chunks()
    )


def _score_common_words(
    common: pa.Table, smoothing: float, texts: pa.Array
) -> pa.StructArray:
    """Score the common words of each text and return its remaining tokens in ``others``.

    ``gain`` is the score the common words add relative to treating every token as unknown.
    """
    words, (indices, offsets) = split_words(texts)
    indices = np.insert(indices, offsets[1:], len(words))
    offsets = offsets + np.arange(len(offsets))
    words = pa.concat_arrays([words, pa.array([END])])
    # Build the hash table on the slice's vocabulary, which is much smaller. The extra last slot absorbs lookup misses.
    counts = np.zeros(len(words) + 1, np.int64)
    counts[pc.index_in(common["word"], words).fill_null(-1).to_numpy()] = common[
        "n"
    ].to_numpy()
    is_rare = (counts == 0)[indices]
    rare_offsets = pa.array(
        lengths_to_offsets(Ragged(is_rare, offsets).sums()), pa.int32()
    )
    return make_struct_array(
        n_tokens=np.diff(offsets),
        gain=Ragged(np.log10(1 + counts / smoothing)[indices], offsets).sums(),
        others=pa.ListArray.from_arrays(rare_offsets, words.take(indices[is_rare])),
    )


def unigram_scores(
    docs: DataFrame,
    training: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    smoothing: float = 0.1,
    max_common_words: int = 500_000,
) -> DataFrame:
    """Score each row of ``docs`` with a unigram model fitted on ``training``.

    Returns the ``keep`` columns plus ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    ``base_score`` sums ``log10((c + smoothing) / (N + smoothing * (V + 1)))`` over the tokens, where ``N`` is the number
    of training tokens, ``V`` the vocabulary size, and ``c`` the token's training count. A token is known if ``c`` > 0.

    The counts of up to ``max_common_words`` frequent words are broadcast, which removes the hot keys from the join
    that looks up all other words. This setting does not affect the result.

    Null text is treated as empty and has only the end token. Duplicate rows are counted and scored separately. With no
    training rows, every token is unknown and has probability 1. Columns other than ``text`` and ``keep`` are ignored.
    """
    with Workspace() as workspace:
        partial_counts = training.select("text").mapInArrow(
            _count_words, "word binary, n long"
        )
        total_counts = partial_counts.groupBy("word").agg(*named_exprs(n="sum(n)"))
        counts = workspace.save(
            total_counts,
            "word-counts",
            n_tokens="coalesce(sum(n), 0)",
            n_words="count(*)",
        )
        n_tokens = counts.totals["n_tokens"]
        n_words = counts.totals["n_words"]
        unknown_score = math.log10(smoothing / (n_tokens + smoothing * (n_words + 1)))

        score_common = partial(
            _score_common_words,
            _select_common_words(counts.rows, max_common_words),
            smoothing,
        )
        common_scores = make_text_udf(
            score_common, "n_tokens long, gain double, others array<binary>"
        )("text")
        partial_scores = docs.select(
            struct(*keep).alias("kept"), common_scores.alias("common")
        )
        indexed_docs = workspace.materialize(
            partial_scores.selectExpr(
                "monotonically_increasing_id() AS row", "kept", "common.*"
            ),
            "unigram",
        )

        rare_words = skew_join(
            indexed_docs.selectExpr("row", "explode(others) AS word"),
            counts.rows,
            "word",
        )
        rare_scores = rare_words.groupBy("row").agg(
            *named_exprs(
                n_rare="count(*)", rare_gain=f"sum(log10(1 + n / {smoothing}D))"
            )
        )
        scores = (
            indexed_docs.withColumn("n_common", expr("n_tokens - size(others)"))
            .join(rare_scores, "row", "left")
            .selectExpr(
                "kept.*",
                "n_tokens",
                "n_common + coalesce(n_rare, 0) AS n_known",
                f"{n_tokens}L AS train_tokens",
                f"n_tokens * {unknown_score}D + gain + coalesce(rare_gain, 0) AS base_score",
            )
        )
        return materialize(scores, "unigram-scores")
