"""Language identification with a string kernel.

The kernel counts the n-grams of length up to ``NgramHasher.longest`` that two texts share, normalized so that
self-similarity is 1. A Nyström approximation reduces it to a few hundred features, which are used to fit a one-vs-rest
ridge regression per language. Because the kernel is an inner product of binary presence vectors, the landmarks and
their coefficients combine into one weight matrix, so scoring a block of texts takes a single matrix multiplication.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from rankshelf.llm.batches import Ragged, make_struct_array, make_text_udf, translate
from rankshelf.llm.tables import stratified_sample
from rankshelf.operators.ranking import top_k
from rankshelf.sources.scratch import Workspace

UNDETERMINED_LANGUAGE = "und"
TEXTS_PER_BLOCK = 16
BYTES_PER_STEP = 1 << 16
NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes a text's byte n-grams of length 1 to ``longest`` into ``2 ** bits`` binary features.

    Text is lowercased, and ASCII digits and punctuation are treated as spaces.
    """

    longest: int = 4
    bits: int = 15

    def presence(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield blocks of binary n-gram presence vectors, with one row per text."""
        # Pad each text so that n-grams crossing a text boundary contain only spaces.
        padding = pa.scalar(" " * self.longest, texts.type)
        padded = pc.binary_join_element_wise(padding, padding, pc.utf8_lower(texts))
        data, offsets = Ragged.from_bytes(padded)
        data = translate(data, LETTERS_ONLY_TABLE)
        for block_start in range(0, len(texts), TEXTS_PER_BLOCK):
            bounds = offsets[block_start : block_start + TEXTS_PER_BLOCK + 1]
            row_starts = np.arange(len(bounds) - 1) << self.bits
            block = np.zeros(len(row_starts) << self.bits, np.uint8)
            for start in range(bounds[0], bounds[-1], BYTES_PER_STEP):
                stop = min(start + BYTES_PER_STEP + self.longest, bounds[-1])
                chunk = data[start:stop]
                row_offsets = np.repeat(row_starts, np.diff(bounds.clip(start, stop)))
                ngram_hashes = np.zeros(len(chunk) + 1, np.uint32)
                for shift in range(min(self.longest, len(chunk))):
                    ngram_hashes = (
                        ngram_hashes[:-1] + chunk[shift:]
                    ) * NGRAM_HASH_MULTIPLIER
                    block[
                        row_offsets[: len(ngram_hashes)]
                        + (ngram_hashes >> 32 - self.bits)
                    ] = 1
            yield block.reshape(len(row_starts), -1)

    def products(self, texts: pa.Array, matrix: np.ndarray) -> np.ndarray:
        """Multiply the L2-normalized presence vectors of ``texts`` by ``matrix``."""
        blocks = [np.empty((0, matrix.shape[1]), np.float32)]
        for block in self.presence(texts):
            features = block.astype(np.float32)
            blocks.append(
                features @ matrix / np.sqrt(np.vecdot(features, features))[:, None]
            )
        return np.concatenate(blocks)


@dataclass(frozen=True, eq=False)
class LanguageIdentifier:
    """A trained language classifier. ``weights`` has one column of n-gram weights per entry in ``languages``."""

    spectrum: NgramHasher
    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text."""
        scores = self.spectrum.products(texts, self.weights).astype(np.float64)
        is_determined = np.asarray(pc.match_substring_regex(texts, r"\pL")) & bool(
            self.languages
        )
        best_idx = scores.argmax(axis=1) if self.languages else 0
        return make_struct_array(
            lang_pred=pa.array([UNDETERMINED_LANGUAGE, *self.languages]).take(
                np.where(is_determined, best_idx + 1, 0)
            ),
            score=scores.max(axis=1, initial=0).clip(max=1) * is_determined,
        )

    def prediction(self, text: Column | str) -> Column:
        """Apply ``predict`` to ``text`` as a UDF and return a struct column."""
        return make_text_udf(self.predict, "lang_pred string, score double")(text)


def _serialize_rows(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def _pack_ngram_features(spectrum: NgramHasher, texts: pa.Array) -> pa.Array:
    return _serialize_rows(
        [
            row
            for block in spectrum.presence(texts)
            for row in np.packbits(block, axis=1)
        ]
    )


def _unpack_normalized_columns(packed: np.ndarray) -> np.ndarray:
    features = np.unpackbits(packed, axis=1).astype(np.float32)
    features /= np.sqrt(features.sum(axis=1, keepdims=True))
    return features.T


def _compute_kernel_rows(
    spectrum: NgramHasher, packed_landmarks: np.ndarray, texts: pa.Array
) -> pa.Array:
    return _serialize_rows(
        spectrum.products(texts, _unpack_normalized_columns(packed_landmarks))
    )


def fit_nystrom_ridge(
    sample_kernel: np.ndarray,
    landmark_kernel: np.ndarray,
    targets: np.ndarray,
    ridge: float,
):
    """Fit kernel ridge regression in the span of the landmarks, returning a coefficient per landmark and target."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel.astype(np.float64))
    is_significant = eigenvalues > eigenvalues[-1] * 1e-6
    whitening = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    features = sample_kernel @ whitening
    gram = features.T @ features + ridge * np.eye(features.shape[1])
    return whitening @ np.linalg.solve(gram, features.T @ targets)


def train_language_identifier(
    docs: DataFrame,
    max_rows: int = 6000,
    n_landmarks: int = 256,
    ridge: float = 0.03,
    spectrum: NgramHasher = NgramHasher(),
) -> LanguageIdentifier:
    """Train a model to predict ``lang`` from the full ``text`` of up to ``max_rows`` documents, balanced by language.

    Kernels are computed on the executors, and up to ``max_rows * n_landmarks`` values are collected to the driver for
    the regression. Rows with a null ``doc_id`` or ``lang``, or without text, are ignored. If no rows remain, the model
    has no languages.
    """
    with Workspace() as workspace:
        labels = docs.select("doc_id", col("lang").alias("label"))
        sample = workspace.materialize(
            stratified_sample(docs, labels, max_rows), "language-sample"
        )
        hash_order = ["xxhash64(doc_id, 'landmark')", "doc_id"]
        landmark_df = (
            top_k(sample, ["label"], hash_order, n_landmarks)
            .orderBy("rank", "label")
            .limit(n_landmarks)
        )
        bitmaps = landmark_df.select(
            make_text_udf(partial(_pack_ngram_features, spectrum), "binary")("text")
        ).collect()
        if not bitmaps:
            return LanguageIdentifier(
                spectrum, [], np.zeros((1 << spectrum.bits, 0), np.float32)
            )
        packed_landmarks = np.stack(
            [np.frombuffer(bitmap, np.uint8) for (bitmap,) in bitmaps]
        )
        kernel_udf = make_text_udf(
            partial(_compute_kernel_rows, spectrum, packed_landmarks), "binary"
        )
        examples = sample.select(
            "doc_id", "label", kernel_udf("text").alias("kernel")
        ).toArrow()

    examples = examples.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    languages, label_indices = np.unique(
        examples["label"].to_numpy(), return_inverse=True
    )
    kernels = Ragged.from_bytes(
        examples["kernel"].combine_chunks(), np.float32
    ).values.reshape(len(examples), -1)
    landmarks = _unpack_normalized_columns(packed_landmarks)
    coefficients = fit_nystrom_ridge(
        kernels, landmarks.T @ landmarks, np.eye(len(languages))[label_indices], ridge
    )
    return LanguageIdentifier(
        spectrum, languages.tolist(), landmarks @ coefficients.astype(np.float32)
    )


def identify_languages(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, computed from the full ``text`` alone and without a shuffle.

    The score is the highest regression output, clipped to [0, 1]; it is low for text unlike the training data. Ties go
    to the language that sorts first. Text that is null or has no letters gets ``und`` with score 0, as does all text
    if the model has no languages. Duplicate rows get the same score. Existing ``lang_pred`` and ``score`` columns are
    overwritten, and other columns pass through.
    """
    prediction = model.prediction("text")
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageIdentifier,
    languages: Collection[str] | None = None,
    min_score: float = 0.25,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) with a score of at least ``min_score``.

    Rows are returned unchanged. A model with no languages cannot classify text, so it only drops rows with no letters.
    """
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    prediction = model.prediction("text")
    allowed_languages = sorted(
        set(model.languages if languages is None else languages)
        - {UNDETERMINED_LANGUAGE}
    )
    return docs.where(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )
