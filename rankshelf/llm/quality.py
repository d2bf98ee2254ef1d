"""Text quality classifier based on two compression dictionaries.

One Zstandard dictionary is trained on good text and one on bad text. A text that compresses better with the good
dictionary resembles the good examples. Platt scaling converts the bytes saved per byte of text into a probability.
Calibration is cross-validated: each labelled text is measured with dictionaries trained on the other folds.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr

from rankshelf.llm.batches import Ragged, make_struct_array, make_text_udf
from rankshelf.llm.tables import stratified_sample
from rankshelf.operators.ranking import top_k
from rankshelf.sources.scratch import Workspace

# Compress each chunk independently; otherwise a long text would mostly match its own history, not the dictionary.
CHUNK_BYTES = 1024
COMPRESSION_LEVEL = 3
# Short segments make the dictionary capture typical words rather than passages that both good and bad texts may quote.
SEGMENT_BYTES = 24
MATCH_BYTES = 6
# Short texts carry little signal, so every text is smoothed with a prior worth this many bytes of a typical text.
PRIOR_BYTES = 128
CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class CompressionDictionaries:
    """Contents of the good and bad dictionaries. An empty value means compression without a dictionary."""

    good: bytes
    bad: bytes

    def measure(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``n_bytes`` and ``saving`` (size with the bad dictionary minus size with the good one)."""
        compress_good = _make_compressor(self.good).compress
        compress_bad = _make_compressor(self.bad).compress
        data = Ragged.from_bytes(texts)
        savings = np.zeros(len(texts), np.int64)
        for index in range(len(texts)):
            text = memoryview(data.at(index))
            chunks = (
                text[start : start + CHUNK_BYTES]
                for start in range(0, len(text), CHUNK_BYTES)
            )
            savings[index] = sum(
                len(compress_bad(chunk)) - len(compress_good(chunk)) for chunk in chunks
            )
        return make_struct_array(n_bytes=data.lengths, saving=savings)


@dataclass(frozen=True)
class QualityClassifier:
    """Trained model consisting of the compression dictionaries and the calibration parameters."""

    dictionaries: CompressionDictionaries
    usual_saving: float
    slope: float
    intercept: float

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is of good quality."""
        n_bytes, saving = map(np.asarray, self.dictionaries.measure(texts).flatten())
        return pa.array(
            _sigmoid(
                self.slope
                * _smoothed_saving_per_byte(saving, n_bytes, self.usual_saving)
                + self.intercept
            )
        )

    def score(self, text: Column | str) -> Column:
        """Apply ``predict`` to a text column as a UDF."""
        return make_text_udf(self.predict, "double")(text)


def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        level=COMPRESSION_LEVEL, dict_data=dict_data, write_dict_id=False
    )


def _build_dictionary(chunks: list[bytes], dictionary_bytes: int) -> bytes:
    """Train a dictionary, falling back to the concatenated chunks if there are too few to train on."""
    try:
        return zstandard.train_dictionary(
            dictionary_bytes,
            chunks,
            k=SEGMENT_BYTES,
            d=MATCH_BYTES,
            level=COMPRESSION_LEVEL,
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(chunks)[:dictionary_bytes]


def _smoothed_saving_per_byte(
    saving: np.ndarray, n_bytes: np.ndarray, median_saving: float
) -> np.ndarray:
    return (saving + median_saving * PRIOR_BYTES) / (n_bytes + PRIOR_BYTES)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_platt_scaling(scores: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit a logistic curve to smoothed labels by Newton's method with step halving; return (slope, intercept)."""
    n_good, n_bad = is_good.sum(), (~is_good).sum()
    targets = np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    features = np.column_stack([scores, np.ones(len(scores))])

    def log_loss(coefs: np.ndarray) -> float:
        return np.logaddexp(0, features @ coefs).sum() - targets @ features @ coefs

    coefs, improvement = np.zeros(2), np.inf
    while improvement > 1e-9:
        probs = _sigmoid(features @ coefs)
        step = np.linalg.lstsq(
            features.T * (probs * (1 - probs)) @ features,
            features.T @ (targets - probs),
        )[0]
        while (improvement := log_loss(coefs) - log_loss(coefs + step)) < 0:
            step /= 2
        coefs += step
    return float(coefs[0]), float(coefs[1])


def _log_odds(n_good: int, n_bad: int) -> float:
    return float(np.log((n_good + 1) / (n_bad + 1)))


def _sample_chunks(examples: DataFrame, n_chunks: int) -> list[Row]:
    """Sample up to ``n_chunks`` chunks per label, round-robin across texts from a hash-based offset in each."""
    exploded_df = examples.selectExpr(
        "*",
        "binary(text) AS content",
        f"(octet_length(text) - 1) DIV {CHUNK_BYTES} + 1 AS n_chunks",
    ).selectExpr("*", "explode(sequence(0L, n_chunks - 1)) AS chunk_no")
    chunks_df = exploded_df.selectExpr(
        "doc_id",
        "label",
        "fold",
        "pmod(hash(doc_id) + chunk_no, n_chunks) AS turn",
        f"substring(content, int(chunk_no * {CHUNK_BYTES} + 1), {CHUNK_BYTES}) AS chunk",
    )
    sampled_df = top_k(chunks_df, ["label"], ["turn", "doc_id"], n_chunks)
    return sorted(sampled_df.select("rank", "label", "fold", "chunk").collect())


def _build_dictionaries(
    chunks: list[Row], dictionary_bytes: int
) -> CompressionDictionaries:
    good, bad = (
        [bytes(row.chunk) for row in chunks if row.label == label]
        for label in (True, False)
    )
    return CompressionDictionaries(
        _build_dictionary(good, dictionary_bytes),
        _build_dictionary(bad, dictionary_bytes),
    )


def _evaluate_fold(
    examples: DataFrame, chunks: list[Row], dictionary_bytes: int, fold: int
) -> DataFrame:
    """Return ``label``, ``n_bytes`` and ``saving`` for one fold, using dictionaries trained on the other folds."""
    dictionaries = _build_dictionaries(
        [row for row in chunks if row.fold != fold], dictionary_bytes
    )
    metrics = make_text_udf(dictionaries.measure, "n_bytes long, saving long")("text")
    return examples.where(col("fold") == fold).select(
        "label", metrics["n_bytes"], metrics["saving"]
    )


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    chunks_per_dictionary: int = 1000,
    dictionary_bytes: int = 64 << 10,
) -> QualityClassifier:
    """Train a classifier on up to ``max_rows`` documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

    The sample is class-balanced, and the intercept is then corrected to the true class prior in ``labels``. The same
    sample is used for dictionary training and calibration; duplicate texts are assigned to the same fold. Other label
    values and rows without an ID or text are ignored. If either class has no examples, every text scores the smoothed
    fraction of good labels, which is 0.5 when there are no labels at all.
    """
    valid_labels = labels.where("quality IN (0, 1)").selectExpr(
        "doc_id", "quality = 1 AS label"
    )
    prior_log_odds = _log_odds(
        *valid_labels.selectExpr("count_if(label)", "count_if(NOT label)").first()
    )
    with Workspace() as workspace:
        sample = workspace.materialize(
            stratified_sample(docs, valid_labels, max_rows), "quality-sample"
        )
        examples = sample.withColumn(
            "fold", expr(f"pmod(xxhash64(text), {CALIBRATION_FOLDS})")
        )
        chunks = _sample_chunks(examples, chunks_per_dictionary)
        fold_dfs = (
            _evaluate_fold(examples, chunks, dictionary_bytes, fold)
            for fold in range(CALIBRATION_FOLDS)
        )
        out_of_fold_rows = reduce(DataFrame.union, fold_dfs).collect()

    dictionaries = _build_dictionaries(chunks, dictionary_bytes)
    label, n_bytes, saving = (
        np.array(sorted(out_of_fold_rows), np.int64).reshape(-1, 3).T
    )
    is_good = label == 1
    if is_good.all() or not is_good.any():
        return QualityClassifier(dictionaries, 0.0, 0.0, prior_log_odds)
    good_fraction = _sigmoid(prior_log_odds)
    weights = np.where(
        is_good, good_fraction / is_good.sum(), (1 - good_fraction) / (~is_good).sum()
    )
    median_saving = float(
        np.quantile(saving / n_bytes, 0.5, weights=weights, method="inverted_cdf")
    )
    scores = _smoothed_saving_per_byte(saving, n_bytes, median_saving)
    if np.median(scores[~is_good]) < 0 < median_saving:
        # With smoothed labels, correctly classified outliers would flatten the curve near the decision boundary.
        scores = scores.clip(0, median_saving)
    slope, intercept = fit_platt_scaling(scores, is_good)
    prior_correction = prior_log_odds - _log_odds(is_good.sum(), (~is_good).sum())
    return QualityClassifier(
        dictionaries, median_saving, slope, intercept + prior_correction
    )


def score_quality(
    docs: DataFrame, model: QualityClassifier, threshold: float = 0.3
) -> DataFrame:
    """Add a quality ``score`` column and a ``predicted`` column that is 1 if ``score >= threshold``, else 0.

    The score depends only on the full ``text``, so duplicate rows get the same score and no shuffle is needed. A null
    or empty text carries no signal and gets the score of the median labelled text. Existing ``score`` and
    ``predicted`` columns are overwritten; all other columns pass through.
    """
    score = model.score("text")
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def filter_by_quality(
    docs: DataFrame, model: QualityClassifier, threshold: float = 0.3
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, without adding columns."""
    return docs.where(model.score("text") >= threshold)
