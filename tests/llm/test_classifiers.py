"""Tests for the language and quality classifiers: numerical correctness, held-out accuracy and edge cases."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from rankshelf.llm.language_id import (
    NgramHasher,
    identify_languages,
    filter_by_language,
    fit_nystrom_ridge,
    train_language_identifier,
)
from rankshelf.llm.quality import (
    filter_by_quality,
    fit_platt_scaling,
    score_quality,
    train_quality_classifier,
)
from rankshelf.llm.queries import document_languages, document_quality
from rankshelf.llm.tables import stratified_sample
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_df,
    sort_rows,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_stratified_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs_df = spark.range(1000).selectExpr(
        "id AS doc_id", "string(id) AS text", "IF(id < 50, 'rare', 'usual') AS label"
    )
    sample = sort_rows(stratified_sample(docs_df, docs_df, 60).collect())
    assert (
        len(sample) == 60 and 20 <= sum(label == "rare" for *_, label in sample) <= 40
    )
    assert (
        sort_rows(stratified_sample(docs_df.repartition(3), docs_df, 60).collect())
        == sample
    )


def test_kernel_counts_shared_ngrams():
    texts = ["The cat, the HAT", "", "that Çat", generate_text(1, 15_000, "ab c")]
    padded = [f"   {text.lower().replace(',', ' ')}   ".encode() for text in texts]
    ngrams = [
        {text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)}
        for text in padded
    ]
    (presence,) = NgramHasher(longest=3, bits=20).presence(pa.array(texts))
    assert (presence.astype(np.float32) @ presence.T).tolist() == [
        [len(a & b) for b in ngrams] for a in ngrams
    ]


def test_nystrom_ridge_is_exact_when_all_rows_are_landmarks():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(12, 30))
    targets = rng.normal(size=(12, 2))
    kernel = features @ features.T
    expected = np.linalg.solve(kernel + 0.5 * np.eye(12), targets)
    assert fit_nystrom_ridge(kernel, kernel, targets, 0.5) == pytest.approx(expected)


def test_language_id_accuracy_on_held_out_documents(spark, medium):
    labels_df = spark.read.parquet(f"{medium}/documents.parquet").select(
        "doc_id", "lang"
    )
    held_out_df = (
        document_languages(spark, medium).where("held_out").join(labels_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97


def test_language_id_handles_edge_cases(spark, odd_docs, no_docs):
    rows = [(seed, generate_text(seed, 50), "aa") for seed in range(20)]
    rows += [
        (seed, generate_text(seed, 50, "qué zo ñu ka wy"), "bb")
        for seed in range(20, 40)
    ]
    rows += [
        (doc_id, text, None) for doc_id, text in EDGE_CASE_ROWS if doc_id is None
    ] + [(50, None, "cc"), rows[0]]
    model = train_language_identifier(
        create_df(spark, rows, "doc_id long, text string, lang string")
    )
    assert model.languages == ["aa", "bb"]

    predictions = identify_languages(odd_docs, model).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 and row.label == "extra" for row in predictions
    )
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {2, 3, 4, 9}
    assert {row.lang_pred for row in predictions if row.doc_id in (1, 7, 10, None)} == {
        "aa"
    }
    multilingual_df = documents(
        spark,
        [
            (1, generate_text(99, 30)),
            (2, "kazo ñuwy qué zoka"),
            (3, "日本語のテキストです"),
            (4, None),
        ],
    )
    assert {
        row.doc_id for row in filter_by_language(multilingual_df, model).collect()
    } == {1, 2}
    assert [
        row.doc_id
        for row in filter_by_language(multilingual_df, model, ["bb"]).collect()
    ] == [2]
    assert identify_languages(no_docs, model).collect() == []


def test_language_id_without_training_labels(odd_docs):
    model = train_language_identifier(
        odd_docs.withColumn("lang", lit(None).cast("string"))
    )
    assert {
        (row.lang_pred, row.score)
        for row in identify_languages(odd_docs, model).collect()
    } == {("und", 0)}
    assert filter_by_language(odd_docs, model).count() == len(EDGE_CASE_ROWS) - 4


def test_platt_scaling_recovers_logistic_curve_and_handles_perfect_separation():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=50_000)
    is_positive = rng.random(50_000) < 1 / (1 + np.exp(1 - 3 * scores))
    assert fit_platt_scaling(scores, is_positive) == pytest.approx((3, -1), abs=0.1)
    assert np.isfinite(fit_platt_scaling(scores, scores > 0)).all()
    assert fit_platt_scaling(np.zeros(4), np.arange(4) < 2) == pytest.approx((0, 0))


def test_quality_classifier_recall_on_held_out_documents(spark, medium):
    labels_df = spark.read.parquet(f"{medium}/labels.parquet")
    held_out_df = (
        document_quality(spark, medium).where("held_out").join(labels_df, "doc_id")
    )
    recalls = dict(
        held_out_df.groupBy("quality")
        .agg(expr("avg(int(quality = predicted))"))
        .collect()
    )
    assert recalls[1] > 0.97 and recalls[0] > 0.8


def test_quality_classifier_handles_edge_cases(spark, odd_docs, no_docs):
    # Synthetic spam is the same generated text in uppercase with exclamation marks.
    rows = [
        (
            seed,
            (
                generate_text(seed, 80)
                if seed % 4
                else generate_text(seed, 80).upper().replace(" ", "!! ")
            ),
        )
        for seed in range(80)
    ]
    labels = [(seed, int(seed % 4 > 0)) for seed in range(80)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (3, 7),
        (999, 0),
    ]
    docs_df = documents(spark, rows)
    model = train_quality_classifier(docs_df, create_df(spark, labels, LABEL_SCHEMA))
    assert {row.doc_id % 4 for row in filter_by_quality(docs_df, model).collect()} == {
        1,
        2,
        3,
    }

    predictions = score_quality(odd_docs, model).collect()
    scores = {row.doc_id: row.score for row in predictions}
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        row.predicted == (0.3 <= row.score <= 1) for row in predictions
    )
    assert (
        scores[2] == scores[3]
        and scores[1] == scores[-12]
        and min(scores[1], scores[7], scores[None]) > 0.5
    )
    assert score_quality(no_docs, model).collect() == []


@pytest.mark.parametrize("labels, share", [([], 0.5), ([(1, 1), (5, 1), (7, 1)], 0.8)])
def test_quality_score_is_constant_when_a_class_is_missing(
    spark, odd_docs, labels, share
):
    model = train_quality_classifier(odd_docs, create_df(spark, labels, LABEL_SCHEMA))
    assert [
        row.score for row in score_quality(odd_docs, model).collect()
    ] == pytest.approx([share] * len(EDGE_CASE_ROWS))
