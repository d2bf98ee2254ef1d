"""End-to-end pipeline tests: each stage filters out its invalid documents, and clean documents are packed."""

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, create_df, sort_rows, generate_text

SCHEMAS = {
    "documents": "doc_id long, text string, lang string",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
}


def run_pipeline(spark, data_dir, **tables):
    for name, schema in SCHEMAS.items():
        create_df(spark, tables.get(name, []), schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return corpus_pipeline.run(spark, str(data_dir))


def test_drops_invalid_documents_and_packs_clean_documents(
    spark, tmp_path, library_ids
):
    # Synthetic data: clean text, uppercase spam, and a benchmark item.
    clean_docs = {seed: generate_text(seed, 300) for seed in range(60)} | {
        60: generate_text(60, 5000)
    }
    spam_docs = {
        seed: generate_text(seed, 300).upper().replace(" ", "!! ")
        for seed in range(100, 130)
    }
    benchmark_text = generate_text(500, 15)
    invalid_docs = {
        200: None,
        201: "",
        202: clean_docs[1],
        203: clean_docs[2] + " the end",
        204: f"{generate_text(204, 200)} {benchmark_text}",
    }
    rows = [
        (doc_id, text, "aa")
        for doc_id, text in (clean_docs | spam_docs | invalid_docs).items()
    ]
    labels = [(doc_id, int(doc_id in clean_docs)) for doc_id in clean_docs | spam_docs]
    packed_df = run_pipeline(
        spark,
        tmp_path,
        documents=rows + rows[:1],
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )
    lengths = dict(packed_df.groupBy("doc_id").sum("length").collect())
    assert lengths == {
        doc_id: len(library_ids(text)) + 1 for doc_id, text in clean_docs.items()
    }


def test_without_training_data_drops_only_duplicates_and_texts_without_letters(
    spark, tmp_path
):
    packed_df = run_pipeline(
        spark,
        tmp_path,
        documents=EDGE_CASE_ROWS,
        labels=[(1, None), (None, 1)],
        benchmark=[(None, None)],
    )
    retained_ids = packed_df.where("piece = 0").select("doc_id").collect()
    assert sort_rows(retained_ids) == sort_rows(zip([-12, 5, 6, 7, 8, 10, None]))


def test_empty_tables(spark, tmp_path):
    assert run_pipeline(spark, tmp_path).collect() == []
