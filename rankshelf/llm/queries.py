"""Queries that run each corpus operator on the full tables of a data folder, as functions of ``(spark, folder)``.

Where a result can be expressed in SQL, the constant next to the query is a brute-force DuckDB reference version.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankshelf.llm.decontamination import contamination
from rankshelf.llm.language_id import identify_languages, train_language_identifier
from rankshelf.llm.minhash import MinHasher
from rankshelf.llm.near_duplicates import find_near_duplicate_groups
from rankshelf.llm.packing import pack_documents
from rankshelf.llm.quality import score_quality, train_quality_classifier
from rankshelf.llm.subwords import load_bpe_tokenizer
from rankshelf.llm.tables import in_fold, read_table
from rankshelf.llm.token_counts import count_tokens
from rankshelf.llm.vector_search import quantize, top_inner_products
from rankshelf.llm.warc import assemble_captures, read_warc, write_warc
from rankshelf.llm.word_unigrams import unigram_scores
from rankshelf.operators.joins import skew_join
from rankshelf.sources.scratch import Workspace, materialize, new_scratch_path


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 2,048-token context window."""
    counts_df = count_tokens(
        read_table(spark, folder, "documents"), load_bpe_tokenizer(), limit=2048
    )
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", "over_limit", "n_whole_tokens"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip pages through deduplicated WARC archives, returning payload metadata and each revisit's original."""
    archive_path = new_scratch_path(spark, "archives")
    write_warc(read_table(spark, folder, "pages"), archive_path, min_revisit_bytes=0)
    captures = assemble_captures(
        read_warc(spark, archive_path, with_payloads=False)
    ).selectExpr(
        "bigint(get(metadata, 0).fields['page-id']) AS page_id",
        "content.payload_bytes",
        "content.payload_digest",
        "answer.record_type",
        "content.record_id AS content_id",
        "size(requests) AS n_requests",
    )
    pages = materialize(captures, "archived-pages")
    responses = pages.where("record_type = 'response'").selectExpr(
        "content_id", "page_id AS response_page"
    )
    return skew_join(pages, responses, "content_id", "left").selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "IF(record_type = 'revisit', response_page, NULL) AS refers_to",
        "n_requests",
    )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 neighbors of every 50th embedding by quantized inner product, excluding self-matches."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return top_inner_products(
        vectors.where("vec_id % 50 = 0"), vectors, k=5, skip_own_id=True
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", in_fold(4, 2))
    model = train_language_identifier(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning each piece's placement and a checksum of its token IDs."""
    pieces = pack_documents(
        read_table(spark, folder, "documents"),
        load_bpe_tokenizer(),
        capacity=4096,
        end_id=1,
    )
    return pieces.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is of good quality, holding out a fifth of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(5, 0)
    model = train_quality_classifier(
        docs, read_table(spark, folder, "labels").where(~held_out)
    )
    return score_quality(docs, model, threshold=0.3).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def _tokenize_sql(pattern: str) -> str:
    lowercase_sql = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return f"regexp_extract_all({lowercase_sql}, '{pattern}')"


_TERMS_SQL = _tokenize_sql(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_TERMS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_TERMS_SQL} AS words, least(len(words), 10) AS n FROM benchmark),
windows AS (
    SELECT item_id, n, unnest(list_transform(range(1, len(words) - n + 2), lambda i: words[i:i + n - 1])) AS phrase
    FROM items WHERE n > 0
), runs AS (
    SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS start,
        unnest(list_transform(range(1, len(words) - n + 2), lambda i: words[i:i + n - 1])) AS phrase
    FROM docs, (SELECT DISTINCT n FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + n)) AS place FROM runs JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's number of words covered by benchmark 10-grams, and a digest of the matched item IDs."""
    docs = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    return contamination(docs, benchmark, window=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


_WORDS_SQL = _tokenize_sql(r"[^\x20\x09-\x0D]+")
DUPLICATE_DOCUMENTS_SQL = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(words), 2)), lambda i: words[i:i + 1])) AS pair
    FROM docs WHERE len(words) > 0
), sizes AS (SELECT doc_id, count(pair) AS n_shingles FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (pair) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 80 * (x.n_shingles + y.n_shingles - n)
), reached AS (
    SELECT doc_id, doc_id AS other FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents (two-word shingles, Jaccard similarity >= 0.8) and flag the ones to keep."""
    return find_near_duplicate_groups(
        read_table(spark, folder, "documents"),
        MinHasher(shingle_words=2, threshold=0.8),
    )
