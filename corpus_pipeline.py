"""Pipeline from raw documents to packed training sequences.

The stages are quality filtering, language filtering, near-duplicate removal, decontamination and sequence packing.

Each stage is a function of ``(spark, docs, sf_dir)``. ``docs`` is the output of the previous stage, and ``sf_dir`` is
the data directory containing the ``labels`` and ``benchmark`` tables. Every stage except the last returns a subset of
``docs`` with all columns unchanged, including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from rankshelf.llm.decontamination import drop_contaminated
from rankshelf.llm.language_id import filter_by_language, train_language_identifier
from rankshelf.llm.minhash import MinHasher
from rankshelf.llm.near_duplicates import drop_near_duplicates
from rankshelf.llm.packing import pack_documents
from rankshelf.llm.quality import filter_by_quality, train_quality_classifier
from rankshelf.llm.subwords import load_bpe_tokenizer
from rankshelf.llm.tables import read_table
from rankshelf.sources.scratch import save


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring below 0.3. Null or empty text gets the median score and is handled by a later stage."""
    return filter_by_quality(
        docs,
        train_quality_classifier(docs, read_table(spark, sf_dir, "labels")),
        threshold=0.3,
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or matches none of the languages in ``lang``."""
    return filter_by_language(docs, train_language_identifier(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words are not deduplicated."""
    return drop_near_duplicates(docs, MinHasher(shingle_words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item. Null text is kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids into 4,096-token sequences, one row per document chunk. Null text yields only the end token."""
    return pack_documents(docs, load_bpe_tokenizer(), capacity=4096)


STAGES = [
    ("quality_classifier", filter_quality),
    ("language_id", filter_language),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on ``documents``, checkpointing each result to Parquet and releasing the previous checkpoint."""
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for name, stage in STAGES:
        checkpoint = save(stage(spark, docs, sf_dir), name)
        if previous_checkpoint:
            previous_checkpoint.release()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs
