"""Helpers for reading, filtering and sampling the corpus tables in a data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, crc32, expr

from rankshelf.llm.shipping import ship_library
from rankshelf.operators.joins import skew_join
from rankshelf.operators.ranking import first_per_key
from rankshelf.sources.filesystem import Storage
from rankshelf.sources.scratch import broadcast_if_small, save

MIN_BYTES_PER_TASK = 1 << 20
BYTES_PER_ROW_GROUP = 128 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or folder ``<folder>/<name>.parquet`` and ship the library to the executors.

    A table smaller than one row group would be read by one task per file. Processing text costs far more than
    reading it, so such a table is repartitioned across the available cores.
    """
    ship_library(spark.sparkContext)
    path = f"{folder.rstrip('/')}/{name}.parquet"
    df = spark.read.parquet(path)
    n_files = len(df.inputFiles())
    n_cores = spark.sparkContext.defaultParallelism
    if n_files >= n_cores:
        return df
    total_bytes = sum(entry.size for entry in Storage(spark, path).files_under(path))
    n_tasks = min(n_cores, total_bytes // MIN_BYTES_PER_TASK)
    return (
        df.repartition(n_tasks)
        if n_files < n_tasks and total_bytes < BYTES_PER_ROW_GROUP
        else df
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def exclude_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Remove ``ids`` from ``docs`` with a null-safe anti join on ``doc_id``. ``ids`` is evaluated eagerly.

    Texts are shuffled only if there are too many ids to broadcast.
    """
    excluded_ids = broadcast_if_small(
        save(ids.select("doc_id"), "unwanted-ids", n_rows="count(*)")
    )
    return docs.join(
        excluded_ids, docs["doc_id"].eqNullSafe(excluded_ids["doc_id"]), "left_anti"
    )


def stratified_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``doc_id``, ``label`` and ``text``, as balanced as the label counts allow.

    Rows are selected by a hash of ``doc_id`` before any text is read, so the sample does not depend on row order or
    partitioning. Rows missing an id, label or text are dropped, and duplicates are removed.
    """
    valid_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    with_counts = skew_join(
        valid_labels, valid_labels.groupBy("label").count(), "label"
    )
    sort_key = expr("pmod(xxhash64(doc_id, 'sample'), 1000000007) * double(count)")
    sampled_ids = (
        with_counts.orderBy(sort_key, "doc_id", "label")
        .limit(max_rows)
        .select("doc_id", "label")
    )
    sampled_docs = (
        docs.select("doc_id", "text")
        .where("text != ''")
        .join(broadcast(sampled_ids), "doc_id")
    )
    return first_per_key(sampled_docs, ["doc_id", "label"], ["text"])
