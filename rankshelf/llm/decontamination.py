"""Detect and remove training documents that contain benchmark text, using ``rankshelf.llm.phrase_index``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rankshelf.functions.expressions import named_exprs
from rankshelf.llm.phrase_index import build_index, search_index
from rankshelf.llm.tables import exclude_doc_ids
from rankshelf.sources.scratch import Workspace, materialize


def summarize_matches(index: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` per indexed document.

    ``n_hit`` counts the words covered by at least one match. ``spans`` holds each match's ``start``, ``end`` and
    ``item_id``, and ``item_ids`` holds the sorted distinct item ids. A match with a null item id counts towards
    ``n_hit`` but is omitted from ``item_ids``.
    """
    doc_key = ["segment", "doc_no"]
    preceding = "PARTITION BY segment, doc_no ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    coverage = matches.withColumn(
        "n_fresh",
        expr(f"greatest(end - greatest(start, max(end) OVER ({preceding})), 0)"),
    )
    match_stats = coverage.groupBy(*doc_key).agg(
        *named_exprs(
            n_hit="sum(n_fresh)",
            item_ids="sort_array(collect_set(item_id))",
            spans="sort_array(collect_set(struct(start, end, item_id)))",
        )
    )
    docs = index.where("term = ''").select(*doc_key, "doc_id", "n_words")
    return docs.join(match_stats, doc_key, "left").selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(spans, array()) AS spans",
        "n_hit IS NOT NULL AS contaminated",
    )


def contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Index ``docs``, search for every ``window``-word n-gram of each benchmark item, and apply ``summarize_matches``.

    Items shorter than ``window`` are searched as a single phrase, and items with no words are skipped. Returns one row
    per row of ``docs``, including duplicates and null ids. Null text is treated as empty. An empty benchmark flags no
    documents. Columns other than ``doc_id``, ``item_id`` and ``text`` are ignored.
    """
    with Workspace() as workspace:
        index = workspace.materialize(build_index(docs), "phrase-index")
        return materialize(
            summarize_matches(index, search_index(index, benchmark, window, slop)),
            "contamination",
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop rows whose ``doc_id`` has a benchmark match, leaving the rest unchanged. Null ids are treated as equal."""
    with Workspace() as workspace:
        index = workspace.materialize(build_index(docs), "phrase-index")
        return exclude_doc_ids(
            docs,
            search_index(index, benchmark, window, slop).select("doc_id").distinct(),
        )
