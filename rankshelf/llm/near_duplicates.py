"""Group near-duplicate documents using MinHash LSH, verification on full shingle sets, and connected components.

Buckets are never capped or expanded into all their pairs:

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. Each document is compared with one candidate: the document that most often has the smallest id in its buckets. This
   connects almost all of a near-duplicate group at linear cost.
3. A bucket is resolved once all its members are connected. Members of unresolved buckets are split into blocks, and
   each pair of blocks that shares a bucket is compared once, however many buckets they share. A comparison emits fewer
   edges than it has documents. Blocks within a bucket's largest component need not be compared with each other, so a
   very large group with a few outliers also stays linear.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from rankshelf.functions.expressions import named_exprs
from rankshelf.llm.batches import make_text_udf
from rankshelf.llm.components import connected_components
from rankshelf.llm.minhash import MinHasher, Sets
from rankshelf.llm.tables import exclude_doc_ids
from rankshelf.operators.joins import skew_join, repartition_for_fanout
from rankshelf.operators.ranking import first_per_key
from rankshelf.sources.scratch import Workspace, materialize, save

# A document occupies one slot in a block, plus one more per this many shingles.
SHINGLES_PER_SLOT = 512


def _verify_candidates(tiles: DataFrame, hasher: MinHasher) -> DataFrame:
    """Compare each row's ``some`` and ``others`` documents and return verified component edges (``a``, ``b``)."""

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_pairs = zip(
                *(
                    (Sets.from_arrow(group.values) for group in column)
                    for column in batch.columns
                )
            )
            edges = [
                edge
                for left, right in group_pairs
                for edge in hasher.spanning_links(left, right)
            ]
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
            )

    return tiles.select("some", "others").mapInArrow(verify_batches, "a long, b long")


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return each ``doc_id`` that has the same shingle set as a smaller id, with the smallest as ``original``."""
    id_ranges = sketches.groupBy("fingerprint").agg(
        *named_exprs(original="min(doc_id)", last="max(doc_id)")
    )
    duplicates = skew_join(
        sketches.select("doc_id", "fingerprint"),
        id_ranges.where("last > original"),
        "fingerprint",
    )
    return duplicates.where("doc_id > original").select(
        "doc_id", "fingerprint", "original"
    )


def _build_initial_candidates(members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    pair_counts = members.where("doc_id > first").groupBy("doc_id", "first").count()
    pairs = pair_counts.groupBy("doc_id").agg(
        *named_exprs(first="min_by(first, struct(-count, first))")
    )
    singleton_expr = "array(struct(doc_id, doc_id AS component, signature, shingles))"
    with_left = pairs.join(
        shingle_sets.selectExpr("doc_id", f"{singleton_expr} AS some"), "doc_id"
    )
    return skew_join(
        with_left,
        shingle_sets.selectExpr("doc_id AS first", f"{singleton_expr} AS others"),
        "first",
    )


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, with their ``component`` and the bucket's ``largest`` component."""
    parents = components.selectExpr("node AS doc_id", "parent")
    labelled = members.join(parents, "doc_id", "left").selectExpr(
        "bucket", "doc_id", "n_shingles", "coalesce(parent, doc_id) AS component"
    )
    counts = labelled.groupBy("bucket", "component").count().groupBy("bucket")
    buckets = counts.agg(
        *named_exprs(
            n="count(*)",
            size="sum(count)",
            largest="min(struct(-count, component)).component",
        )
    )
    return skew_join(labelled, buckets.where("n > 1").drop("n"), "bucket")


def _assign_blocks(unresolved: DataFrame, slots_per_block: int) -> DataFrame:
    """Assign each document a ``block``. Any assignment is correct; this one co-locates documents that share buckets."""
    docs = unresolved.groupBy("doc_id", "component").agg(
        *named_exprs(
            home="max(struct(size, largest)).largest",
            places=f"1 + max(n_shingles) DIV {SHINGLES_PER_SLOT}",
        )
    )
    flagged = docs.withColumn("is_guest", expr("component != home"))
    counts = flagged.groupBy("home", "is_guest").agg(
        *named_exprs(n_blocks=f"ceil(sum(places) / {int(slots_per_block)})")
    )
    block_expr = "xxhash64(home, is_guest, pmod(xxhash64(doc_id), n_blocks)) AS block"
    return skew_join(flagged, counts, ["home", "is_guest"]).selectExpr(
        "doc_id", "component", block_expr
    )


def _build_block_pairs(
    unresolved: DataFrame, blocks: DataFrame, shingle_sets: DataFrame
) -> DataFrame:
    """Build block pairs covering every pair of documents that share a bucket but are in different components."""
    assigned = unresolved.join(blocks.drop("component"), "doc_id")
    bucket_blocks = assigned.groupBy("bucket", "block").agg(
        *named_exprs(has_stragglers="bool_or(component != largest)")
    )
    pairs = skew_join(
        bucket_blocks.where("has_stragglers"),
        bucket_blocks.selectExpr("bucket", "block AS other"),
        "bucket",
    )
    unique_pairs = pairs.selectExpr(
        "least(block, other) AS block", "greatest(block, other) AS other"
    ).distinct()
    collect_expr = (
        "sort_array(collect_list(struct(doc_id, component, signature, shingles)))"
    )
    block_docs = (
        shingle_sets.join(blocks, "doc_id")
        .groupBy("block")
        .agg(*named_exprs(some=collect_expr))
    )
    with_left = skew_join(unique_pairs, block_docs, "block")
    return repartition_for_fanout(
        skew_join(with_left, block_docs.toDF("other", "others"), "other"),
        "block",
        "other",
    )


def find_near_duplicate_groups(
    docs: DataFrame, hasher: MinHasher = MinHasher(), slots_per_block: int = 512
) -> DataFrame:
    """Group documents by their full ``text``; return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    ``component_id`` is the smallest id in the connected component, and ``kept`` flags the document with that id. The
    similarity threshold is inclusive. The result does not depend on ``slots_per_block``.

    Text that is null or has no words matches nothing. Rows with a null id also match nothing, and are kept with a null
    component. Rows that share an id are treated as one document with the union of their edges, but each gets an output
    row. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    sketch_udf = make_text_udf(
        hasher.sketch, "n_shingles long, fingerprint binary, buckets array<long>"
    )
    shingle_udf = make_text_udf(hasher.describe, "signature binary, shingles binary")
    verify = partial(_verify_candidates, hasher=hasher)
    with Workspace() as workspace:
        sketches = workspace.materialize(
            texts.withColumn("text", sketch_udf("text")).select("doc_id", "text.*"),
            "sketches",
        )
        valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
        exact_duplicates = workspace.lookup(
            _find_exact_duplicates(valid_sketches), "copies"
        )
        deduplicated = valid_sketches.join(
            exact_duplicates, ["doc_id", "fingerprint"], "left_anti"
        )
        doc_buckets = deduplicated.selectExpr(
            "doc_id", "n_shingles", "explode(buckets) AS bucket"
        )
        bucket_sizes = doc_buckets.groupBy("bucket").agg(
            *named_exprs(first="min(doc_id)", size="count(*)")
        )
        shared_buckets = workspace.lookup(
            bucket_sizes.where("size > 1").drop("size"), "shared-buckets"
        )
        members = workspace.materialize(
            skew_join(doc_buckets, shared_buckets, "bucket"), "bucket-members"
        )
        candidates = texts.join(
            workspace.lookup(members.select("doc_id").distinct(), "candidates"),
            "doc_id",
            "left_semi",
        )
        sets = workspace.materialize(
            candidates.withColumn("text", shingle_udf("text")).select(
                "doc_id", "text.*"
            ),
            "sets",
        )

        initial_components = workspace.hold(
            connected_components(verify(_build_initial_candidates(members, sets)))
        ).rows
        unresolved = workspace.materialize(
            _find_unresolved_members(members, initial_components), "unfinished-buckets"
        )
        blocks = workspace.materialize(
            _assign_blocks(unresolved, slots_per_block), "blocks"
        )
        known_edges = initial_components.union(
            exact_duplicates.select("doc_id", "original")
        )
        edges = verify(_build_block_pairs(unresolved, blocks, sets)).union(known_edges)
        parents = workspace.hold(connected_components(edges)).rows.withColumnRenamed(
            "node", "doc_id"
        )
        groups = sketches.join(parents, "doc_id", "left").selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(parent, doc_id) AS component_id",
            "parent IS NULL AS kept",
        )
        return materialize(groups, "near-duplicates")


def drop_near_duplicates(docs: DataFrame, hasher: MinHasher = MinHasher()) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each near-duplicate group unchanged.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id or no words are all kept.
    """
    groups = find_near_duplicate_groups(docs, hasher).where("doc_id IS NOT NULL")
    duplicate_counts = (
        groups.groupBy("doc_id", "kept").count().where("NOT kept OR count > 1")
    )
    duplicate_ids = save(duplicate_counts, "duplicate-ids", n_repeated="count_if(kept)")
    unique_docs = exclude_doc_ids(docs, duplicate_ids.rows)
    if not duplicate_ids.totals["n_repeated"]:
        return unique_docs
    struct_rows = docs.select("doc_id", "text", struct("*").alias("row"))
    repeated_id_rows = struct_rows.join(
        duplicate_ids.rows.where("kept"), "doc_id", "left_semi"
    )
    return unique_docs.union(
        first_per_key(repeated_id_rows, ["doc_id"], ["text"]).select("row.*")
    )
