"""Exact top-k inner product search using norm buckets (LEMP; Teflioudi, Gemulla and Mykytiuk, 2015).

To beat a query's k-th best score, a vector needs a cosine similarity of at least that score divided by the product of
the query norm and the maximum norm in its bucket. If this local threshold exceeds 1, the whole bucket is pruned.
Otherwise vectors are pruned either by norm or by their direction in the query's largest coordinates, whichever is
cheaper. Inner products are computed exactly for the remaining candidates.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    element_at,
    expr,
    floor,
    forall,
    get,
    lit,
    pmod,
    size,
    transform,
    when,
    xxhash64,
)

from rankshelf.functions.expressions import named_exprs
from rankshelf.llm.batches import Ragged, lengths_to_offsets, concat_ranges
from rankshelf.operators.joins import repartition_for_fanout
from rankshelf.operators.ranking import first_per_key, top_k
from rankshelf.sources.scratch import materialize

BANDS_PER_DOUBLING = 16
BUCKET_ROWS = 512
FOCUS_COORDINATES = 3
# Below this cosine, a coordinate's feasible range covers nearly every vector, so coordinate pruning is not worthwhile.
MIN_COORDINATE_COSINE = 0.5
# Approximate cost of verifying one pair by random access, relative to one pair in a matrix multiplication.
RANDOM_ACCESS_COST = 8
EPSILON = 1e-6
NO_SCORE = np.iinfo(np.int64).min

ScoredPairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Map each component ``x`` to ``floor(scale * x)``. Return null for a null vector or null/non-finite component."""
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


class Vectors:
    """A batch of integer vectors with their ids, norms and unit directions."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids = ids
        self.rows = rows
        self.floats = rows.astype(np.float64)
        self.norms = np.linalg.norm(self.floats, axis=1)
        self.directions = self.floats / np.maximum(self.norms, 1)[:, None]

    def take(self, indices: np.ndarray) -> "Vectors":
        """Return the vectors at ``indices``."""
        return Vectors(self.ids[indices], self.rows[indices])


def _compute_inner_products(
    queries: Vectors, query_indices: np.ndarray, bucket: Vectors, n_rows: int
) -> np.ndarray:
    """Compute inner products, preferring doubles: they are faster than integers and exact for sums below 2 ** 53."""
    if queries.norms[query_indices].max() * bucket.norms[0] < 2**52:
        return (queries.floats[query_indices] @ bucket.floats[:n_rows].T).astype(
            np.int64
        )
    return queries.rows[query_indices] @ bucket.rows[:n_rows].T


class ShardSearch:
    """Running top ``k`` for a block of queries over the buckets scanned so far, seeded with score ``thresholds``."""

    def __init__(
        self, queries: Vectors, thresholds: np.ndarray, k: int, skip_own_id: bool
    ):
        self._queries = queries
        self._floors = thresholds.copy()
        self._k = k
        self._skip_own_id = skip_own_id
        self._focus = np.argsort(-np.abs(queries.rows), axis=1)[:, :FOCUS_COORDINATES]
        self.best: ScoredPairs = (np.empty(0, np.int64),) * 3
        self.n_verified = {"length": 0, "coordinates": 0}

    def scan(self, items: Vectors) -> None:
        """Search ``items`` in descending norm order, since large norms raise the score thresholds fastest."""
        if self._queries.norms.max() * items.norms.max() >= 2**63 * (1 - EPSILON):
            raise OverflowError(
                "These vectors are so long that their inner products may not fit 64 bits"
            )
        order = np.lexsort((items.ids, -items.norms))
        for start in range(0, len(order), BUCKET_ROWS):
            bucket = items.take(order[start : start + BUCKET_ROWS])
            for query, row, score in self._candidates(bucket):
                self._keep_best(query, bucket.ids[row], score)

    def _candidates(self, bucket: Vectors) -> Iterator[ScoredPairs]:
        min_norm = (
            self._floors.clip(0) / np.maximum(self._queries.norms, 1) * (1 - EPSILON)
        )
        min_cosine = min_norm / max(bucket.norms[0], 1)
        n_candidates = np.searchsorted(-bucket.norms, -min_norm, "right")
        selective_queries = np.flatnonzero(
            (n_candidates > 0) & (min_cosine >= MIN_COORDINATE_COSINE)
        )
        if len(selective_queries):
            handled_queries, pairs = self._by_coordinates(
                bucket,
                selective_queries,
                min_cosine[selective_queries],
                n_candidates[selective_queries] // RANDOM_ACCESS_COST,
            )
            n_candidates[handled_queries] = 0
            yield pairs
        if n_candidates.any():
            yield self._by_length(
                bucket, np.flatnonzero(n_candidates), n_candidates.max()
            )

    def _by_length(
        self, bucket: Vectors, query_indices: np.ndarray, n_rows: int
    ) -> ScoredPairs:
        scores = _compute_inner_products(self._queries, query_indices, bucket, n_rows)
        self.n_verified["length"] += scores.size
        if self._skip_own_id:
            scores[self._queries.ids[query_indices, None] == bucket.ids[:n_rows]] = (
                NO_SCORE
            )
        thresholds = self._floors[query_indices]
        if n_rows > self._k:
            is_unset = thresholds == NO_SCORE
            thresholds[is_unset] = np.partition(scores[is_unset], -self._k, axis=1)[
                :, -self._k
            ]
        query, row = np.nonzero(scores >= thresholds[:, None])
        return query_indices[query], row, scores[query, row]

    def _by_coordinates(
        self,
        bucket: Vectors,
        query_indices: np.ndarray,
        min_cosine: np.ndarray,
        max_candidates: np.ndarray,
    ) -> tuple[np.ndarray, ScoredPairs]:
        """Return the queries that some coordinate prunes to at most ``max_candidates`` vectors, and their scored pairs.

        If a vector is within a given angle of the query, their angles to any axis differ by at most that angle.
        """
        focus_coords = self._focus[query_indices]
        axis_angles = np.arccos(
            np.take_along_axis(
                self._queries.directions[query_indices], focus_coords, 1
            ).clip(-1, 1)
        )
        max_angle = np.arccos(min_cosine.clip(max=1))[:, None] + EPSILON
        low = np.cos((axis_angles + max_angle).clip(max=np.pi)) - EPSILON
        high = np.cos((axis_angles - max_angle).clip(0)) + EPSILON

        # Concatenate one sorted list per coordinate; an offset of 4 per coordinate keeps the result globally sorted.
        order = np.argsort(bucket.directions, axis=0)
        sorted_values = (
            np.take_along_axis(bucket.directions, order, 0)
            + 4 * np.arange(order.shape[1])
        ).T.ravel()
        starts = np.searchsorted(sorted_values, low + 4 * focus_coords)
        ends = np.searchsorted(sorted_values, high + 4 * focus_coords, "right")
        narrowest = np.arange(len(query_indices)), (ends - starts).argmin(axis=1)
        starts, n_rows = starts[narrowest], (ends - starts)[narrowest]
        eligible = np.flatnonzero(n_rows <= max_candidates)

        local_query = np.repeat(eligible, n_rows[eligible])
        row = order.T.ravel()[concat_ranges(starts[eligible], n_rows[eligible])]
        values = bucket.directions[row[:, None], focus_coords[local_query]]
        is_feasible = (
            (values >= low[local_query]) & (values <= high[local_query])
        ).all(axis=1)
        query = query_indices[local_query[is_feasible]]
        row = row[is_feasible]
        self.n_verified["coordinates"] += len(row)
        return query_indices[eligible], (
            query,
            row,
            np.vecdot(self._queries.rows[query], bucket.rows[row]),
        )

    def _keep_best(
        self, query: np.ndarray, item: np.ndarray, score: np.ndarray
    ) -> None:
        is_eligible = score >= self._floors[query]
        if self._skip_own_id:
            is_eligible &= self._queries.ids[query] != item
        query, item, score = (
            np.append(current, new[is_eligible])
            for current, new in zip(self.best, (query, item, score))
        )
        order = np.lexsort((item, -score, query))
        query, item, score = query[order], item[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query) + 1
        self._floors[query[rank == self._k]] = score[rank == self._k]
        self.best = tuple(column[rank <= self._k] for column in (query, item, score))


def _tables_to_vectors(*tables: pa.Table) -> Iterator[Vectors]:
    columns = [Ragged.from_arrow(table["vector"].combine_chunks()) for table in tables]
    n_dims = max(column.lengths.max(initial=1) for column in columns)
    for table, column in zip(tables, columns):
        rows = np.zeros((len(table), n_dims), np.int64)
        rows[np.arange(n_dims) < column.lengths[:, None]] = column.values
        yield Vectors(table["vec_id"].to_numpy(), rows)


def _search_tile(
    k: int, skip_own_id: bool, query_rows: pa.Table, item_rows: pa.Table
) -> pa.Table:
    query_id = item = score = np.empty(0, np.int64)
    if len(query_rows) and len(item_rows):
        queries, items = _tables_to_vectors(query_rows, item_rows)
        search = ShardSearch(
            queries, query_rows["floor"].fill_null(NO_SCORE).to_numpy(), k, skip_own_id
        )
        search.scan(items)
        query, item, score = search.best
        query_id = queries.ids[query]
    return pa.table({"query_id": query_id, "vec_id": item, "score": score})


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    valid = typed.where(
        "vec_id IS NOT NULL AND size(array_compact(vector)) = size(vector) AND vector IS NOT NULL"
    )
    return valid.withColumn(
        "norm", expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))")
    )


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    skip_own_id: bool = False,
    queries_per_block: int = 4096,
    items_per_shard: int = 16384,
) -> DataFrame:
    """Return each query's top ``k`` items by inner product: ``query_id``, ``rank`` (1-based), ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and the integer array ``vector``; see ``quantize``. Items are sharded by descending
    norm, and each task searches one shard for one block of queries. The first shard sets a score threshold per query,
    and the query is then routed only to shards whose norms are large enough to reach that threshold.

    Ties are broken by the smaller ``vec_id``. Rows with a null id, vector or component are dropped. Shorter vectors
    are zero-padded. Duplicate items are kept, while queries are deduplicated by id, keeping the vector that sorts
    first. Other columns are ignored. The result is empty if either input is empty.
    """
    band = expr(f"floor(log2(greatest(norm, 0.5)) * {BANDS_PER_DOUBLING})")
    banded_items = _prepare_vectors(items).withColumn("band", band)
    # Norms of integer vectors span fewer than 100 powers of two, which bounds the number of bands collected.
    band_stats = sorted(
        banded_items.groupBy("band")
        .agg(*named_exprs(size="count(*)", longest="max(norm)"))
        .collect(),
        reverse=True,
    )
    band_keys, band_sizes, max_norms = map(list, zip(*band_stats or [(0, 1, 0.0)]))
    offsets = lit(lengths_to_offsets(np.array(band_sizes)).tolist())
    band_index = array_position(lit(band_keys), col("band")).cast("int")
    position = element_at(offsets, band_index) + pmod(
        xxhash64("vec_id"), element_at(lit(band_sizes), band_index)
    )
    sharded_items = banded_items.select(
        "vec_id", "vector", floor(position / items_per_shard).alias("shard")
    )

    unique_queries = first_per_key(_prepare_vectors(queries), ["vec_id"], ["vector"])
    n_blocks = max(-(-unique_queries.count() // queries_per_block), 1)
    query_blocks = unique_queries.withColumn(
        "block", expr(f"pmod(xxhash64(vec_id), {n_blocks})")
    )
    search_tile = partial(_search_tile, k, skip_own_id)

    def search_shards(tiled_queries: DataFrame, shards: DataFrame) -> DataFrame:
        tiled_items = shards.withColumn(
            "block", expr(f"explode(sequence(0L, {n_blocks - 1}))")
        )
        sides = (
            tiled_queries.select("block", "shard", "vec_id", "vector", "floor"),
            tiled_items,
        )
        left, right = (
            repartition_for_fanout(side, "block", "shard").groupBy("block", "shard")
            for side in sides
        )
        schema = "query_id long, vec_id long, score long"
        return left.cogroup(right).applyInArrow(
            lambda query_rows, item_rows: search_tile(query_rows, item_rows), schema
        )

    initial_queries = query_blocks.selectExpr(
        "*", "0L AS shard", "bigint(NULL) AS floor"
    )
    initial_results = materialize(
        search_shards(initial_queries, sharded_items.where("shard = 0")), "first-shard"
    )
    thresholds = initial_results.groupBy(col("query_id").alias("vec_id")).agg(
        *named_exprs(floor=f"IF(count(*) = {int(k)}, min(score), NULL)")
    )
    min_norm = expr(f"greatest(floor, 0) / greatest(norm, 1) * {1 - EPSILON}D")
    n_candidates = get(
        offsets, size(F.filter(lit(max_norms), lambda norm: norm >= min_norm))
    )
    with_last_shard = query_blocks.join(thresholds, "vec_id", "left").withColumn(
        "last", floor((n_candidates - 1) / items_per_shard)
    )
    remaining_queries = with_last_shard.where("last > 0").withColumn(
        "shard", expr("explode(sequence(1L, last))")
    )
    results = initial_results.unionByName(
        search_shards(remaining_queries, sharded_items.where("shard > 0"))
    )
    ranked = top_k(results, ["query_id"], ["score DESC", "vec_id"], k)
    return ranked.selectExpr("query_id", "int(rank) AS rank", "vec_id", "score")
