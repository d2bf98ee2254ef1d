"""Customer segmentation with k-means.

Each iteration is one aggregation over all customers and updates several initializations at once. Coordinates are
summed as integer millionths, so the result does not depend on how the data is partitioned.
"""

import math
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankshelf.functions.expressions import to_micros_sql, named_exprs
from rankshelf.functions.rules import HAS_VALID_RATING, IS_NON_GUEST
from rankshelf.sources.scratch import Workspace, save

FEATURE_EXPRS = {
    "activity": "ln(n_reviews)",
    "generosity": "mean_rating",
    "helpfulness": "log1p(mean_helpful)",
}

NUM_INITIALIZATIONS = 12
# A run has converged when an iteration lowers its sum of squared distances by less than this fraction.
CONVERGENCE_TOLERANCE = 0.003

Centroids = list[tuple[float, ...]]


def reviewer_segments(reviews: DataFrame, k: int = 5) -> DataFrame:
    """Assign each customer a ``segment``, numbered from 0 (least active) to ``k`` - 1 (most active)."""
    customers = (
        reviews.where(f"{HAS_VALID_RATING} AND helpful >= 0 AND {IS_NON_GUEST}")
        .groupBy("customer_id")
        .agg(
            *named_exprs(
                n_reviews="count(*)",
                mean_rating="avg(rating)",
                mean_helpful="avg(helpful)",
            )
        )
    )
    moment_exprs = {
        name: f"struct(round(avg({expr}), 9), round(stddev_pop({expr}), 9))"
        for name, expr in FEATURE_EXPRS.items()
    }
    saved = save(customers, "customers", **moment_exprs)
    scaled_exprs = {
        name: _standardize_sql(expr, *saved.totals[name])
        for name, expr in FEATURE_EXPRS.items()
    }
    points = saved.rows.select("*", *named_exprs(**scaled_exprs))
    with Workspace() as workspace:
        centroids = _fit_kmeans(
            workspace.materialize(
                points.groupBy(*FEATURE_EXPRS).agg(*named_exprs(n="count(*)")), "points"
            ),
            k,
        )
    return _assign_nearest_centroid(points, [sorted(centroids)]).select(
        *customers.columns, "segment"
    )


def _standardize_sql(
    feature_expr: str, mean: float | None, stddev: float | None
) -> str:
    return f"({feature_expr} - {mean!r}D) / {stddev!r}D" if stddev else "0D"


def _array_literal(values) -> str:
    return (
        f"{values!r}D"
        if isinstance(values, float)
        else f"array({', '.join(map(_array_literal, values))})"
    )


def _assign_nearest_centroid(
    points: DataFrame, centroid_sets: list[Centroids]
) -> DataFrame:
    """Return one row per point and run (``seeding``), with the nearest centroid (``segment``) and squared ``distance``."""
    distance_exprs = [
        " + ".join(
            f"pow({name} - centres[{segment}][{axis}], 2)"
            for axis, name in enumerate(FEATURE_EXPRS)
        )
        for segment in range(len(centroid_sets[0]))
    ]
    exploded = points.selectExpr(
        "*", f"posexplode({_array_literal(centroid_sets)}) AS (seeding, centres)"
    )
    return exploded.withColumn(
        "distances", F.expr(f"array({', '.join(distance_exprs)})")
    ).selectExpr(
        "*",
        "array_min(distances) AS distance",
        "array_position(distances, array_min(distances)) - 1 AS segment",
    )


def _fit_kmeans(points: DataFrame, k: int) -> Centroids:
    """Fit at most ``k`` centroids to distinct ``points``, each weighted by its customer count ``n``."""
    sampling_key = F.expr(
        f"-ln((pmod(xxhash64({', '.join(FEATURE_EXPRS)}), 1000000007) + 1) / 1000000008) / n"
    )
    samples = [
        tuple(row)
        for row in points.orderBy(sampling_key, *FEATURE_EXPRS)
        .drop("n")
        .take(k * NUM_INITIALIZATIONS)
    ]
    if len(samples) <= k:
        return samples or [(0.0,) * len(FEATURE_EXPRS)]
    active_runs = [
        (math.inf, samples[start : start + k])
        for start in range(0, len(samples) - k + 1, k)
    ]
    converged_runs = []
    while active_runs:
        previous_runs, active_runs = active_runs, []
        for (previous_cost, _), (cost, centroids) in zip(
            previous_runs, _step(points, [centroids for _, centroids in previous_runs])
        ):
            (
                active_runs
                if cost < previous_cost * (1 - CONVERGENCE_TOLERANCE)
                else converged_runs
            ).append((cost, centroids))
    return min(converged_runs)[1]


def _step(
    points: DataFrame, centroid_sets: list[Centroids]
) -> list[tuple[int, Centroids]]:
    """Run one k-means iteration and return each run's cost and updated centroids. Empty clusters keep their centroid."""
    mean_exprs = {
        name: f"sum(n * {to_micros_sql(name)}) / sum(n) / 1e6" for name in FEATURE_EXPRS
    }
    agg_exprs = named_exprs(cost=f"sum(n * {to_micros_sql('distance')})", **mean_exprs)
    clusters = (
        _assign_nearest_centroid(points, centroid_sets)
        .groupBy("seeding", "segment")
        .agg(*agg_exprs)
    )
    costs = defaultdict(int)
    updated_sets = [list(centroids) for centroids in centroid_sets]
    for run_index, segment, cost, *mean in clusters.collect():
        costs[run_index] += cost
        updated_sets[run_index][segment] = tuple(mean)
    return [
        (costs[run_index], centroids)
        for run_index, centroids in enumerate(updated_sets)
    ]
