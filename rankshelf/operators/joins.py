"""Joins that handle data skew from hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def skew_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``rows`` to ``lookup`` so that a hot key in ``rows`` can always be split across tasks.

    Adaptive query execution (AQE) splits a skewed join partition only if both inputs come directly from a shuffle and
    nothing downstream reuses the join's partitioning. Aggregating by the join key, either on the lookup side just
    before the join or right after it, silently disables this. Adding a flag derived from the key to the join keys gives
    the join its own partitioning, so it can always be split. The flag is nearly constant, so it adds almost nothing to
    a compressed shuffle. Spark still broadcasts a side that is small enough.

    Hot keys in ``lookup`` can be split only in an inner join. The join keys must have the same names and types on
    both sides.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_flag = expr(f"xxhash64({', '.join(join_keys)}) = 0")
    left, right = (df.withColumn("_key_flag", key_flag) for df in (rows, lookup))
    return left.join(right, [*join_keys, "_key_flag"], how).drop("_key_flag")


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into ``spark.sql.shuffle.partitions`` partitions before a step that multiplies rows.

    AQE coalesces partitions based on input size, which would leave such a step with too few tasks.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def tiled_join(
    rows: DataFrame, others: DataFrame, on: str, size: str, tile: int
) -> DataFrame:
    """Run a salted many-to-many inner join, matching each row of ``others`` to about ``tile`` of ``rows`` per task.

    AQE detects skew from input size, so it misses keys with a small input but a huge join output. Both sides must have
    the column named by ``size``, holding the number of ``rows`` with that key or an upper bound on it.
    """
    n_tiles = f"(({size} - 1) DIV {int(tile)} + 1)"
    left = rows.withColumn("_tile", expr(f"pmod(xxhash64(*), {n_tiles})")).drop(size)
    right = others.withColumn(
        "_tile", expr(f"explode(sequence(0L, {n_tiles} - 1))")
    ).drop(size)
    return (
        repartition_for_fanout(left, on, "_tile")
        .join(repartition_for_fanout(right, on, "_tile"), [on, "_tile"])
        .drop("_tile")
    )
