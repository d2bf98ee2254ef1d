"""Top-k selection and exact ranking, without sorting an entire group in a single task.

Sort orders are lists of SQL sort expressions, such as ``["helpful DESC", "review_seq"]``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rankshelf.functions.expressions import named_exprs
from rankshelf.operators.joins import skew_join

NUM_SALT_BUCKETS = 1024
BUCKETS_PER_DOUBLING = 1024


def _over_clause(keys: Sequence[str], order_by: Sequence[str]) -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return f"OVER ({partition_clause} ORDER BY {', '.join(order_by)})"


def _top_k_by_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], k: int
) -> DataFrame:
    return df.withColumn(
        "rank", expr(f"row_number() {_over_clause(keys, order_by)}")
    ).where(f"rank <= {int(k)}")


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group (overall if ``keys`` is empty), with a 1-based ``rank``.

    Spark's window group limit keeps only ``k`` rows per group in each task before the shuffle, so a skewed group is
    never shuffled in full. That optimization is disabled for large ``k``, so the rows are then salted and limited
    per salt bucket first.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted = df.withColumn("_salt", expr(f"pmod(xxhash64(*), {NUM_SALT_BUCKETS})"))
        df = _top_k_by_row_number(salted, [*keys, "_salt"], order_by, k).drop(
            "_salt", "rank"
        )
    return _top_k_by_row_number(df, keys, order_by, k).withColumn(
        "rank", expr("CAST(rank AS bigint)")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row of each group according to ``order_by``."""
    return top_k(df, keys, order_by, 1).drop("rank")


def top_k_desc(
    df: DataFrame, sort_col: str, k: int, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` rows with the largest non-null ``sort_col``, with their ``rank``."""
    return top_k(
        df.dropna(subset=[sort_col]), [], [f"`{sort_col}` DESC", *tiebreakers], k
    )


def top_k_asc(
    df: DataFrame, sort_col: str, k: int, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` rows with the smallest non-null ``sort_col``, with their ``rank``."""
    return top_k(df.dropna(subset=[sort_col]), [], [f"`{sort_col}`", *tiebreakers], k)


def compute_rank_counts(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """For each group and distinct numeric value, count the rows equal to it (``n_equal``) and below it (``n_smaller``).

    Both ``rank()`` and average ranks can be derived from these counts. Equal values are aggregated before the shuffle,
    and the distinct values are split into narrow logarithmic buckets. One window runs within each bucket and another
    over the group's bucket totals. There are ``BUCKETS_PER_DOUBLING`` buckets per doubling of the value, regardless of
    the group's row count.
    """
    bucket_keys = [*keys, "_band"]
    signed_log = f"sign({value_col}) * log2(1 + abs(double({value_col})))"
    counts = df.groupBy(*keys, value_col).agg(
        *named_exprs(
            n_equal="count(*)", _band=f"floor({signed_log} * {BUCKETS_PER_DOUBLING})"
        )
    )
    bucketed = counts.where(
        " AND ".join(f"{column} IS NOT NULL" for column in bucket_keys)
    ).repartition(*bucket_keys)
    # Order buckets by their minimum value so that both windows need the same columns and reuse one shuffle.
    bucket_totals = bucketed.groupBy(*bucket_keys).agg(
        *named_exprs(n_rows="sum(n_equal)", lowest=f"min({value_col})")
    )
    offsets = bucket_totals.selectExpr(
        *bucket_keys,
        f"sum(n_rows) {_over_clause(keys, ['lowest'])} - n_rows AS _offset",
    )
    running_counts = bucketed.selectExpr(
        "*",
        f"sum(n_equal) {_over_clause(bucket_keys, [value_col])} - n_equal AS _within",
    )
    return skew_join(running_counts, offsets, bucket_keys).selectExpr(
        *keys, value_col, "n_equal", "_offset + _within AS n_smaller"
    )
