"""As-of joins, validity intervals and sessionization over per-key event histories.

A window over a key's full history would send a hot key to a single task. These operators split time into buckets
(the ``slot`` column), do most of the work per key and bucket, and combine only one or two rows per bucket across the
key's history. Timestamps are ``timestamp_ntz``, and nothing depends on the session time zone.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, spark_partition_id, xxhash64

from rankshelf.functions.expressions import named_exprs
from rankshelf.operators.joins import skew_join
from rankshelf.sources.scratch import broadcast_if_small, materialize, save


def time_bucket(time_col: str, seconds: int) -> Column:
    """Return the index of the bucket of width ``seconds`` that contains ``time_col``."""
    return expr(
        f"({time_col} - TIMESTAMP_NTZ '0001-01-01 00:00:00') DIV INTERVAL '{int(seconds)}' SECOND"
    )


def _assign_range_buckets(df: DataFrame, *order_by: str | Column) -> DataFrame:
    """Add a bucket id ``slot`` that is non-decreasing in ``order_by``. Buckets stay balanced even for bursty data.

    Buckets are range partitions, whose bounds Spark resamples on every evaluation. The result is materialized so that
    all consumers see the same assignment.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("slot", spark_partition_id()),
        "timeline",
    )


def asof_join(
    events: DataFrame,
    changes: DataFrame,
    key: str,
    event_time_col: str,
    change_time_col: str,
) -> DataFrame:
    """Add a ``latest`` struct to each event: the key's last change at or before the event, or null if there is none.

    Keys and timestamps must not be null, and each key must have at most one change per timestamp.
    """
    event_rows = events.selectExpr(
        key, f"{event_time_col} AS time", "true AS is_event", "struct(*) AS event"
    )
    change_rows = changes.selectExpr(
        key, f"{change_time_col} AS time", "false AS is_event", "struct(*) AS change"
    )
    combined = event_rows.unionByName(change_rows, allowMissingColumns=True)
    timeline = _assign_range_buckets(
        combined, key, "time", "is_event", xxhash64("event")
    )

    closing_states = timeline.groupBy(key, "slot").agg(
        *named_exprs(closing="max_by(change, time) FILTER (WHERE NOT is_event)")
    )
    preceding_window = f"PARTITION BY {key} ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    opening_states = closing_states.selectExpr(
        key, "slot", f"last(closing, true) OVER ({preceding_window}) AS opening"
    )
    # Only the first key in a bucket can have rows in an earlier bucket, so this has at most one row per bucket.
    carried_forward = broadcast_if_small(
        save(opening_states.where("opening IS NOT NULL"), "openings", n_rows="count(*)")
    )

    bucket_window = (
        f"PARTITION BY {key}, slot ORDER BY time, is_event ROWS UNBOUNDED PRECEDING"
    )
    matched = timeline.withColumn(
        "recent", expr(f"last(change, true) OVER ({bucket_window})")
    ).where("is_event")
    return matched.join(carried_forward, [key, "slot"], "left").selectExpr(
        "event.*", "coalesce(recent, opening) AS latest"
    )


def build_validity_intervals(
    observations: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Collapse each run of consecutive equal values into one row with ``valid_from``, ``valid_to`` and ``n_rows``.

    Values are compared null-safely. ``valid_to`` is the start of the key's next interval, or null for the last one.
    Each key must have at most one observation per timestamp.
    """
    bucket_window = f"PARTITION BY {key}, slot ORDER BY valid_from"
    bucketed = _assign_range_buckets(
        observations.select(key, time_col, value_col), key, time_col
    ).withColumnRenamed(time_col, "valid_from")
    row_intervals = bucketed.select(
        "*",
        *named_exprs(valid_to=f"lead(valid_from) OVER ({bucket_window})", n_rows="1L"),
    )
    bucket_intervals = _merge_adjacent_periods(row_intervals, key, value_col)

    # Only a bucket's first and last intervals can span buckets. Move them to a shared null bucket per key for merging.
    is_interior = (
        f"lag(valid_from) OVER ({bucket_window}) IS NOT NULL AND valid_to IS NOT NULL"
    )
    rebucketed = bucket_intervals.withColumn(
        "slot", expr(f"IF({is_interior}, slot, NULL)")
    )
    closed_intervals = rebucketed.withColumn(
        "valid_to", expr(f"coalesce(valid_to, lead(valid_from) OVER ({bucket_window}))")
    )
    return _merge_adjacent_periods(closed_intervals, key, value_col).select(
        key, "valid_from", "valid_to", value_col, "n_rows"
    )


def _merge_adjacent_periods(periods: DataFrame, key: str, value_col: str) -> DataFrame:
    """Merge contiguous periods that have the same value, within each key and bucket."""
    bucket_window = f"PARTITION BY {key}, slot ORDER BY valid_from"
    is_continuation = f"lag(valid_to) OVER ({bucket_window}) <=> valid_from AND lag({value_col}) OVER ({bucket_window}) <=> {value_col}"
    flagged = periods.withColumn("goes_on", expr(is_continuation))
    with_run_id = flagged.withColumn(
        "run", expr(f"count_if(NOT goes_on) OVER ({bucket_window})")
    )
    agg_exprs = named_exprs(
        valid_from="min(valid_from)",
        valid_to="max_by(valid_to, valid_from)",
        n_rows="sum(n_rows)",
    )
    return (
        with_run_id.groupBy(key, "slot", "run", value_col).agg(*agg_exprs).drop("run")
    )


def merge_sessions(
    spans: DataFrame, key: str, gap_seconds: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's ``[session_start, session_end]`` spans at most ``gap_seconds`` apart, summing ``sum_cols``.

    A single event is a zero-length span. Spans that start in the same ``gap_seconds``-wide bucket always merge, so
    they are aggregated before the shuffle and a key's window holds at most one row per bucket.
    """
    agg_exprs = named_exprs(
        session_start="min(session_start)",
        session_end="max(session_end)",
        **{name: f"sum({name})" for name in sum_cols},
    )
    buckets = spans.groupBy(
        key, time_bucket("session_start", gap_seconds).alias("slot")
    ).agg(*agg_exprs)
    key_window = f"PARTITION BY {key} ORDER BY slot"
    max_previous_end = f"max(session_end) OVER ({key_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged = buckets.withColumn(
        "opens",
        expr(
            f"session_start > {max_previous_end} + INTERVAL '{int(gap_seconds)}' SECOND"
        ),
    )
    with_session_id = flagged.withColumn(
        "session", expr(f"count_if(opens) OVER ({key_window})")
    )
    return with_session_id.groupBy(key, "session").agg(*agg_exprs).drop("session")
