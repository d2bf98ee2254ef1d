"""Helpers for reading the feeds as streams and running streaming jobs on them.

Each job stores its tables and checkpoint under one output directory, and resumes from that checkpoint on restart.
Events can arrive arbitrarily late, so there is no event-time watermark and late events are never dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor
from pyspark.sql.streaming import StreamingQuery

from rankshelf.operators.timeline import time_bucket
from rankshelf.schemas import SCHEMAS
from rankshelf.sources.filesystem import Storage
from rankshelf.sources.scratch import save
from rankshelf.sources.versioned import CommitLog

BYTES_PER_BATCH = 16 * 2**30


def read_feed(
    spark: SparkSession,
    feed_name: str,
    input_dir: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read Parquet files arriving in ``input_dir`` as a stream with the ``review_feed`` or ``record_feed`` schema."""
    return (
        spark.readStream.schema(SCHEMAS[feed_name])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(input_dir)
    )


def deduplicate_feed(feed_df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Select ``key`` and ``columns`` from a ``read_feed`` stream and deduplicate by ``key``. State never expires."""
    return feed_df.select(key, *columns).dropDuplicates([key])


def start_foreach_batch(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, str], None],
    output: str,
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_fn(df, source)`` for each micro-batch. Tables use ``source`` to detect replays.

    ``interval`` is the trigger interval, such as ``"1 minute"``. If None, the query processes available data and stops.

    Each batch is materialized first. This runs the stateful operators exactly once, no matter how many times
    ``batch_fn`` reads the rows, and moves the work to the caller's session, since the stream's own session has
    adaptive query execution disabled.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        materialized = save(batch_df, "batch", stream_df.sparkSession)
        try:
            batch_fn(materialized.rows, f"batch {batch_id}")
        finally:
            materialized.release()

    checkpoint_dir = f"{output}/_checkpoint"
    _raise_if_checkpoint_lost(stream_df.sparkSession, output, checkpoint_dir)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(mode).foreachBatch(on_batch).trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint_dir).start()


def _raise_if_checkpoint_lost(
    spark: SparkSession, output: str, checkpoint_dir: str
) -> None:
    storage = Storage(spark, output)
    if storage.exists(checkpoint_dir) or not storage.exists(output):
        return
    for entry in storage.entries(output):
        if (CommitLog(spark, entry.path).head.source or "").startswith("batch "):
            raise FileNotFoundError(
                f"{checkpoint_dir} is missing; starting over would count events in {entry.name} twice"
            )


def replay(
    archive_df: DataFrame,
    feed_name: str,
    input_dir: str,
    job: Callable[[DataFrame], StreamingQuery],
    num_runs: int,
) -> None:
    """Backfill from an archived feed, writing it to ``input_dir`` in arrival order in ``num_runs`` equal time slices.

    ``job`` is restarted after each slice, as it would be by a scheduler, and must terminate once it has caught up.
    """
    arrival_time = time_bucket("received_at", 1)
    min_time, max_time = (
        seconds or 0
        for seconds in archive_df.agg(F.min(arrival_time), F.max(arrival_time)).first()
    )
    slice_index = floor(
        (arrival_time - min_time) * num_runs / (max_time - min_time + 1)
    )
    for run in range(num_runs):
        archive_df.where(slice_index == run).write.mode("append").parquet(input_dir)
        job(read_feed(archive_df.sparkSession, feed_name, input_dir)).awaitTermination()
