"""Intermediate results in the shared folder that ``spark.checkpoint.dir`` names.

A result that is read several times, or that ends one pass of an iteration, is written there as Parquet. That cuts its
lineage, survives the loss of any executor, and gives Spark its true size for choosing the next joins.
"""

import tempfile
from dataclasses import dataclass
from functools import cache, partial
from pathlib import Path
from typing import Any, Self

from pyspark.sql import DataFrame, Observation, SparkSession

from rankshelf.functions.expressions import named_exprs
from rankshelf.sources.filesystem import TemporaryDirectory
from rankshelf.sources.parallel import run_concurrently

MAX_BROADCAST_ROWS = 500_000


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode may fall back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return Path(tempfile.gettempdir()).as_uri()


@cache
def _get_temp_dir(spark: SparkSession, parent: str) -> TemporaryDirectory:
    return TemporaryDirectory(spark, parent)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint directory. Its contents are deleted when the application exits."""
    return _get_temp_dir(spark, get_checkpoint_dir(spark)).new_folder(label)


@dataclass(frozen=True)
class MaterializedResult:
    """A materialized intermediate result and the metrics observed while writing it."""

    rows: DataFrame
    totals: dict[str, Any]
    _area: TemporaryDirectory
    _folder: str

    def release(self) -> None:
        """Delete the underlying files early. Call only once ``rows`` is no longer needed."""
        self._area.release(self._folder)


def save(
    df: DataFrame, label: str, session: SparkSession | None = None, **metrics: str
) -> MaterializedResult:
    """Write ``df`` to the checkpoint directory, evaluating the aggregate expressions ``metrics`` in the same pass.

    The result is read back in ``session``, which defaults to the session of ``df``.
    """
    spark = session or df.sparkSession
    temp_dir = _get_temp_dir(spark, get_checkpoint_dir(spark))
    path = temp_dir.new_folder(label)
    observation = Observation()
    (df.observe(observation, *named_exprs(**metrics)) if metrics else df).write.parquet(
        path
    )
    return MaterializedResult(
        spark.read.schema(df.schema).parquet(path),
        observation.get if metrics else {},
        temp_dir,
        path,
    )


def broadcast_if_small(result: MaterializedResult) -> DataFrame:
    """Return the result's rows, with a broadcast hint if there are at most ``MAX_BROADCAST_ROWS``.

    The rows should be narrow, and must have been saved with an ``n_rows`` metric.
    """
    return (
        result.rows.hint("broadcast")
        if result.totals["n_rows"] <= MAX_BROADCAST_ROWS
        else result.rows
    )


class Workspace:
    """Context manager that tracks a job's intermediate results and releases them on exit, even after an error."""

    def __init__(self) -> None:
        self._held: list[MaterializedResult] = []
        self._cached: list[DataFrame] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error) -> None:
        while self._cached:
            self._cached.pop().unpersist()
        while self._held:
            self._held.pop().release()

    def hold(self, result: MaterializedResult) -> MaterializedResult:
        """Take ownership of a result saved elsewhere, releasing it on exit."""
        self._held.append(result)
        return result

    def save(self, df: DataFrame, label: str, **metrics: str) -> MaterializedResult:
        """Like the module-level ``save``, but release the result on exit."""
        return self.hold(save(df, label, **metrics))

    def materialize(self, df: DataFrame, label: str) -> DataFrame:
        """Like the module-level ``materialize``, but release the result on exit."""
        return self.save(df, label).rows

    def cache(self, df: DataFrame) -> DataFrame:
        """Persist ``df`` on the executors until exit. Unlike materializing, this preserves its partitioning."""
        self._cached.append(df.persist())
        # Populate the cache eagerly: the planner only uses its partitioning once it is loaded.
        df.count()
        return df

    def lookup(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize a narrow lookup table (a few numeric columns) and apply ``broadcast_if_small``."""
        return broadcast_if_small(self.save(df, label, n_rows="count(*)"))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the checkpoint directory and read it back. The files are kept until the application exits."""
    return save(df, label).rows


def materialize_all(**dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently, using each keyword as the label."""
    spark = next(iter(dfs.values())).sparkSession
    return run_concurrently(
        spark, [partial(materialize, df, label) for label, df in dfs.items()]
    )
