"""Convert between dump text files and the line table ``(file_id, line_no, line_text)``.

A dump is a text file or a folder of text files, plain or compressed. Files are ordered by a natural sort of their
names. A subfolder is treated as one logical file whose parts are concatenated in path order.
"""

import re
from collections import Counter
from collections.abc import Collection, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    element_at,
    expr,
    lit,
    replace,
    split,
    url_decode,
)

from rankshelf.functions.expressions import named_exprs
from rankshelf.schemas import SCHEMAS
from rankshelf.sources.filesystem import FileEntry, Storage
from rankshelf.sources.scratch import Workspace, new_scratch_path

LINES_PER_PART = 4_000_000

# Each split is a row of four numbers. This covers 128 TB at Spark's default split size; above it, use a shuffle join.
MAX_BROADCAST_SPLITS = 2**20

_FILE_ID_PATTERN = re.compile(r"file_id=(-?[0-9]+)")


class DumpFile(NamedTuple):
    """A dump file and its assigned ID."""

    file_id: int
    name: str
    path: str


def _natural_sort_key(entry: FileEntry) -> tuple[list, str]:
    tokens = re.split("([0-9]+)", entry.name)
    return [
        int(token) if index % 2 else token for index, token in enumerate(tokens)
    ], entry.name


def list_dump_files(spark: SparkSession, path: str) -> list[FileEntry]:
    """List the files of the dump at ``path`` in natural sort order."""
    return sorted(Storage(spark, path).entries(path), key=_natural_sort_key)


def dump_signature(spark: SparkSession, path: str) -> list[FileEntry]:
    """Return the path, size and modification time of every file in the dump, for change detection."""
    return sorted(Storage(spark, path).files_under(path))


def parse_explicit_file_ids(entries: Sequence[FileEntry]) -> dict[str, int]:
    """Map entry names like ``file_id=7`` to their IDs."""
    return {
        entry.name: int(match[1])
        for entry in entries
        if (match := _FILE_ID_PATTERN.fullmatch(entry.name))
    }


def assign_file_ids(
    entries: Sequence[FileEntry], existing_ids: Collection[int] = ()
) -> list[DumpFile]:
    """Assign each file its explicit ID, or the next ID above the maximum. Raises ``ValueError`` on an ID collision."""
    explicit_ids = parse_explicit_file_ids(entries)
    id_counts = Counter([*set(existing_ids), *explicit_ids.values()])
    if conflicts := sorted(
        name for name, file_id in explicit_ids.items() if id_counts[file_id] > 1
    ):
        raise ValueError(f"Another file already has the id of {', '.join(conflicts)}")
    unassigned_names = (
        entry.name for entry in entries if entry.name not in explicit_ids
    )
    ids = explicit_ids | {
        name: file_id
        for file_id, name in enumerate(unassigned_names, max([0, *id_counts]) + 1)
    }
    return [DumpFile(ids[entry.name], entry.name, entry.path) for entry in entries]


def build_file_table(spark: SparkSession, files: Sequence[DumpFile]) -> DataFrame:
    """Build a ``(file_id, file_name)`` lookup table with one row per file."""
    ids = pa.array([file.file_id for file in files], pa.int64())
    names = pa.array([file.name for file in files], pa.string())
    return spark.createDataFrame(pa.table({"file_id": ids, "file_name": names}))


def scan_lines(
    spark: SparkSession, path: str, workspace: Workspace | None = None
) -> DataFrame:
    """Read the dump at ``path`` as a line table. Lines are split on LF only, so any CR stays in ``line_text``."""
    return scan_files(spark, assign_file_ids(list_dump_files(spark, path)), workspace)


def scan_files(
    spark: SparkSession, files: Sequence[DumpFile], workspace: Workspace | None = None
) -> DataFrame:
    """Read the given files of a single dump as a line table.

    Large files are read in parallel splits, and a task only knows the order of its own lines. A first pass counts the
    lines per split, and each split is then offset by the line count of the preceding splits. Only these offsets are
    materialized, in ``workspace`` if provided; the text is never copied, and the only window function runs over one
    row per split.
    """
    if not files:
        return spark.createDataFrame([], SCHEMAS["dump_lines"])
    text_df = spark.read.text(
        [_escape_glob(file.path) for file in files],
        lineSep="\n",
        recursiveFileLookup=True,
    )
    metadata_cols = named_exprs(
        part="_metadata.file_path",
        start="_metadata.file_block_start",
        task="spark_partition_id()",
        split="xxhash64(_metadata.file_path, _metadata.file_block_start)",
        seen="monotonically_increasing_id()",
    )
    lines = _with_fixed_splits(text_df.select("value", *metadata_cols))
    splits = lines.groupBy("task", "split", "part", "start").agg(
        *named_exprs(first_seen="min(seen)", n_lines="count(*)")
    )
    offset_expr = "sum(n_lines) OVER (PARTITION BY file_id ORDER BY part, start) - n_lines - first_seen + 1 AS shift"
    offsets_df = _with_file_ids(splits, files).selectExpr(
        "task", "split", "file_id", offset_expr
    )
    offsets = (workspace or Workspace()).save(
        offsets_df, "splits", n="count(*)", n_unmatched="count_if(file_id IS NULL)"
    )
    if offsets.totals["n_unmatched"]:
        raise ValueError(
            "Some of the text belongs to none of the files; they must all lie in one folder"
        )
    lookup = (
        broadcast(offsets.rows)
        if offsets.totals["n"] <= MAX_BROADCAST_SPLITS
        else offsets.rows
    )
    return lines.join(lookup, ["task", "split"]).selectExpr(
        "file_id", "seen + shift AS line_no", "value AS line_text"
    )


def _with_fixed_splits(df: DataFrame) -> DataFrame:
    """Plan the scan of ``df`` once, so that all later jobs and task retries use the same file splits.

    Spark would otherwise recompute the splits from the number of cores available at the time. Rows stay in the JVM.
    """
    spark, jdf = df.sparkSession, df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.javaRDD(), jdf.schema()), spark
    )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def _with_file_ids(splits: DataFrame, files: Sequence[DumpFile]) -> DataFrame:
    """Add ``file_id`` to each split by joining on the URI path segment directly below the dump folder."""
    depth = len(re.split("/+", files[0].path))
    path_segment = element_at(split("part", "/+"), depth)
    name = url_decode(replace(path_segment, lit("+"), lit("%2B")))
    return splits.withColumn("file_name", name).join(
        build_file_table(splits.sparkSession, files), "file_name", "left"
    )


def write_dump(
    lines: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write a line table to a new ``folder`` as one text file per ``file_id``.

    Files longer than ``lines_per_part`` are split into multiple parts, so that no single task writes a huge file.
    ``scan_lines`` reads the parts back as one file.
    """
    parts = lines.withColumn(
        "part",
        expr(f"lpad(greatest(line_no - 1, 0) DIV {int(lines_per_part)}, 19, '0')"),
    )
    sorted_lines = parts.repartition("file_id", "part").sortWithinPartitions(
        "file_id", "part", "line_no"
    )
    sorted_lines.select("file_id", "part", "line_text").write.partitionBy(
        "file_id", "part"
    ).text(folder, lineSep="\n")


def unpack_dump(lines: DataFrame) -> str:
    """Write an archived line table as a dump in the shared scratch folder for file-based jobs; return its path."""
    folder = new_scratch_path(lines.sparkSession, "dump")
    write_dump(lines, folder)
    return folder
