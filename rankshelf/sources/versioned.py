"""Versioned Parquet tables with atomic commits.

Each write goes to a new directory, then a small numbered file under ``_commits`` lists the directories that make up
the table. Readers use the latest commit, so a failed job leaves the previous version intact, a rerun replaces the
table without duplicating rows, and no file is ever overwritten. A table supports only one writer at a time.
"""

import json
import re
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from rankshelf.sources.filesystem import Storage

MAX_LAYERS = 16

# Upserted rows are clustered by a hash bucket of their first key column. A lookup of at most this many buckets pushes
# them down as a filter, so the scan skips row groups that don't contain them. A larger lookup would skip none.
MAX_NAMED_BUCKETS = 1024

# Bloom filters let a query for a few products skip nearly all row groups, without the cost of sorting the table.
WRITE_OPTIONS = {
    "parquet.bloom.filter.enabled#asin": "true",
    "parquet.bloom.filter.enabled#_bucket": "true",
    "parquet.bloom.filter.candidates.number#_bucket": "11",
    "parquet.bloom.filter.adaptive.enabled": "true",
}

VERSION_NAME = re.compile("v([0-9]+)-[0-9a-f]{12}")


@dataclass(frozen=True)
class Commit:
    """Metadata for one table snapshot. Version 0 represents the table before its first write."""

    version: int = 0
    folders: list[str] = field(default_factory=list)
    schema: dict | None = None
    key: list[str] = field(default_factory=list)
    source: str | None = None
    bucketed: list[str] = field(default_factory=list)


class CommitLog:
    """The commit log under ``root``. ``head`` is the latest commit when opened, or the last one this instance made."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._storage = Storage(spark, root)
        self.head = self._newest()

    def path(self, folder: str) -> str:
        """Return the full path of ``folder`` under the table root."""
        return f"{self.root}/{folder}"

    def new_folder(self) -> str:
        """Return a unique directory name for the next write, avoiding collisions with aborted writes."""
        return f"v{self.head.version + 1:08d}-{uuid.uuid4().hex[:12]}"

    def size(self, folders: Sequence[str]) -> int:
        """Return the total size of ``folders`` in bytes."""
        return sum(
            entry.size
            for folder in folders
            for entry in self._storage.files_under(self.path(folder))
        )

    def foldable(self) -> list[str]:
        """Return the trailing directories of an append-only table that are due for compaction, if any.

        Leading directories that are each larger than all later ones combined are skipped. The rest are compacted once
        there are at least ``MAX_LAYERS``. This keeps the directory count and write amplification logarithmic.
        """
        folders = self.head.folders
        if len(folders) < MAX_LAYERS:
            return []
        sizes = [self.size([folder]) for folder in folders]
        small_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        candidates = folders[next(small_indices, len(sizes)) :]
        return candidates if len(candidates) >= MAX_LAYERS else []

    def commit(self, folders: Sequence[str], **metadata) -> None:
        """Commit ``folders`` as the next version. Raises ``FileExistsError`` if another writer committed first."""
        head = Commit(self.head.version + 1, list(folders), **metadata)
        self._storage.create(self._commit_path(head.version), json.dumps(asdict(head)))
        self.head = head

    def superseded(self) -> list[str]:
        """Return the paths of superseded or aborted writes, for a retention job to delete once readers are done."""
        if not self.head.version:
            return []
        unreferenced = (
            entry
            for entry in self._storage.entries(self.root)
            if entry.name not in self.head.folders
        )
        matches = (
            (entry.path, VERSION_NAME.fullmatch(entry.name)) for entry in unreferenced
        )
        return sorted(
            path
            for path, match in matches
            if match and int(match[1]) <= self.head.version
        )

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:08d}.json"

    def _newest(self) -> Commit:
        """Return the latest commit. Versions are contiguous, so a galloping search avoids listing the full history."""
        version, step = 0, 1
        while step:
            if self._storage.exists(self._commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return (
            Commit(**json.loads(self._storage.read_text(self._commit_path(version))))
            if version
            else Commit()
        )


class VersionedTable:
    """A table under ``root`` that supports replace, append and upsert.

    A write can be tagged with a ``source``, such as a micro-batch ID. A write with the same source as the latest
    commit is a no-op, which makes replays after a restart idempotent.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.log = CommitLog(spark, root)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.log.head.version > 0

    def is_from(self, source: str | None) -> bool:
        """Return whether the latest commit came from ``source``."""
        return source is not None and self.log.head.source == source

    def read(self) -> DataFrame:
        """Read the current snapshot, merging any upsert layers over the base."""
        head = self.log.head
        if not self.exists():
            raise FileNotFoundError(f"No table has been committed at {self.log.root}")
        if not head.key or len(head.folders) == 1:
            return self._scan(head.folders)
        base, *layers = head.folders
        unchanged_df = self._scan([base]).join(
            self._scan(layers).select(*head.key), head.key, "left_anti"
        )
        return self._newest_rows(layers).unionByName(unchanged_df)

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows that match ``keys_df``, whose columns must be a prefix of the table's key."""
        bucket_rows = (
            keys_df.select(_bucket(keys_df.columns))
            .distinct()
            .limit(MAX_NAMED_BUCKETS + 1)
            .collect()
        )
        buckets = (
            [bucket for (bucket,) in bucket_rows]
            if len(bucket_rows) <= MAX_NAMED_BUCKETS
            else None
        )
        return self._newest_rows(self.log.head.folders, keys_df, buckets)

    def replace(self, rows: DataFrame, source: str | None = None) -> None:
        """Replace the table's contents with ``rows``."""
        if not self.is_from(source):
            self._commit([], rows, source)

    def append(self, rows: DataFrame, source: str | None = None) -> None:
        """Append ``rows``, if any, to a table without an upsert key, compacting small directories as needed."""
        if self.log.head.key:
            raise ValueError(
                f"{self.log.root} is keyed by {self.log.head.key}; use upsert"
            )
        if self.is_from(source) or self.exists() and rows.isEmpty():
            return
        self._commit(self.log.head.folders, rows, source)
        if to_compact := self.log.foldable():
            self._commit(
                self.log.head.folders[: -len(to_compact)],
                self._scan(to_compact).hint("rebalance"),
                source,
            )

    def upsert(
        self, rows: DataFrame, key: Sequence[str], source: str | None = None
    ) -> None:
        """Upsert ``rows``, replacing all existing rows with the same non-null ``key``.

        Only ``rows`` are written, as a new merge-on-read layer. Every ``MAX_LAYERS`` writes the layers are compacted
        into one, and the base is rewritten only once their combined size reaches that of the base.
        """
        if self.is_from(source):
            return
        self._commit(self.log.head.folders, rows, source, key)
        base, *layers = self.log.head.folders
        if len(layers) < MAX_LAYERS:
            return
        if self.log.size(layers) < self.log.size([base]):
            self._commit([base], self._newest_rows(layers), source, key)
        else:
            self._commit([], self.read(), source, key)

    def _commit(
        self,
        retained: Sequence[str],
        rows: DataFrame,
        source: str | None,
        key: Sequence[str] = (),
    ) -> None:
        folder, output_df = self.log.new_folder(), rows
        bucketed = [name for name in self.log.head.bucketed if name in retained]
        if key:
            rebalanced_df = rows.withColumn("_bucket", _bucket(key)).hint(
                "rebalance", "_bucket"
            )
            output_df = rebalanced_df.sortWithinPartitions("_bucket")
            bucketed.append(folder)
        output_df.write.options(**WRITE_OPTIONS).parquet(self.log.path(folder))
        metadata = {
            "schema": rows.schema.jsonValue(),
            "key": list(key),
            "source": source,
            "bucketed": bucketed,
        }
        self.log.commit([*retained, folder], **metadata)

    def _scan(
        self, folders: Sequence[str], buckets: Sequence[int] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(self.log.head.schema)
        paths = map(self.log.path, folders)
        if buckets is None or not set(folders) <= set(self.log.head.bucketed):
            return self._spark.read.schema(schema).parquet(*paths)
        predicate = (
            f"_bucket IN ({', '.join(map(str, buckets))})" if buckets else "false"
        )
        return (
            self._spark.read.schema(schema.add("_bucket", "integer"))
            .parquet(*paths)
            .where(predicate)
            .drop("_bucket")
        )

    def _newest_rows(
        self,
        folders: Sequence[str],
        keys_df: DataFrame | None = None,
        buckets: Sequence[int] | None = None,
    ) -> DataFrame:
        """Return each key's rows from the last of ``folders`` containing it, optionally filtered by ``keys_df``."""
        layer_dfs = (
            self._scan([folder], buckets).withColumn("_layer", lit(i))
            for i, folder in enumerate(folders)
        )
        rows = reduce(DataFrame.unionByName, layer_dfs)
        if keys_df is not None:
            rows = rows.join(keys_df, keys_df.columns, "left_semi").select(
                *rows.columns
            )
        if self.log.head.key and len(folders) > 1:
            layer_rank = expr(
                f"rank() OVER (PARTITION BY {', '.join(self.log.head.key)} ORDER BY _layer DESC)"
            )
            rows = rows.withColumn("_place", layer_rank).where("_place = 1")
        return rows.drop("_layer", "_place")


def _bucket(key: Sequence[str]) -> Column:
    return F.hash(key[0])


def open_tables(spark: SparkSession, folder: str, *names: str) -> list[VersionedTable]:
    """Open the table at ``<folder>/<name>`` for each of ``names``, in order."""
    return [VersionedTable(spark, f"{folder}/{name}") for name in names]
