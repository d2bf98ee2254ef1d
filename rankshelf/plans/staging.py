"""Incrementally load dump files into staging tables with exactly-once semantics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rankshelf.dump.records import split_records
from rankshelf.dump.tables import (
    PRODUCT_COLUMNS,
    get_required_header_kinds,
    extract_reviews,
)
from rankshelf.functions.expressions import named_exprs
from rankshelf.schemas import SCHEMAS
from rankshelf.sources.dump_files import (
    DumpFile,
    build_file_table,
    list_dump_files,
    assign_file_ids,
    scan_files,
    parse_explicit_file_ids,
)
from rankshelf.sources.parallel import run_concurrently
from rankshelf.sources.scratch import Workspace
from rankshelf.sources.versioned import CommitLog

FILES_PER_BATCH = 1000

_SCHEMAS = {
    "products": f"{SCHEMAS['products']}, file_id bigint",
    "reviews": f"{SCHEMAS['reviews']}, file_id bigint",
    "ledger": "file_id bigint, file_name string, n_lines bigint, n_records bigint, n_products bigint, n_reviews bigint",
}


class StagingArea:
    """The ``products`` and ``reviews`` staging tables under ``root``, plus a ``ledger`` of the ingested files.

    Each batch writes its rows for all three tables to one folder, which is then committed atomically. A file is
    therefore either in the ledger with all its rows loaded, or not loaded at all. Files are identified by name and
    must be complete on arrival. Small folders are compacted through the same commit mechanism, which keeps the folder
    count logarithmic in the number of batches.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._log = CommitLog(spark, root)

    def table(self, name: str) -> DataFrame:
        """Read the ``products``, ``reviews`` or ``ledger`` table."""
        return self._read(name, self._log.head.folders)

    def pending(self, dump_path: str) -> list[DumpFile]:
        """Return the dump files not yet in the ledger. Raises ``ValueError`` if an explicit file id is already used."""
        entries = list_dump_files(self._spark, dump_path)
        if not self._log.head.folders:
            return assign_file_ids(entries)
        ledger = self.table("ledger")
        explicit_ids = parse_explicit_file_ids(entries)
        listed_files = build_file_table(
            self._spark,
            [
                DumpFile(explicit_ids.get(name), name, path)
                for name, path, *_ in entries
            ],
        )
        new_files = listed_files.join(ledger, "file_name", "left_anti")
        new_names = {row.file_name for row in new_files.collect()}
        conflicting_ids = new_files.join(ledger, "file_id", "left_semi").select(
            "file_id"
        )
        used_ids = [
            file_id
            for (file_id,) in conflicting_ids.union(
                ledger.selectExpr("max(file_id)")
            ).collect()
        ]
        return assign_file_ids(
            [entry for entry in entries if entry.name in new_names], used_ids
        )

    def load(
        self,
        dump_path: str,
        max_files: int | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> int:
        """Load the pending files, up to ``max_files`` if given, and return the number of files loaded."""
        files = self.pending(dump_path)[:max_files]
        for start in range(0, len(files), files_per_batch):
            with Workspace() as workspace:
                self._load_batch(files[start : start + files_per_batch], workspace)
            if small_folders := self._log.foldable():
                compacted = {
                    name: self._read(name, small_folders).hint("rebalance")
                    for name in _SCHEMAS
                }
                self._commit(self._log.head.folders[: -len(small_folders)], compacted)
        return len(files)

    def _load_batch(self, files: list[DumpFile], workspace: Workspace) -> None:
        lines = scan_files(self._spark, files, workspace)
        records = split_records(
            lines, [*get_required_header_kinds(PRODUCT_COLUMNS), "review"]
        ).saved(workspace)
        asin_filter = "FILTER (WHERE asin IS NOT NULL)"
        count_exprs = named_exprs(
            n_records="count(*)",
            n_products=f"count(*) {asin_filter}",
            n_reviews=f"sum(n_review_lines) {asin_filter}",
        )
        ledger = (
            build_file_table(self._spark, files)
            .join(
                lines.groupBy("file_id").agg(*named_exprs(n_lines="count(*)")),
                "file_id",
                "left",
            )
            .join(
                records.headers().groupBy("file_id").agg(*count_exprs),
                "file_id",
                "left",
            )
        )
        tables = {
            "products": records.with_asin()
            .headers()
            .select(*PRODUCT_COLUMNS, "file_id"),
            "reviews": extract_reviews(records.with_asin(), keep=["file_id"]),
            "ledger": ledger.fillna(0),
        }
        self._commit(self._log.head.folders, tables)

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        paths = [self._log.path(f"{folder}/{name}") for folder in folders]
        return self._spark.read.schema(_SCHEMAS[name]).parquet(*paths)

    def _commit(
        self, retained_folders: list[str], tables: dict[str, DataFrame]
    ) -> None:
        folder = self._log.new_folder()
        writes = [
            partial(df.write.parquet, self._log.path(f"{folder}/{name}"))
            for name, df in tables.items()
        ]
        run_concurrently(self._spark, writes)
        self._log.commit([*retained_folders, folder])
