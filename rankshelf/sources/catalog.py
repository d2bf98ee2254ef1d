"""Read and publish the tables in a data folder."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rankshelf.schemas import CATALOG_KEYS, SCHEMAS, get_column_names
from rankshelf.sources.dump_files import scan_lines
from rankshelf.sources.filesystem import Storage
from rankshelf.sources.parallel import run_concurrently
from rankshelf.sources.versioned import WRITE_OPTIONS, CommitLog, VersionedTable


class Catalog:
    """Reads tables by name, using the schemas in ``rankshelf.schemas``.

    The four catalog tables are read from the latest snapshot published by a load or merge. Otherwise a name resolves
    to the versioned table ``<folder>/<name>``, falling back to the plain Parquet file or folder
    ``<folder>/<name>.parquet``. For ``dump_lines``, text files in ``<folder>/dump`` take precedence.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self.tables(name)[0]

    def tables(self, *names: str) -> list[DataFrame]:
        """Read several tables in the order of ``names``. Catalog tables all come from the same snapshot."""
        log = CommitLog(self.spark, self.folder)
        published = CATALOG_KEYS if log.head.version else ()
        return [
            (
                self._read(name, log.path(f"{log.head.folders[0]}/{name}"))
                if name in published
                else self._single(name)
            )
            for name in names
        ]

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        validate: Callable[[Mapping[str, DataFrame]], None] | None = None,
    ) -> None:
        """Write all four catalog tables, run ``validate`` on them if provided, then commit them atomically."""
        log = CommitLog(self.spark, self.folder)
        version = log.new_folder()
        paths = {name: log.path(f"{version}/{name}") for name in CATALOG_KEYS}
        writes = [
            partial(tables[name].write.options(**WRITE_OPTIONS).parquet, path)
            for name, path in paths.items()
        ]
        run_concurrently(self.spark, writes)
        if validate:
            validate({name: self._read(name, path) for name, path in paths.items()})
        log.commit([version])

    def _read(self, name: str, path: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    def _single(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise ValueError(
                f"Unknown table {name!r}; the tables are {sorted(SCHEMAS)}"
            )
        if name == "dump_lines" and Storage(self.spark, self.folder).exists(
            f"{self.folder}/dump"
        ):
            return scan_lines(self.spark, f"{self.folder}/dump")
        versioned_table = VersionedTable(self.spark, f"{self.folder}/{name}")
        if versioned_table.exists():
            return versioned_table.read().select(*get_column_names(name))
        return self._read(name, f"{self.folder}/{name}.parquet")

    def create_views(self, *names: str) -> None:
        """Register the named tables as temporary views for ``spark.sql``."""
        sql_views({name: self.table(name) for name in names})


def sql_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view named after its key."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
