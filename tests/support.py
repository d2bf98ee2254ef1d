"""Shared test utilities."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from rankshelf.schemas import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

Rows = Iterable[Sequence | dict]


def create_arrow_table(schema: str, rows: Rows) -> pa.Table:
    """Create an Arrow table from ``rows``, where ``schema`` is a table name or a DDL string.

    Each row is a tuple of leading column values or a dict. Omitted columns are null.
    """
    fields = (column.split() for column in SCHEMAS.get(schema, schema).split(","))
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[type_name]) for name, type_name in fields]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    """Create a DataFrame from ``schema`` and ``rows``, as accepted by ``create_arrow_table``."""
    return spark.createDataFrame(
        create_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(data_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write every table to ``data_dir`` as Parquet and return the path. Tables not in ``tables`` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by all columns, with floats last so that rounding errors rarely affect the row order."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as a sorted list of tuples, selecting only ``columns`` if given."""
    table = _sort_table((df.select(*columns) if columns else df).toArrow())
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same column names, types and rows, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ], actual.schema
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name, left, right in zip(actual.column_names, actual.columns, expected.columns):
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(
                right.is_null()
            ), f"{name} is null in other rows than expected"
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-11, atol=1e-12, err_msg=name
            )
        elif not left.equals(right):
            row = next(index for index, (x, y) in enumerate(zip(left, right)) if x != y)
            raise AssertionError(
                f"found {actual.take([row]).to_pylist()}, expected {expected.take([row]).to_pylist()}"
            )


def assert_rows_equal(df: DataFrame, expected: Rows) -> None:
    """Assert that ``df`` contains exactly the ``expected`` rows, ignoring row order."""
    assert_tables_equal(
        df.toArrow(), create_arrow_table(", ".join(map(" ".join, df.dtypes)), expected)
    )


def assert_dataframes_equal(actual_df: DataFrame, expected_df: DataFrame) -> None:
    """Assert that two DataFrames have the same columns and rows, ignoring row order."""
    assert_tables_equal(actual_df.toArrow(), expected_df.toArrow())


def query_duckdb_table(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run ``sql`` in an in-process DuckDB over the tables in ``data_dir`` and ``extra_tables``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def query_duckdb_rows(data_dir: str, sql: str, **extra_tables: pa.Table) -> list[tuple]:
    """Return the result of ``query_duckdb_table`` as a list of tuples."""
    return [
        tuple(row.values())
        for row in query_duckdb_table(data_dir, sql, **extra_tables).to_pylist()
    ]


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as ``sql`` run over the tables in ``data_dir``."""
    assert_tables_equal(df.toArrow(), query_duckdb_table(data_dir, sql))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Override Spark session config for the duration of a ``with`` block."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. This is the final adaptive plan if ``df`` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def written_plans() -> Iterator[list[tuple[list[str], str]]]:
    """Capture the columns and physical plan of every Parquet write inside a ``with`` block, from any thread."""
    writes = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer: DataFrameWriter, *args, **options) -> None:
        writes.append((writer._df.columns, get_physical_plan(writer._df)))
        original_write(writer, *args, **options)

    with patch.object(DataFrameWriter, "parquet", capture_write):
        yield writes
