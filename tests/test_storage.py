"""Test versioned tables, report files and the shared checkpoint directory."""

import datetime as dt
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from rankshelf.sources import scratch, versioned
from rankshelf.sources.filesystem import TemporaryDirectory
from rankshelf.sources.report_files import FORMATS, read_report, write_report
from rankshelf.sources.versioned import VersionedTable
from tests.support import assert_rows_equal, create_df, settings

KEY_VALUE_SCHEMA = "key string, value bigint"


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(create_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(0, 9, 1, 3).selectExpr(
                "'b' AS key", "IF(id < 8, id, raise_error('stop')) AS value"
            )
        )
    assert_rows_equal(VersionedTable(spark, str(tmp_path)).read(), [("a", 1)])


def test_replace_keeps_existing_files_and_lists_superseded_directories(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    table = VersionedTable(spark, str(tmp_path))
    table.replace(create_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    previous_df, (previous_dir,) = table.read(), table.log.head.folders
    table.replace(previous_df.selectExpr("key", "value + 1 AS value"))
    assert_rows_equal(table.read().union(previous_df), [("a", 1), ("a", 2)])
    assert [Path(path).name for path in table.log.superseded()] == [previous_dir]
    assert (tmp_path / "notes.txt").exists()


def test_append_is_idempotent_for_replayed_source(spark, tmp_path):
    for source in ["one", "two", "two"]:
        VersionedTable(spark, str(tmp_path)).append(
            create_df(spark, KEY_VALUE_SCHEMA, [(source, 1)]), source
        )
    assert_rows_equal(
        VersionedTable(spark, str(tmp_path)).read(), [("one", 1), ("two", 1)]
    )


def test_asin_lookup_skips_non_matching_files(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(0, 40_000, 1, 8).selectExpr("md5(string(id)) AS asin"))
    result_df = table.read().where("asin = md5('7')")
    assert len(result_df.collect()) == 1
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 5000


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer, second_writer = (
        VersionedTable(spark, str(tmp_path)) for _ in range(2)
    )
    first_writer.replace(create_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    with pytest.raises(FileExistsError):
        second_writer.replace(create_df(spark, KEY_VALUE_SCHEMA, [("b", 2)]))


@pytest.mark.parametrize(
    "n_stored", [3, 5000], ids=["base is rewritten", "layers are folded"]
)
def test_upsert_replaces_all_rows_for_key(spark, tmp_path, monkeypatch, n_stored):
    monkeypatch.setattr(versioned, "MAX_LAYERS", 3)
    table, expected = VersionedTable(spark, str(tmp_path)), [
        (str(n), n) for n in range(n_stored)
    ]
    table.replace(create_df(spark, KEY_VALUE_SCHEMA, expected))
    base_dir = table.log.head.folders[0]
    for rows in [
        [("1", -1), ("1", -2)],
        [("new", 0)],
        [("1", -3), ("2", -4)],
        [],
        [("2", -5), ("2", -6)],
    ]:
        table.upsert(create_df(spark, KEY_VALUE_SCHEMA, rows), ["key"])
        expected = [row for row in expected if row[0] not in dict(rows)] + rows
        assert_rows_equal(VersionedTable(spark, str(tmp_path)).read(), expected)
    keys_df = create_df(spark, "key string", [("1",), ("2",), ("none",)])
    assert_rows_equal(table.read_matching(keys_df), [("1", -3), ("2", -5), ("2", -6)])
    assert len(table.log.head.folders) <= 3
    assert (base_dir in table.log.head.folders) == (n_stored > 3)


def test_key_lookup_on_upserted_table_avoids_full_scan(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": 8,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        table.upsert(
            spark.range(40_000).selectExpr("string(id) AS key", "id AS value"), ["key"]
        )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        result_df = table.read_matching(create_df(spark, "key string", [("7",)]))
        assert result_df.collect() == [("7", 7)]
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 6000


def test_appends_are_compacted_and_empty_appends_are_skipped(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_LAYERS", 4)
    table = VersionedTable(spark, str(tmp_path))
    max_dir_count = 0
    for batch_id in range(40):
        table.append(spark.range(batch_id, batch_id + 1, 1, 1), f"batch {batch_id}")
        max_dir_count = max(max_dir_count, len(table.log.head.folders))
    head = table.log.head
    table.append(spark.range(0), "empty batch")
    assert max_dir_count <= 7 and table.log.head == head
    assert_rows_equal(table.read(), zip(range(40)))


@pytest.mark.parametrize("file_format", FORMATS)
def test_spark_reader_loads_only_latest_report(spark, tmp_path, file_format):
    for rows in ([("old", 1), ("older", 2)], [("new", 3)]):
        write_report(
            create_df(spark, KEY_VALUE_SCHEMA, rows), str(tmp_path), file_format
        )
    for recursive in (False, True):
        loaded_df = spark.read.load(
            str(tmp_path),
            file_format,
            KEY_VALUE_SCHEMA,
            header=True,
            recursiveFileLookup=recursive,
        )
        assert_rows_equal(loaded_df, [("new", 3)])
    assert (tmp_path / "_SUCCESS").exists() and list(
        tmp_path.glob(f"_superseded/v00000001-*.{file_format}")
    )


@pytest.mark.parametrize("file_format", FORMATS)
def test_report_round_trip_preserves_values(spark, tmp_path, file_format):
    rng = Random(1)
    fragments = [
        '""',
        "\\N",
        "null",
        "\r\n",
        "007",
        *'",\\ \t\n\r#\x00\x85\N{ZERO WIDTH NO-BREAK SPACE}😀',
    ]
    texts = [
        None,
        "",
        "long " * 20_000,
        *fragments,
        *("".join(rng.choices(fragments, k=4)) for _ in range(500)),
    ]
    numbers = [None, 0.1, 1e-300, float("nan"), float("inf"), float("-inf")]
    timestamp = dt.datetime(2024, 3, 31, 2, 30, 0, 123456)
    rows = [
        (text, rng.choice(numbers), n, timestamp, timestamp.date(), text)
        for n, text in enumerate(texts)
    ] + [()]
    report_df = create_df(
        spark,
        "first string, x double, n bigint, time timestamp_ntz, day date, last string",
        rows,
    )
    write_report(report_df.limit(1), str(tmp_path), file_format)
    write_report(report_df, str(tmp_path), file_format)
    assert_rows_equal(read_report(spark, str(tmp_path), file_format), rows)


def test_single_column_csv_with_nulls_is_rejected(spark, tmp_path):
    write_report(
        create_df(spark, "title string", [("",), (" ",)]), str(tmp_path), "csv"
    )
    with pytest.raises(ValueError, match="one-column"):
        write_report(
            create_df(spark, "title string", [("x",), (None,)]), str(tmp_path), "csv"
        )
    assert_rows_equal(read_report(spark, str(tmp_path), "csv"), [("",), (" ",)])


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    saved = scratch.save(spark.range(5), "numbers", total="sum(id)")
    files = [Path.from_uri(uri) for uri in saved.rows.inputFiles()]
    assert saved.totals == {"total": 10}
    assert files and all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for file in files
    )
    saved.release()
    assert not any(file.exists() for file in files)


def test_task_retries_do_not_duplicate_rows_or_totals(spark):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    saved = scratch.save(
        spark.range(0, 100, 1, 2).mapInArrow(fail_on_first_attempt, "id bigint"),
        "rows",
        n="count(*)",
    )
    assert saved.totals == {"n": 100}
    assert_rows_equal(saved.rows, zip(range(100)))


def test_release_rejects_unmanaged_directory(spark, tmp_path):
    with pytest.raises(KeyError):
        TemporaryDirectory(spark, str(tmp_path)).release(str(tmp_path))
    assert tmp_path.exists()


def test_checkpoint_dir_is_required_on_cluster():
    def make_session_stub(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert scratch.get_checkpoint_dir(make_session_stub("local[8]")).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_session_stub("yarn"))
