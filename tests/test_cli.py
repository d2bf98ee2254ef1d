"""End-to-end CLI tests, from text dump files to query results."""

import pytest

from rankshelf.cli import main
from rankshelf.queries import discover_queries
from rankshelf.sources.report_files import read_report
from rankshelf.sources.versioned import VersionedTable
from tests.sample_dump import SAMPLE_DUMP, INCREMENTAL_DUMP, write_dump_files
from tests.support import collect_sorted_rows


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run_cli


def test_list_describes_every_query(run):
    lines = run("list").splitlines()
    assert [line.partition(": ")[0] for line in lines] == sorted(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_dump_commands(run, tmp_path):
    input_args = (
        "--input",
        write_dump_files(tmp_path / "dump", SAMPLE_DUMP, INCREMENTAL_DUMP),
    )
    filter_args = ("--asin", "0000000011", "--report", "dump_helpful_reviews")
    stdout = run("reports", *input_args, "--output", tmp_path / "reports", *filter_args)
    assert "|dump_helpful_reviews|6     |1 " in stdout
    assert "|no_asin      |1 " in run(
        "validate", *input_args, "--output", tmp_path / "findings"
    )
    assert "Loaded 1 files" in run(
        "stage", *input_args, "--output", tmp_path / "staging", "--max-files", 1
    )


def test_missing_dump_exits_with_error_message(run, tmp_path):
    with pytest.raises(SystemExit, match="Nothing is at"):
        run("load", "--input", tmp_path / "nowhere", "--output", tmp_path / "catalog")
    assert not (tmp_path / "catalog").exists()


def test_query_falls_back_to_text_files_without_line_table(run, tmp_path):
    write_dump_files(tmp_path / "dump", SAMPLE_DUMP)
    assert "|B000000022|Music " in run("query", "parse_groups", "--data", tmp_path)


def test_load_merge_and_query(spark, run, tmp_path):
    catalog_dir = tmp_path / "catalog"
    report_dir = tmp_path / "report"
    run(
        "load",
        "--input",
        write_dump_files(tmp_path / "old", SAMPLE_DUMP),
        "--output",
        catalog_dir,
    )
    run(
        "merge",
        "--input",
        write_dump_files(tmp_path / "new", INCREMENTAL_DUMP),
        "--data",
        catalog_dir,
        "--output",
        catalog_dir,
    )
    run(
        "query",
        "best_sellers",
        "--data",
        catalog_dir,
        "--output",
        report_dir,
        "--format",
        "csv",
    )
    assert collect_sorted_rows(read_report(spark, str(report_dir), "csv")) == [
        (1, "0000000077", "Book", 500)
    ]
    statement = "SELECT product_group FROM products WHERE asin = :asin"
    assert "|DVD " in run(
        "sql", statement, "--data", catalog_dir, "--param", "asin", "0000000011"
    )


def test_filters_loaded_catalog_by_asin_or_group(spark, run, tmp_path):
    data_args = ("--data", tmp_path / "catalog")
    output_dir = tmp_path / "answers"
    run(
        "load",
        "--input",
        write_dump_files(tmp_path / "dump", SAMPLE_DUMP),
        "--output",
        data_args[1],
    )
    (tmp_path / "keys.txt").write_text("0000000011\n11\nx' OR '1'='1\n")
    for filter_args in (
        ("--asin", "0000000011", "11"),
        ("--asin-file", tmp_path / "keys.txt", "--form", "sql"),
    ):
        run(
            "ask",
            *data_args,
            *filter_args,
            "--group",
            "Music",
            "--k",
            1,
            "--output",
            output_dir,
        )
        assert collect_sorted_rows(read_report(spark, str(output_dir))) == [
            ("below_five", "0000000011", 5, "AAAAAAAAAAAAA5", 12),
            ("best_sellers", "Music", 1, "B000000022", 100),
            ("better_selling", "0000000011", 1, "B000000022", 100),
            ("better_selling", "0000000011", 3, "0000000044", -1),
            ("five_star", "0000000011", 1, "AAAAAAAAAAAAA1", 9),
            ("top_rated", "Music", 1, "B000000022", 5),
            ("yearly_rating", "0000000011", 2001, None, 15 / 4),
            ("yearly_rating", "0000000011", 2002, None, 8 / 3),
        ]
    assert "|0000000066|Video " in run(
        "query", "best_sellers", *data_args, "--group", "Video", "--k", 1
    )
    for name in (
        "sql_product_reports",
        "rating_evolution",
        "lookup_products",
        "filter_products",
    ):
        assert "|0000000011|" in run("query", name, *data_args, "--asin", "0000000011")
    with pytest.raises(SystemExit, match="takes no --asin"):
        run("query", "best_sellers", *data_args, "--asin", "0000000011")


def test_stream_command(spark, run, small, tmp_path):
    spark.read.parquet(f"{small}/record_feed.parquet").write.parquet(
        str(tmp_path / "inbox")
    )
    io_args = ("--input", tmp_path / "inbox", "--output", tmp_path / "live")
    with pytest.raises(SystemExit, match="needs --data"):
        run("stream", "upsert-products", *io_args)
    run("stream", "upsert-products", *io_args, "--data", small)
    assert (
        not VersionedTable(spark, str(tmp_path / "live" / "products"))
        .read()
        .where("fetch_id IS NOT NULL")
        .isEmpty()
    )
