"""Tests for reading dump files and splitting them into records."""

import datetime as dt
import gzip

import pytest

from rankshelf import Catalog
from rankshelf.dump import inspection, tables
from rankshelf.dump.records import BLOCK_LINES, EVERY_BLOCK, split_records
from rankshelf.queries import parsing, get_reference_sql
from rankshelf.sources import dump_files
from tests.sample_dump import (
    SAMPLE_DUMP,
    INCREMENTAL_DUMP,
    to_line_rows,
    write_dump_files,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    assert_dataframes_equal,
    create_df,
    collect_sorted_rows,
    settings,
    write_tables,
)


@pytest.mark.parametrize(
    "text",
    [
        SAMPLE_DUMP,
        SAMPLE_DUMP.replace("\n", "\r\n"),
        SAMPLE_DUMP[SAMPLE_DUMP.index("Id:") :],
    ],
    ids=["lf", "crlf", "no banner"],
)
def test_assigns_fields_to_correct_records(spark, text):
    parsed = tables.build_catalog_tables(
        split_records(create_df(spark, "dump_lines", to_line_rows(text)[::-1]))
        .with_asin()
        .saved()
    )
    assert_rows_equal(
        parsed["products"],
        [
            ("0000000000", 0, False),
            (
                "0000000011",
                1,
                True,
                "Notes on rating: a group: study",
                "Book",
                500,
                9,
                7,
                3.5,
            ),
            ("B000000022", 2, True, "Canções", "Music", 100, 1, 1, 5.0),
            ("0000000033", 3, False),
            ("0000000044", 4, True, "Unranked", "Book", -1, 1, 1, 5.0),
            ("0000000055", 5, True, "Two-word group", "Video Games", 500, 0, 0, 0.0),
            ("0000000066", 6, True, "Bad date", "Video", 0, 1, 1, 2.0),
            ("0000000077", 7, True, "Last record", "Book", 500, 0, 0, 0.0),
        ],
    )
    assert collect_sorted_rows(parsed["reviews"])[6:] == [
        ("0000000011", 7, dt.date(2002, 11, 30), "AAAAAAAAAAAAA1", 4, 2, 2),
        ("0000000044", 1, dt.date(2003, 1, 1), "AAAAAAAAAAAAA8", 5, 8, 7),
        ("0000000066", 1, None, "AAAAAAAAAAAAA9", 2, 0, 0),
        ("B000000022", 1, dt.date(2000, 12, 31), "AAAAAAAAAAAAA7", 5, 1, 1),
    ]
    assert collect_sorted_rows(parsed["similar_edges"])[4:] == [
        ("0000000011", 5, "9999999999"),
        ("0000000044", 1, "0000000011"),
    ]
    category_rows = collect_sorted_rows(parsed["categories"].drop("asin"))
    assert category_rows[2:] == [
        (1, 3, "Arts & Crafts", 3),
        (2, 1, "Books", 1),
        (2, 2, "Guides [Pocket]", 4),
    ]


@pytest.mark.parametrize("block_lines", [1, 3, 50])
def test_reassembles_records_across_block_boundaries(spark, awkward, block_lines):
    lines = Catalog(spark, awkward).table("dump_lines")
    single_block, multi_block = (
        split_records(lines, block_lines=size).first_per_asin().saved()
        for size in (10**6, block_lines)
    )
    for actual, expected in zip(
        tables.build_catalog_tables(multi_block).values(),
        tables.build_catalog_tables(single_block).values(),
    ):
        assert_dataframes_equal(actual, expected)
    per_block_columns = ("piece_end", "review_shift", "path_shift")
    actual, expected = (
        records.headers().drop(*per_block_columns).orderBy("asin")
        for records in (multi_block, single_block)
    )
    assert actual.collect() == expected.collect()
    record_texts = tables.build_record_texts(
        split_records(lines, [EVERY_BLOCK], block_lines).with_asin()
    )
    assert_dataframes_equal(record_texts, tables.assemble_records(lines))


@pytest.mark.parametrize(
    "query", [parsing.parse_reviews, parsing.assemble_records, parsing.validate_dump]
)
def test_parses_record_spanning_multiple_full_blocks(spark, tmp_path, query):
    # Synthetic record: a block of only reviews, a block of only unrecognized lines, and the ASIN on the last line.
    reviews = (
        f"2020-1-{n % 33} cutomer: A{n} rating: 5 votes: 1 helpful: 1"
        for n in range(2 * BLOCK_LINES)
    )
    text = "\n".join(
        [
            "Id: 1",
            *reviews,
            *["stray", ""] * BLOCK_LINES,
            "ASIN: LONG",
            INCREMENTAL_DUMP,
        ]
    )
    data_dir = write_tables(tmp_path, {"dump_lines": to_line_rows(text)})
    assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)


def test_with_headers_requires_every_block_to_avoid_dropping_lines(spark):
    lines = create_df(spark, "dump_lines", to_line_rows(SAMPLE_DUMP))
    with pytest.raises(ValueError, match="EVERY_BLOCK"):
        split_records(lines).with_headers(lines, ["asin"])


def test_handles_gaps_in_line_numbers(spark):
    lines = create_df(spark, "dump_lines", to_line_rows(SAMPLE_DUMP, INCREMENTAL_DUMP))
    sparse_lines = lines.selectExpr(
        "file_id", "line_no * 20000 - 50000 AS line_no", "line_text"
    )
    assert_dataframes_equal(
        tables.parse_reviews(sparse_lines), tables.parse_reviews(lines)
    )
    assert_dataframes_equal(
        *(
            tables.assemble_records(df).drop("first_line_no")
            for df in (sparse_lines, lines)
        )
    )


def test_detects_format_errors_and_count_mismatches(spark):
    lines = create_df(
        spark,
        "dump_lines",
        to_line_rows(SAMPLE_DUMP, INCREMENTAL_DUMP + "  salesrank: 1,000\nstray\n"),
    )
    assert_rows_equal(
        inspection.find_format_errors(lines).drop("line_text"),
        [
            (1, 67, "bad_date", "0000000066"),
            (2, 1, "repeated_asin", "0000000011"),
            (2, 7, "no_asin", None),
            (2, 16, "repeated_tag", "0000000100"),
            (2, 16, "bad_number", "0000000100"),
            (2, 17, "unknown_line", "0000000100"),
        ],
    )
    assert_rows_equal(
        inspection.find_count_mismatches(lines),
        [("0000000011", "total", 9, 7), ("0000000100", "total", 1, 2)],
    )


@pytest.mark.parametrize("split_bytes", [97, 2**20])
def test_preserves_line_numbers_across_input_splits(spark, tmp_path, split_bytes):
    texts = [SAMPLE_DUMP, INCREMENTAL_DUMP.replace("\n", "\r\n"), "lone\rCR\n\n\n"]
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        assert_rows_equal(
            dump_files.scan_lines(spark, write_dump_files(tmp_path, *texts)),
            to_line_rows(*texts),
        )


def test_reads_files_in_natural_sort_order(spark, tmp_path):
    dump_dir = tmp_path / "a dump+100%"
    dump_dir.mkdir()
    (dump_dir / "day 2 [a]+%20.txt").write_text("first")
    (dump_dir / "day 10.txt.gz").write_bytes(gzip.compress(b"second\n"))
    (dump_dir / "_still-copying").write_text("hidden")
    assert_rows_equal(
        dump_files.scan_lines(spark, str(dump_dir)), to_line_rows("first", "second")
    )
    assert_rows_equal(
        dump_files.scan_lines(spark, str(dump_dir / "day 10.txt.gz")),
        to_line_rows("second"),
    )


@pytest.mark.parametrize(("lines_per_part", "n_files"), [(1000, 2), (7, 14)])
def test_write_dump_round_trip(spark, tmp_path, lines_per_part, n_files):
    lines = [
        (file_id * 5, *rest)
        for file_id, *rest in to_line_rows(SAMPLE_DUMP, INCREMENTAL_DUMP)
    ]
    dump_files.write_dump(
        create_df(spark, "dump_lines", lines[::-1]),
        str(tmp_path / "dump"),
        lines_per_part,
    )
    assert len(list(tmp_path.rglob("part-*.txt"))) == n_files
    assert_rows_equal(dump_files.scan_lines(spark, str(tmp_path / "dump")), lines)
