"""Tests for batch job outputs, idempotent reruns and crash recovery."""

from pathlib import Path

import pytest
from rankshelf.dump import rendering
from rankshelf.dump.records import split_records
from rankshelf.plans import dump_reports, load
from rankshelf.plans.staging import StagingArea
from rankshelf.schemas import CATALOG_KEYS
from rankshelf.sources.versioned import CommitLog, VersionedTable
from tests.sample_dump import (
    SAMPLE_DUMP,
    INCREMENTAL_DUMP,
    to_line_rows,
    write_dump_files,
)
from tests.support import (
    assert_rows_equal,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    written_plans,
)


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the Spark application."""


def crash_before_commit(patch, table=""):
    """Patch commits to fail, after the data is written, for tables whose path ends with ``table``."""
    original_commit = CommitLog.commit

    def failing_commit(log, *args, **kwargs):
        if log.root.endswith(table):
            raise SimulatedCrash
        original_commit(log, *args, **kwargs)

    patch.setattr(CommitLog, "commit", failing_commit)


def _collect_catalog_rows(catalog):
    return {name: collect_sorted_rows(catalog.table(name)) for name in CATALOG_KEYS}


def test_restart_builds_only_missing_reports(spark, tmp_path, monkeypatch):
    dump = write_dump_files(tmp_path / "dump", SAMPLE_DUMP, INCREMENTAL_DUMP)
    output = str(tmp_path / "reports")

    def get_versions():
        return [
            CommitLog(spark, f"{output}/{name}").head.version
            for name in dump_reports.REPORTS
        ]

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_commit(patch, "dump_top_rated")
        dump_reports.run_reports(spark, dump, output)
    assert get_versions() == [1, 1, 1, 1, 1, 0]
    for _ in range(2):
        summary = dump_reports.run_reports(spark, dump, output)
        assert get_versions() == [1] * 6
    assert_rows_equal(
        summary, zip(dump_reports.REPORTS, [10, 18, 2, 5, 6, 7], [5, 5, 1, 4, 6, 7])
    )


def test_rebuilds_report_when_asins_or_input_files_change(spark, tmp_path):
    dump = write_dump_files(tmp_path / "dump", SAMPLE_DUMP)
    output = str(tmp_path / "reports")
    name = "dump_yearly_rating"
    asins = ["0000000044", "0000000100"]
    assert_rows_equal(
        dump_reports.run_reports(spark, dump, output, names=[name]), [(name, 4, 3)]
    )
    assert_rows_equal(
        dump_reports.run_reports(spark, dump, output, asins, [name]), [(name, 1, 1)]
    )
    (tmp_path / "dump" / "later.txt").write_text(INCREMENTAL_DUMP)
    assert_rows_equal(
        dump_reports.run_reports(spark, dump, output, asins, [name]), [(name, 2, 2)]
    )


def test_load_quarantines_invalid_records_and_overwrites_on_rerun(spark, tmp_path):
    output = str(tmp_path / "catalog")
    load.load_catalog(
        spark, write_dump_files(tmp_path / "old", INCREMENTAL_DUMP), output
    )
    catalog = load.load_catalog(
        spark, write_dump_files(tmp_path / "new", SAMPLE_DUMP, INCREMENTAL_DUMP), output
    )
    assert [len(rows) for rows in _collect_catalog_rows(catalog).values()] == [
        9,
        12,
        6,
        5,
    ]
    rejected = [
        (2, 1, "repeated_asin", "0000000011", 8, True, None, "DVD", 1, 1, 1, 5.0),
        (2, 7, "no_asin", None, 9, False, "Nameless"),
    ]
    assert_rows_equal(VersionedTable(spark, f"{output}/quarantine").read(), rejected)


def test_rejects_duplicate_keys(spark):
    tables = {
        "products": create_df(spark, "products", ["a", "b"]),
        "reviews": create_df(spark, "reviews", [("a", 1)] * 2),
    }
    with pytest.raises(ValueError, match="{'reviews': 1}"):
        load.check_unique_keys(tables)


def test_staging_loads_each_file_exactly_once_across_restarts(
    spark, tmp_path, monkeypatch
):
    dump = write_dump_files(tmp_path / "dump", SAMPLE_DUMP, INCREMENTAL_DUMP, "")
    root = str(tmp_path / "staging")
    assert StagingArea(spark, root).load(dump, max_files=1) == 1
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_commit(patch)
        StagingArea(spark, root).load(dump)
    (tmp_path / "dump" / "arrived-late.txt").write_text("Only a banner\n")
    assert StagingArea(spark, root).load(dump, files_per_batch=2) == 3

    paths_before = sorted(tmp_path.rglob("*"))
    staging = StagingArea(spark, root)
    assert staging.load(dump) == 0 and sorted(tmp_path.rglob("*")) == paths_before
    assert collect_sorted_rows(staging.table("ledger")) == [
        (1, "crawl-1.txt", 76, 8, 8, 10),
        (2, "arrived-late.txt", 1, 0, 0, 0),
        (3, "crawl-2.txt", 15, 3, 2, 3),
        (4, "crawl-3.txt", 0, 0, 0, 0),
    ]
    assert collect_sorted_rows(
        staging.table("products").groupBy("file_id").count()
    ) == [(1, 8), (3, 2)]
    assert collect_sorted_rows(staging.table("reviews").groupBy("file_id").count()) == [
        (1, 10),
        (3, 3),
    ]


def test_staging_compacts_small_batches_without_losing_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("rankshelf.sources.versioned.MAX_LAYERS", 2)
    dump = write_dump_files(tmp_path / "dump", INCREMENTAL_DUMP, SAMPLE_DUMP)
    root = str(tmp_path / "staging")
    StagingArea(spark, root).load(dump, files_per_batch=1)
    staging = StagingArea(spark, root)
    assert len(CommitLog(spark, root).head.folders) == 1 and staging.pending(dump) == []
    assert collect_sorted_rows(staging.table("ledger")) == [
        (1, "crawl-1.txt", 15, 3, 2, 3),
        (2, "crawl-2.txt", 76, 8, 8, 10),
    ]
    assert (staging.table("products").count(), staging.table("reviews").count()) == (
        10,
        13,
    )


def test_staging_rejects_file_id_already_in_ledger(spark, tmp_path):
    dump = write_dump_files(tmp_path / "dump", INCREMENTAL_DUMP)
    root = str(tmp_path / "staging")
    StagingArea(spark, root).load(dump)
    (tmp_path / "dump" / "file_id=1").write_text(INCREMENTAL_DUMP)
    with pytest.raises(ValueError, match="file_id=1"):
        StagingArea(spark, root).load(dump)


def test_text_jobs_write_no_raw_lines_and_clean_up_checkpoints(spark, tmp_path):
    dump = write_dump_files(tmp_path / "dump", INCREMENTAL_DUMP)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/*"))
    with written_plans() as writes:
        load.load_catalog(spark, dump, str(tmp_path / "catalog"))
        dump_reports.run_reports(
            spark,
            dump,
            str(tmp_path / "reports"),
            ["0000000100"],
            ["dump_yearly_rating"],
        )
        StagingArea(spark, str(tmp_path / "staging")).load(dump)
    assert writes and not any(
        {"value", "line_text"} & set(columns) for columns, _ in writes
    )
    assert set(checkpoint_dir.glob("*/*")) == checkpoints_before


def test_single_product_report_prunes_blocks_before_shuffle(spark):
    lines = create_df(spark, "dump_lines", to_line_rows(SAMPLE_DUMP, INCREMENTAL_DUMP))
    filtered_records = (
        split_records(lines, block_lines=8).first_per_asin().of_products(["0000000100"])
    )
    assert collect_sorted_rows(filtered_records.lines, "file_id", "line_no") == [
        (2, line_no) for line_no in range(8, 16)
    ]
    plan = get_physical_plan(
        dump_reports.build_report("dump_yearly_rating", lines, ["0000000100"])
    )
    assert plan.index("Exchange hashpartitioning(block") < plan.index(
        "BroadcastHashJoin"
    )


def test_export_dump_round_trip(spark, tmp_path):
    catalog = load.load_catalog(
        spark,
        write_dump_files(tmp_path / "dump", SAMPLE_DUMP),
        str(tmp_path / "catalog"),
    )
    for _ in range(2):
        rendering.export_dump(*catalog.tables(*CATALOG_KEYS), str(tmp_path / "export"))
    text = "".join(path.read_text() for path in (tmp_path / "export").glob("v*.txt"))
    assert text.count("Id:   0\nASIN: 0000000000\n  discontinued product\n\n") == 1
    assert _collect_catalog_rows(
        load.load_catalog(spark, str(tmp_path / "export"), str(tmp_path / "again"))
    ) == _collect_catalog_rows(catalog)


def test_exports_ratings_without_scientific_notation(spark):
    expected_text = {
        4.0: "4",
        40.0: "40",
        0.0: "0",
        -4.25: "-4.25",
        1.5e-5: "0.000015",
        1.2e10: "12000000000",
        1e999: "?",
    }
    rows = [
        {"asin": text, "has_details": True, "avg_rating": rating}
        for rating, text in expected_text.items()
    ]
    tables = [
        create_df(spark, name, rows if name == "products" else [])
        for name in CATALOG_KEYS
    ]
    lines = collect_sorted_rows(
        rendering.record_lines(*tables).where("line_text LIKE '%avg rating%'"),
        "asin",
        "line_text",
    )
    assert [line.split()[-1] for _, line in lines] == sorted(expected_text.values())
