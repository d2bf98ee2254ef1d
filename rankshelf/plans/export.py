"""Export a report in multiple file formats for downstream systems."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rankshelf.sources.parallel import run_concurrently
from rankshelf.sources.report_files import FORMATS, read_report, write_report


def export_report(
    report: DataFrame, output_dir: str, formats: Sequence[str] = FORMATS
) -> DataFrame:
    """Write ``report`` to ``<output_dir>/<format>`` for each format; return the written rows with ``file_format``."""
    spark = report.sparkSession
    run_concurrently(
        spark,
        [partial(write_report, report, f"{output_dir}/{fmt}", fmt) for fmt in formats],
    )
    exported_dfs = (
        read_report(spark, f"{output_dir}/{fmt}", fmt).select(
            lit(fmt).alias("file_format"), "*"
        )
        for fmt in formats
    )
    return reduce(DataFrame.unionByName, exported_dfs)
