"""Read and write reports as CSV, JSON or Parquet files that round-trip every value losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rankshelf.sources.published_files import publish_files
from rankshelf.sources.versioned import CommitLog

# The default timestamp formats truncate to milliseconds.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# RFC 4180 quoting, with whitespace preserved and no line separator auto-detection.
# Null is written as an empty field, and an empty string as "".
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_FORMAT_OPTIONS = {
    "csv": {**_CSV_OPTIONS, **_TIMESTAMP_OPTIONS},
    "json": _TIMESTAMP_OPTIONS,
    "parquet": {},
}
FORMATS = tuple(_FORMAT_OPTIONS)


def _get_format_options(file_format: str) -> dict[str, str]:
    if file_format not in _FORMAT_OPTIONS:
        raise ValueError(f"file_format must be one of {FORMATS}, not {file_format!r}")
    return _FORMAT_OPTIONS[file_format]


def write_report(report: DataFrame, folder: str, file_format: str = "parquet") -> str:
    """Write ``report`` as plain files in ``folder``, replacing any previous report, and return ``folder``."""
    if (
        file_format == "csv"
        and len(report.columns) == 1
        and not report.where(report[0].isNull()).isEmpty()
    ):
        raise ValueError(
            "A null in a one-column CSV is an empty line, which readers skip; use JSON or Parquet"
        )
    writer = report.write.options(**_get_format_options(file_format)).format(
        file_format
    )
    publish_files(
        report.sparkSession, folder, writer.save, schema=report.schema.jsonValue()
    )
    return folder


def read_report(
    spark: SparkSession, folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the latest report in ``folder`` using the schema it was written with."""
    log = CommitLog(spark, folder)
    if not log.head.version:
        raise FileNotFoundError(f"No report has been written to {folder}")
    reader = spark.read.schema(StructType.fromJson(log.head.schema)).options(
        **_get_format_options(file_format)
    )
    if file_format == "csv":
        # An empty field is read as null regardless of nullValue. A unique sentinel stops "" from becoming null too.
        reader = reader.option("nullValue", uuid.uuid4().hex)
    return reader.format(file_format).load(
        folder, pathGlobFilter=f"{log.head.folders[0]}-*"
    )
