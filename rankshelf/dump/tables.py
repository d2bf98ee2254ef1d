"""Build the four typed catalog tables from dump records.

The ``parse_*`` functions take a line table directly and read only the lines they need. With ``first_only`` they
deduplicate by asin, keeping the first record; otherwise every record with a non-null asin is included.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode, rtrim

from rankshelf.dump.records import EVERY_BLOCK, Records, split_records
from rankshelf.functions import record_format
from rankshelf.functions.expressions import named_exprs, evaluate_once
from rankshelf.functions.text import WHITESPACE_CHARS
from rankshelf.schemas import get_column_names
from rankshelf.sources.dump_files import scan_lines

PRODUCT_COLUMNS = tuple(get_column_names("products"))


def get_required_header_kinds(columns: Collection[str]) -> list[str]:
    """Return the header line kinds needed to produce ``columns``."""
    return [
        kind
        for kind, parsers in record_format.HEADER_FIELD_PARSERS.items()
        if not parsers.keys().isdisjoint(columns)
    ]


def extract_reviews(
    records: Records, within_total: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per review, plus the line columns in ``keep``. ``within_total`` caps at the declared total."""
    if within_total:
        lines = records.list_lines("review", ["asin", "reviews_total"]).where(
            "position <= reviews_total"
        )
    else:
        lines = records.list_lines("review", ["asin"])
    parsed = lines.withColumns(
        record_format.parse_review_fields("line_text")
    ).withColumnRenamed("position", "review_seq")
    return parsed.select(*get_column_names("reviews"), *keep)


def extract_categories(records: Records) -> DataFrame:
    """Explode category paths into one row per node."""
    paths = records.list_lines("path", ["asin"])
    nodes = paths.select(
        "asin",
        "position",
        posexplode(record_format.split_category_path("line_text")).alias(
            "index", "node"
        ),
    )
    return nodes.withColumns(record_format.parse_node_fields("node")).selectExpr(
        "asin",
        "position AS path_pos",
        "index + 1L AS depth",
        "category_name",
        "category_id",
    )


def extract_similar_edges(headers: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode each header's similar-product list into one row per edge, retaining the header columns in ``keep``."""
    # With a plain posexplode, Spark adds a non-empty filter on the list, which would parse it two more times.
    exploded = headers.selectExpr(
        "asin", *keep, "posexplode_outer(similar_asins) AS (index, similar_asin)"
    )
    return exploded.where("index IS NOT NULL").selectExpr(
        "asin", "index + 1L AS similar_pos", "similar_asin", *keep
    )


def build_catalog_tables(records: Records) -> dict[str, DataFrame]:
    """Return all four catalog tables, keyed by table name."""
    return {
        "products": records.headers().select(*PRODUCT_COLUMNS),
        "reviews": extract_reviews(records),
        "similar_edges": extract_similar_edges(records.headers()),
        "categories": extract_categories(records),
    }


def _parse_records(
    lines: DataFrame, kinds: Collection[str], first_only: bool
) -> Records:
    records = split_records(lines, kinds)
    return records.first_per_asin() if first_only else records.with_asin()


def parse_products(
    lines: DataFrame, columns: Sequence[str] = PRODUCT_COLUMNS, first_only: bool = False
) -> DataFrame:
    """Parse the ``products`` table from dump lines, optionally selecting only ``columns``."""
    return (
        _parse_records(lines, get_required_header_kinds(columns), first_only)
        .headers()
        .select(*columns)
    )


def parse_reviews(lines: DataFrame, first_only: bool = False) -> DataFrame:
    """Parse the ``reviews`` table from dump lines, ignoring the declared review totals."""
    return extract_reviews(_parse_records(lines, ["review"], first_only))


def parse_similar_edges(lines: DataFrame, first_only: bool = False) -> DataFrame:
    """Parse the ``similar_edges`` table from dump lines."""
    return extract_similar_edges(
        _parse_records(lines, ["similar"], first_only).headers()
    )


def parse_categories(lines: DataFrame, first_only: bool = False) -> DataFrame:
    """Parse the ``categories`` table from dump lines."""
    return extract_categories(_parse_records(lines, ["path"], first_only))


def build_record_texts(records: Records) -> DataFrame:
    """Concatenate each record's lines into ``record_text``, trimming trailing whitespace and dropping empty lines.

    Lines are concatenated per fragment first, so the final aggregation combines only a few large strings per record.
    """
    trimmed = records.lines.select(
        "file_id",
        "line_no",
        evaluate_once(rtrim("line_text", lit(WHITESPACE_CHARS))).alias("text"),
    )
    lines = records.with_headers(trimmed.where("text <> ''"), ["first_line_no", "asin"])
    fragments = lines.groupBy("first_line_no", "file_id", "block", "asin").agg(
        *named_exprs(
            n_lines="count(*)",
            text=_concat_lines_sql("collect_list(struct(line_no, text))"),
        )
    )
    return fragments.groupBy("file_id", "first_line_no", "asin").agg(
        *named_exprs(
            n_lines="sum(n_lines)",
            record_text=_concat_lines_sql("collect_list(struct(block, text))"),
        )
    )


def _concat_lines_sql(indexed_texts_sql: str) -> str:
    return rf"array_join(sort_array({indexed_texts_sql}).text, '\n')"


def assemble_records(lines: DataFrame) -> DataFrame:
    """Apply ``build_record_texts`` to every dump record with a non-null asin."""
    return build_record_texts(split_records(lines, [EVERY_BLOCK]).with_asin())


def scan_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the dump text files at ``path`` and apply ``assemble_records``."""
    return assemble_records(scan_lines(spark, path))
