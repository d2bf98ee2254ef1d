"""Queries for reading, parsing and validating the text dump."""

from pyspark.sql import DataFrame, SparkSession

from rankshelf.dump import inspection, tables
from rankshelf.plans import load
from rankshelf.queries.shared_sql import (
    WHITESPACE_CHARS,
    PARSE_DATE,
    PARSE_DECIMAL,
    DUMP_CTE,
    PARSE_INTEGER,
    TOKEN_PATTERN,
)
from rankshelf.sources import dump_files
from rankshelf.sources.catalog import Catalog
from rankshelf.sources.scratch import new_scratch_path


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return Catalog(spark, folder).table("dump_lines")


def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the dump's text files and return each line with its file ID and line number."""
    return dump_files.scan_lines(spark, dump_files.unpack_dump(_lines(spark, folder)))


SCAN_LINES_SQL = """
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS line_no, line_text FROM dump_lines
"""


def assemble_records(spark: SparkSession, folder: str) -> DataFrame:
    """Concatenate the lines of each product record into a single string."""
    return tables.assemble_records(_lines(spark, folder))


ASSEMBLE_RECORDS_SQL = f"""{DUMP_CTE}
SELECT file_id, first_line_no, asin, count(*) AS n_lines,
       string_agg(rtrim(line_text, {WHITESPACE_CHARS}), chr(10) ORDER BY line_no) AS record_text
FROM record_lines JOIN records USING (file_id, first_line_no) WHERE len(token) > 0 GROUP BY ALL
"""


def scan_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read each product's ASIN and full record text from the dump's text files."""
    return tables.scan_records(
        spark, dump_files.unpack_dump(_lines(spark, folder))
    ).select("asin", "record_text")


SCAN_RECORDS_SQL = f"SELECT asin, record_text FROM ({ASSEMBLE_RECORDS_SQL})"


def parse_products(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the dump into one typed row per product record."""
    return tables.parse_products(_lines(spark, folder))


PARSE_PRODUCTS_SQL = (
    f"{DUMP_CTE} SELECT {', '.join(tables.PRODUCT_COLUMNS)} FROM records"
)


def parse_asins(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the ASIN from each product record."""
    return tables.parse_products(_lines(spark, folder), ["asin"])


PARSE_ASINS_SQL = f"{DUMP_CTE} SELECT asin FROM records"


def parse_salesranks(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the sales rank from each product record."""
    return tables.parse_products(_lines(spark, folder), ["asin", "salesrank"])


PARSE_SALESRANKS_SQL = f"{DUMP_CTE} SELECT asin, salesrank FROM records"


def parse_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the full group name from each product record."""
    return tables.parse_products(_lines(spark, folder), ["asin", "product_group"])


PARSE_GROUPS_SQL = f"{DUMP_CTE} SELECT asin, product_group FROM records"


def parse_review_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the declared review counts and average rating from each product record."""
    return tables.parse_products(
        _lines(spark, folder),
        ["asin", "reviews_total", "reviews_downloaded", "avg_rating"],
    )


PARSE_REVIEW_HEADERS_SQL = f"{DUMP_CTE} SELECT asin, reviews_total, reviews_downloaded, avg_rating FROM records"


def parse_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the dump into one typed row per review."""
    return tables.parse_reviews(_lines(spark, folder))


PARSE_REVIEWS_SQL = f"""{DUMP_CTE}
SELECT asin, review_seq, review_date, customer_id, rating, votes, helpful FROM dump_reviews
"""


def parse_similar_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Parse similar-product lists into one row per edge."""
    return tables.parse_similar_edges(_lines(spark, folder))


PARSE_SIMILAR_EDGES_SQL = (
    f"{DUMP_CTE} SELECT asin, similar_pos, similar_asin FROM dump_edges"
)


def parse_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Parse category paths into one row per node."""
    return tables.parse_categories(_lines(spark, folder))


PARSE_CATEGORIES_SQL = f"{DUMP_CTE} SELECT * EXCLUDE (is_first) FROM dump_categories"


def filter_lines_by_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Return dump lines that contain a default search tag at any position, with the text and tokens after it."""
    return inspection.filter_lines_by_tag(_lines(spark, folder))


FILTER_LINES_BY_TAG_SQL = f"""
SELECT file_id, line_no, trim(needle, ' :') AS tag, string_split(line_text, needle)[2] AS text_after,
       regexp_extract_all(text_after, {TOKEN_PATTERN})[1] AS first_token,
       len(regexp_extract_all(text_after, {TOKEN_PATTERN})) AS n_tokens
FROM (SELECT *, unnest({list(inspection.SEARCH_TAGS)}) AS needle FROM dump_lines) WHERE contains(line_text, needle)
"""


def validate_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the record format and return quarantined lines with their location and error type."""
    quarantined_df, _ = load.validate_dump(
        _lines(spark, folder), new_scratch_path(spark, "validation")
    )
    return quarantined_df


VALIDATE_DUMP_SQL = f"""{DUMP_CTE},
checked AS (
    SELECT file_id, line_no, asin, line_text, unnest([
        CASE WHEN kind = 'Id:' AND asin IS NULL THEN 'no_asin' END,
        CASE WHEN kind = 'Id:' AND NOT is_first THEN 'repeated_asin' END,
        CASE WHEN kind LIKE '%:' AND nth > 1 THEN 'repeated_tag' END,
        CASE WHEN kind = 'Id:' AND {PARSE_INTEGER.format("rest")} IS NULL
               OR kind = 'salesrank:' AND {PARSE_INTEGER.format("token[2]")} IS NULL
               OR kind = 'reviews:' AND {PARSE_INTEGER.format("token[3]")} IS NULL
               OR kind IN ('reviews:', 'review') AND {PARSE_INTEGER.format("token[5]")} IS NULL
               OR kind = 'reviews:' AND {PARSE_DECIMAL.format("token[8]")} IS NULL
               OR kind = 'review' AND {PARSE_INTEGER.format("token[7]")} IS NULL
               OR kind = 'review' AND {PARSE_INTEGER.format("token[9]")} IS NULL THEN 'bad_number' END,
        CASE WHEN kind = 'review' AND {PARSE_DATE.format("token[1]")} IS NULL THEN 'bad_date' END,
        CASE WHEN kind IS NULL AND len(token) > 0 AND token <> ['discontinued', 'product'] THEN 'unknown_line' END
    ]) AS problem
    FROM record_lines LEFT JOIN records USING (file_id, first_line_no)
)
SELECT file_id, line_no, problem, asin, line_text FROM checked WHERE problem IS NOT NULL
"""


def dump_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report mismatches between each dump record's declared counts and its actual entry counts."""
    return inspection.find_count_mismatches(_lines(spark, folder))


DUMP_COUNT_AUDIT_SQL = f"""{DUMP_CTE},
counts AS (
    SELECT file_id, first_line_no,
           count(*) FILTER (kind = 'path') AS n_paths, count(*) FILTER (kind = 'review') AS n_reviews
    FROM record_lines GROUP BY ALL
), checks AS (
    SELECT asin, unnest(['similar', 'categories', 'total', 'downloaded']) AS counter,
           unnest([similar_declared, categories_declared, reviews_total, reviews_downloaded]) AS declared,
           unnest([coalesce(len(similar_asins), 0), n_paths, n_reviews, n_reviews]) AS listed
    FROM dump_products JOIN counts USING (file_id, first_line_no)
)
SELECT * FROM checks WHERE coalesce(declared, 0) <> listed
"""
