"""Search a dump and validate it against the record format."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, isnull, when

from rankshelf.dump.records import EVERY_BLOCK, split_records
from rankshelf.functions import text
from rankshelf.functions.expressions import evaluate_once
from rankshelf.functions.record_format import (
    HEADER_KINDS,
    ID_TAG,
    HEADER_TAGS,
    parse_header_fields,
    is_filler,
    classify_line,
    parse_review_fields,
)
from rankshelf.operators.filters import match_substrings

# Default substrings for tag searches. Leading and trailing spaces are significant.
SEARCH_TAGS = (
    "ASIN: ",
    " group: ",
    "salesrank: ",
    "similar: ",
    "reviews: ",
    "rating: ",
)


def filter_lines_by_tag(
    lines: DataFrame, tags: Iterable[str] = SEARCH_TAGS
) -> DataFrame:
    """Return one row per line and matching tag, with the text after the tag. Tags match anywhere, even in a title."""
    matches = match_substrings(lines, "line_text", tags, "tag")
    with_text_after = matches.withColumn(
        "text_after", text.text_after_tag("line_text", col("tag"))
    )
    return with_text_after.withColumn("tokens", text.tokens("text_after")).selectExpr(
        "file_id",
        "line_no",
        "btrim(tag, ' :') AS tag",
        "text_after",
        "get(tokens, 0) AS first_token",
        "CAST(size(tokens) AS bigint) AS n_tokens",
    )


def _any_null(fields: Iterable[Column]) -> Column:
    return reduce(operator.or_, map(isnull, fields))


def _build_line_checks() -> dict[str, Column]:
    """Return the error predicates that need only a line's text and ``kind``, keyed by problem name."""
    review_fields = parse_review_fields("line_text")
    is_review = expr("kind = 'review'")
    bad_number = when(
        is_review,
        _any_null(review_fields[name] for name in ("rating", "votes", "helpful")),
    )
    for kind in (ID_TAG, "salesrank", "reviews"):
        bad_number = bad_number.when(
            expr(f"kind = '{kind}'"),
            _any_null(parse_header_fields(kind, "line_text").values()),
        )
    return {
        "bad_number": bad_number,
        "bad_date": is_review & isnull(review_fields["review_date"]),
        "unknown_line": isnull("kind") & ~is_filler("line_text"),
    }


def find_format_errors(lines: DataFrame) -> DataFrame:
    """Return one row per record line and detected ``problem``, with the record's asin. File banners are not checked.

    Valid review and path lines make up most of a dump, so they are filtered out at the scan, before any shuffle.
    """
    line_checks = _build_line_checks()
    first_occurrence_cases = " ".join(
        f"WHEN '{tag}' THEN {tag}_line_no" for tag in HEADER_TAGS
    )
    checks = {
        "no_asin": expr(f"kind = '{ID_TAG}' AND rejection = 'no_asin'"),
        "repeated_asin": expr(f"kind = '{ID_TAG}' AND rejection = 'repeated_asin'"),
        "repeated_tag": expr(f"line_no > CASE kind {first_occurrence_cases} END"),
        **line_checks,
    }
    classified = lines.withColumn("kind", evaluate_once(classify_line("line_text")))
    candidates = classified.where(
        reduce(operator.or_, line_checks.values(), expr(f"kind IN {HEADER_KINDS}"))
    )
    records = split_records(lines, [*HEADER_TAGS, EVERY_BLOCK]).with_rejections()
    enriched = records.with_headers(
        candidates, ["asin", "rejection", *(f"{tag}_line_no" for tag in HEADER_TAGS)]
    )
    problems = array(
        *(when(condition, problem) for problem, condition in checks.items())
    )
    errors = enriched.withColumn("problem", explode(problems)).where(
        "problem IS NOT NULL"
    )
    return errors.select("file_id", "line_no", "problem", "asin", "line_text")


def find_count_mismatches(lines: DataFrame) -> DataFrame:
    """Return one row per product and ``counter`` whose ``declared`` count differs from the actual ``listed`` count."""
    records = split_records(
        lines, ["similar", "categories", "reviews", "review", "path"]
    ).first_per_asin()
    counters = records.headers().selectExpr(
        "asin",
        """stack(4, 'similar', similar_declared, coalesce(array_size(similar_asins), 0L),
                    'categories', categories_declared, n_path_lines,
                    'total', reviews_total, n_review_lines,
                    'downloaded', reviews_downloaded, n_review_lines) AS (counter, declared, listed)""",
    )
    return counters.where("coalesce(declared, 0) <> listed")
