"""The product record format, shared by text dumps and the record feed.

::

    Id:   17
    ASIN: BZ0000000Q
      title: Field Notes
      group: Book
      salesrank: 5120
      similar: 2  0000000011  BZ0000000R
      categories: 1
       |Osk Hall[71]|Themes[72]
      reviews: total: 1  downloaded: 1  avg rating: 4.5
        2021-6-9  cutomer: A0EXAMPLE0001  rating: 5  votes: 3  helpful: 2

Every line has at most one *kind*. Header kinds occur once per record; if one is duplicated, the first line is used.
List kinds occur any number of times and are numbered from 1. A tag is recognized only as a line's first token, so tags
inside a title are plain text.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    isnotnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    rlike,
    startswith,
    substr,
    when,
)

from rankshelf.functions import text
from rankshelf.functions.text import WHITESPACE, INTEGER, NON_WHITESPACE, TOKEN_END

# Tag names, without the trailing colon. The "cutomer" misspelling is part of the source format.
ID_TAG = "Id"
HEADER_TAGS = (
    "ASIN",
    "title",
    "group",
    "salesrank",
    "similar",
    "categories",
    "reviews",
)
CUSTOMER_TAG = "cutomer"

HEADER_KINDS = (ID_TAG, *HEADER_TAGS)
LIST_KINDS = ("review", "path")
ALL_KINDS = (*HEADER_KINDS, *LIST_KINDS)

_FILLER_PATTERN = (
    rf"\A{WHITESPACE}*+(?:discontinued{WHITESPACE}++product{WHITESPACE}*+)?\z"
)
_LIST_PATTERNS = {
    "review": rf"\A{WHITESPACE}*+[0-9]{NON_WHITESPACE}*+{WHITESPACE}++{CUSTOMER_TAG}:{TOKEN_END}",
    "path": rf"\A{WHITESPACE}*+\|",
}

_NODE_PATTERN = r"[^| \t\r\n](?:[^|]*[^| \t\r\n])?"
_NODE_ID_PATTERN = rf"\[({INTEGER})\]\z"

# Field parsers by header kind. Each takes the header line, which is null if the record has no line of that kind.
HEADER_FIELD_PARSERS = {
    ID_TAG: {
        "product_id": lambda line: text.cast_number(
            substr(line, lit(len(f"{ID_TAG}:") + 1)), "bigint"
        )
    },
    "ASIN": {"asin": lambda line: text.token_at(line, 1)},
    "title": {"title": text.text_after_first_token},
    "group": {"has_details": isnotnull, "product_group": text.text_after_first_token},
    "salesrank": {"salesrank": lambda line: text.integer_at(line, 1)},
    "similar": {
        "similar_declared": lambda line: text.integer_at(line, 1),
        "similar_asins": lambda line: text.token_tail(line, 2),
    },
    "categories": {"categories_declared": lambda line: text.integer_at(line, 1)},
    "reviews": {
        "reviews_total": lambda line: text.integer_at(line, 2),
        "reviews_downloaded": lambda line: text.integer_at(line, 4),
        "avg_rating": lambda line: text.decimal_at(line, 7),
    },
}


def is_list_line(line: Column | str, kind: str) -> Column:
    """Return whether ``line`` matches the given list ``kind``."""
    return rlike(line, lit(_LIST_PATTERNS[kind]))


def is_filler(line: Column | str) -> Column:
    """Return whether ``line`` is blank or a discontinued-product notice. Such lines are valid but have no kind."""
    return rlike(line, lit(_FILLER_PATTERN))


def classify_line(line: Column | str, kinds: Collection[str] = ALL_KINDS) -> Column:
    """Return the kind of ``line`` if it is an Id line or one of ``kinds``, otherwise null."""
    kind_expr = when(startswith(line, lit(f"{ID_TAG}:")), ID_TAG)
    for list_kind in LIST_KINDS:
        if list_kind in kinds:
            kind_expr = kind_expr.when(is_list_line(line, list_kind), list_kind)
    tag_pattern = "|".join(tag for tag in HEADER_TAGS if tag in kinds)
    return kind_expr.otherwise(
        text.null_if_empty(
            regexp_extract(line, rf"\A{WHITESPACE}*+({tag_pattern}):{TOKEN_END}", 1)
        )
    )


def extract_header_line(record_text: Column | str, kind: str) -> Column:
    """Extract the first header line of ``kind`` from a full record's text. Only LF is treated as a line terminator."""
    prefix_pattern = f"{ID_TAG}:" if kind == ID_TAG else rf"[ \t\r]*+{kind}:{TOKEN_END}"
    return regexp_substr(record_text, lit(f"(?dm)^{prefix_pattern}.*"))


def parse_header_fields(kind: str, line: Column | str) -> dict[str, Column]:
    """Parse a header line of ``kind`` into typed columns, keyed by field name."""
    return {name: parser(line) for name, parser in HEADER_FIELD_PARSERS[kind].items()}


def parse_review_fields(line: Column | str) -> dict[str, Column]:
    """Parse a review line into typed columns, keyed by field name. Fields are located by token position only."""
    return {
        "review_date": text.date_at(line, 0),
        "customer_id": text.token_at(line, 2),
        "rating": text.integer_at(line, 4),
        "votes": text.integer_at(line, 6),
        "helpful": text.integer_at(line, 8),
    }


def split_category_path(line: Column | str) -> Column:
    """Split a pipe-delimited category path into trimmed, non-empty nodes."""
    return regexp_extract_all(line, lit(_NODE_PATTERN), 0)


def parse_node_fields(node: Column | str) -> dict[str, Column]:
    """Parse the name and ID of a path node such as ``Themes[72]``. With no trailing ID, the whole node is the name."""
    return {
        "category_name": text.null_if_empty(
            text.trim_whitespace(regexp_replace(node, _NODE_ID_PATTERN, ""))
        ),
        "category_id": regexp_extract(node, _NODE_ID_PATTERN, 1).try_cast("bigint"),
    }
