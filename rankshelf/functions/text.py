"""Column expressions for parsing tokens, numbers and dates from dump text.

Whitespace means only space, tab, CR and LF, so a non-breaking space stays part of a title. Tokens are runs of
non-whitespace characters, indexed from 0. Missing or malformed values become null instead of raising, whether or not
ANSI mode is enabled.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    contains,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split_part,
    when,
    year,
)

WHITESPACE_CHARS = " \t\r\n"
WHITESPACE = r"[ \t\r\n]"
NON_WHITESPACE = r"[^ \t\r\n]"
TOKEN = f"{NON_WHITESPACE}++"
TOKEN_END = f"(?!{NON_WHITESPACE})"

# Patterns for values in the dump. Eighteen digits always fit in a bigint, and year 0 is not a valid year.
INTEGER = "-?[0-9]{1,18}"
DECIMAL = INTEGER + r"(?:\.[0-9]+)?"
DATE = "(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"

_NUMBER_PATTERNS = {"bigint": INTEGER, "double": DECIMAL}


def _extract_matching_token(text: Column | str, index: int, pattern: str) -> Column:
    """Return the token at ``index`` if it fully matches ``pattern``, otherwise an empty string.

    Uses a single regex match to avoid building a token array.
    """
    return regexp_extract(
        text,
        rf"\A{WHITESPACE}*+{f'{TOKEN}{WHITESPACE}++' * index}({pattern}){TOKEN_END}",
        1,
    )


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITESPACE_CHARS))


def tokens(text: Column | str) -> Column:
    """Split ``text`` into an array of tokens."""
    return regexp_extract_all(text, lit(TOKEN), 0)


def token_at(text: Column | str, index: int) -> Column:
    """Return the token at ``index``."""
    return null_if_empty(_extract_matching_token(text, index, TOKEN))


def token_tail(text: Column | str, skip: int) -> Column:
    """Return the tokens after the first ``skip`` as an array, which may be empty."""
    return tokens(regexp_replace(text, rf"\A(?:{WHITESPACE}*+{TOKEN}){{0,{skip}}}", ""))


def integer_at(text: Column | str, index: int) -> Column:
    """Parse the token at ``index`` as a bigint."""
    return _extract_matching_token(text, index, INTEGER).try_cast("bigint")


def decimal_at(text: Column | str, index: int) -> Column:
    """Parse the token at ``index`` as a double."""
    return _extract_matching_token(text, index, DECIMAL).try_cast("double")


def date_at(text: Column | str, index: int) -> Column:
    """Parse the token at ``index`` as a year-month-day date, with optional zero padding."""
    return _extract_matching_token(text, index, DATE).try_cast("date")


def cast_number(text: Column | str, data_type: str) -> Column:
    """Parse the whole of ``text`` as a ``"bigint"`` or ``"double"``, ignoring surrounding whitespace.

    Stricter than Spark's cast, which would accept ``+5``, ``1e3`` and ``NaN``.
    """
    if data_type not in _NUMBER_PATTERNS:
        raise ValueError(
            f"data_type must be one of {sorted(_NUMBER_PATTERNS)}, not {data_type!r}"
        )
    return regexp_extract(
        text, rf"\A{WHITESPACE}*+({_NUMBER_PATTERNS[data_type]}){WHITESPACE}*+\z", 1
    ).try_cast(data_type)


def review_year(text: Column | str) -> Column:
    """Extract the year from the date at the start of ``text``."""
    return year(date_at(text, 0)).cast("bigint")


def text_after_tag(text: Column | str, tag: Column) -> Column:
    """Return the untrimmed text after the first ``tag``, up to the next one or the end; null if ``tag`` is absent."""
    return when(contains(text, tag), split_part(text, tag, lit(2)))


def text_after_first_token(text: Column | str) -> Column:
    """Return the trimmed text after the first token, or null if there is none."""
    return null_if_empty(
        regexp_extract(
            text, rf"(?s)\A{WHITESPACE}*+{TOKEN}{WHITESPACE}++(.*{NON_WHITESPACE})", 1
        )
    )
