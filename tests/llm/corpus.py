"""Synthetic test documents and DataFrame helpers."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score predicted lang_pred n_tokens n_bytes label count rank shard place row kept common word term segment start "
    "length offset bucket first component parent fingerprint block norm band part precedence payload original n"
).split()
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed: int, n_words: int, syllables: str = "the an er ing st ou re on ti ble"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (1, generate_text(1, 60)),
    (2, None),
    (3, ""),
    (4, " \t\r\n "),
    (5, "One"),
    (
        6,
        "It's 1984!!  Ünïcode İstanbul ΣΑΣ é 日本語 🙂 \x00 <|endoftext|>x<|ENDOFTEXT|>",
    ),
    (7, generate_text(7, 30_000)),
    (8, "ab" * 3000),
    (9, "12 34 -- ??"),
    (10, generate_text(10, 40)),
    (10, generate_text(10, 40)),
    (None, generate_text(11, 40)),
    (-12, generate_text(1, 60)),
]


def create_df(spark, rows, schema: str):
    """Create a DataFrame from the rows, adding extra columns to expose column name collisions in operators."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
    return df.coalesce(2).withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMNS
            if name not in arrow_schema.names
        }
    )


def documents(spark, rows):
    return create_df(spark, rows, "doc_id long, text string")


def tokenize(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(ASCII_LOWER))


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
