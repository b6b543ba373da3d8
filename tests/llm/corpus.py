"""Builders for small test corpora. All texts are synthetic, and some are deliberately malformed."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "twice",
    "twice",
    "It's  THEIR'S ,  isn't it ?\n\n  Yes. ",
    "ΟΔΟΣ ΟΔΟΣ. İstanbul Straße ǅ µ ÿ É",
    "e\u0301 \u0301 no\u00a0 break\u2003 wide\u3000 \u0085 x \u2581 y",
    "x<|endoftext|>  <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "\x00 \x1c \x7f \u00ad 12 345,6 ½",
    "🏀🏀 篮球比赛很精彩 Баскетбол",
    "a" * 700,
    "ab " * 5_000,
]
# Names that could collide with an operator's temporary columns.
INTERNAL_COLUMN_NAMES = [
    f"{prefix}{name}"
    for prefix in ("", "_", "__")
    for name in (
        "id",
        "lines",
        "dropped",
        "result",
        "found",
        "outcome",
        "size",
        "text_key",
        "a.b",
    )
] + ["_text", "_score", "_matches"]


def make_df(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential ids starting at 0."""
    return make_df(spark, list(enumerate(texts)), "doc_id long, text string")


def add_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns that collide with an operator's temporary columns and ``output_columns``."""
    return df.withColumns(
        dict.fromkeys([*INTERNAL_COLUMN_NAMES, *output_columns], F.lit("mine"))
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    table = df.toArrow()
    assert len(set(table.column_names)) == len(table.column_names)
    assert all(
        set(table[name].to_pylist()) == {"mine"} for name in INTERNAL_COLUMN_NAMES
    )


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate random synthetic words, a few of which occur frequently."""
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sha",
        "é",
        "on",
        "vi",
        "da",
        "ber",
        "ung",
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]
