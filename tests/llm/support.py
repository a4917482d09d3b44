"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillstream.schemas import as_schema

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "tan", "ru", "ses", "vo", "pel"),
    "bb": ("ak", "ol", "im", "nat", "ur", "ess", "ov", "lep"),
    "cc": ("да", "ни", "ло", "мер", "ту", "ск", "во", "пе"),
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "12 34 ## $$ <>",
    "Ünï\u00a0code\u2003stays İn one\x1c\x85word 😀 中文字 é \u212a \x00",
    "a b c d e a b c d e\na b c d e a b c d e\n \n \n\na b c d e a b c d e\r\n",
    "x " * 40,
    "y" * 5000,
)


def prose(seed: int, num_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Odd texts, a very long one, repeated rows, a repeated id and null ids."""
    rows = [*enumerate([*EDGE_CASE_TEXTS, prose(1, 60_000)], start=1000)]
    return [
        *rows,
        (2000, prose(2, 30)),
        (2000, prose(2, 30)),
        (2000, prose(3, 30)),
        (None, prose(4, 30)),
        (None, None),
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    arrow_schema = to_arrow_schema(as_schema(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).coalesce(3)


def with_extra_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the given columns, plus columns whose names collide with operators' internal columns or need quoting."""
    return df.withColumns(
        dict.fromkeys({*column_names, "row", "key", "count", "a.b `c"}, F.lit("extra"))
    )


def to_multiset(rows: Iterable[Sequence]) -> Counter:
    return Counter(map(tuple, rows))
