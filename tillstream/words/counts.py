"""Exact word counts for batch and streaming DataFrames.

Lines are tokenized on single spaces by default. Case, punctuation and Unicode form are preserved. Tabs and
line breaks are not delimiters, consecutive spaces produce empty tokens, and null lines produce no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.columns import ColumnOrName
from tillstream.functions.text import split_words
from tillstream.functions.times import utc_day_of
from tillstream.operators.groups import count_by


def explode_words(
    lines: DataFrame,
    column: str = "value",
    separator: str = " ",
    keep: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Explode each line into one row per word, returning the ``keep`` columns followed by ``word``."""
    return lines.select(*keep, F.explode(split_words(column, separator)).alias("word"))


def count_words(
    lines: DataFrame, column: str = "value", separator: str = " "
) -> DataFrame:
    """Return the ``count`` of each distinct ``word``."""
    return count_by(explode_words(lines, column, separator), "word")


def explode_words_with_day(
    lines: DataFrame, column: str = "line_text", time_column: str = "sent_at"
) -> DataFrame:
    """Return one row per ``word`` with its UTC date as ``sent_day``, skipping lines with a null timestamp."""
    timestamped_lines = lines.filter(F.col(time_column).isNotNull())
    return explode_words(
        timestamped_lines, column, keep=[utc_day_of(time_column).alias("sent_day")]
    )
