"""Text tokenization helpers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.columns import ColumnOrName, as_column


def split_words(text: ColumnOrName, separator: str = " ") -> Column:
    """Split a string on the literal ``separator``, keeping empty tokens."""
    # The cast makes the elements nullable, matching the schema after a write/read round trip.
    return F.split(text, re.escape(separator)).cast("array<string>")


def has_content(text: ColumnOrName) -> Column:
    """Check whether a string contains anything other than spaces, tabs and line breaks."""
    return F.btrim(as_column(text), F.lit(" \t\r\n")) != ""
