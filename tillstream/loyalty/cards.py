"""Loyalty card constants and membership filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CARD = "CustomerCardNo"
# Placeholder number that POS terminals use for customers without a card.
WALK_IN_CARD = "0000000000"


def filter_member_rows(invoices: DataFrame) -> DataFrame:
    """Return member rows, excluding those whose card number is null, empty or the walk-in placeholder."""
    return invoices.filter(~F.col(CARD).isin("", WALK_IN_CARD))
