"""Find members who buy similar sets of items."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstream.invoices.lines import explode_items_with_code
from tillstream.loyalty.cards import CARD, filter_member_rows
from tillstream.operators.similarity import BANDS, similar_owners


def find_lookalikes(
    invoices: DataFrame, threshold: float = 0.2, min_items: int = 5, bands: int = BANDS
) -> DataFrame:
    """Find a similar member for each member with at least ``min_items`` distinct items.

    ``similarity`` is the exact Jaccard similarity of the two item sets and must reach ``threshold``.
    Candidates come from MinHash, so a few members whose only matches barely reach the threshold get no
    row. Increasing ``bands`` reduces these false negatives.
    """
    member_items = explode_items_with_code(
        filter_member_rows(invoices), keep=[CARD]
    ).toDF("owner", "element")
    return similar_owners(member_items, threshold, min_items, bands).toDF(
        CARD, "similar_card", "similarity"
    )
