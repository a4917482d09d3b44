"""Sequential pattern mining over loyalty members' purchase histories."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.baskets.support import (
    nullify_rare_items,
    compute_min_support_count,
    count_to_support,
)
from tillstream.invoices.lines import explode_items_with_code, with_valid_sale_day
from tillstream.loyalty.cards import CARD, filter_member_rows
from tillstream.operators.literals import literal_table
from tillstream.session import parallelism
from tillstream.storage import materialize

_SEQUENCE_COLUMNS = ("first_item", "second_item", "third_item")


def mine_frequent_sequences(
    invoices: DataFrame, min_support: float = 0.01, min_members: int = 5
) -> DataFrame:
    """Mine two- and three-item sequences that meet both ``min_support`` (a fraction of members) and ``min_members``.

    A member supports a sequence by buying its items on strictly increasing dates; gaps and repeated items are allowed.
    Histories exclude rare items and are deduplicated per day, so their size doesn't scale with the invoice count.
    """
    spark = invoices.sparkSession
    purchases = explode_items_with_code(
        filter_member_rows(with_valid_sale_day(invoices)), keep=[CARD, "sale_day"]
    )
    pruned_purchases = nullify_rare_items(purchases, CARD, min_support, min_members)
    daily_itemsets = pruned_purchases.groupBy(CARD, "sale_day").agg(
        F.collect_set("ItemCode").alias("items")
    )
    ordered_itemsets = F.sort_array(F.collect_list(F.struct("sale_day", "items")))[
        "items"
    ]
    histories = materialize(
        daily_itemsets.groupBy(CARD).agg(ordered_itemsets.alias("sequence"))
    )

    num_members = histories.count()
    min_count = compute_min_support_count(num_members, min_support, min_members)
    if min_count > num_members:
        patterns = literal_table(
            spark, [], "sequence array<array<string>>, freq bigint"
        )
    else:
        miner = PrefixSpan(
            minSupport=count_to_support(min_count, num_members),
            maxPatternLength=len(_SEQUENCE_COLUMNS),
        )
        patterns = miner.findFrequentSequentialPatterns(
            histories.repartition(parallelism(spark), CARD)
        )
    items = F.flatten("sequence")
    sequence_length = F.size("sequence")
    singleton_sequences = patterns.filter(
        (sequence_length > 1) & (F.size(items) == sequence_length)
    )
    return singleton_sequences.select(
        *[
            F.get(items, index).alias(name)
            for index, name in enumerate(_SEQUENCE_COLUMNS)
        ],
        F.col("freq").alias("member_count"),
    )
