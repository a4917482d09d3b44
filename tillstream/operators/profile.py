"""Exact column profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.columns import quoted
from tillstream.functions.numbers import sum_or_zero
from tillstream.operators.groups import count_by
from tillstream.operators.literals import literal_table


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row count, null count, distinct non-null count and most frequent value's count.

    All columns are profiled in one pass. Values are unpivoted into one slot per data type rather than cast
    to strings, so their string representation can't affect which values compare equal.
    """
    data_types = list(dict.fromkeys(field.dataType for field in df.schema))
    slot_cols = [f"slot{index}" for index in range(len(data_types))]

    def build_cell_struct(index: int) -> Column:
        field = df.schema[index]
        value = F.col(quoted(field.name))
        slot_values = [
            value if dtype == field.dataType else F.lit(None).cast(dtype)
            for dtype in data_types
        ]
        return F.struct(
            F.lit(index).alias("place"),
            value.isNotNull().alias("known"),
            *[
                slot_value.alias(slot_col)
                for slot_value, slot_col in zip(slot_values, slot_cols)
            ],
        )

    column_indices = range(len(df.columns))
    unpivoted_df = df.select(F.inline(F.array(*map(build_cell_struct, column_indices))))
    counts_df = count_by(unpivoted_df, "place", "known", *slot_cols).drop(*slot_cols)
    zero_counts_df = literal_table(
        df.sparkSession,
        [(index, False, 0) for index in column_indices],
        "place int, known boolean, count bigint",
    )
    is_not_null = F.col("known")
    count = F.col("count")
    return (
        counts_df.unionByName(zero_counts_df)
        .groupBy(F.lit(df.columns)[F.col("place")].alias("column_name"))
        .agg(
            F.sum(count).alias("row_count"),
            sum_or_zero(F.when(~is_not_null, count)).alias("null_count"),
            F.count_if(is_not_null).alias("distinct_count"),
            F.max(F.when(is_not_null, count).otherwise(0)).alias("top_count"),
        )
    )
