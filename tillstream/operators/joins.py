"""Skew-resistant joins using broadcasting and key salting."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from tillstream.functions.columns import quoted
from tillstream.operators.slices import find_hot_keys
from tillstream.session import BROADCAST_BYTES

Join = Callable[[DataFrame, DataFrame, Sequence[str], str], DataFrame]

_LEFT_LANE = "_left_lane"
_RIGHT_LANE = "_right_lane"
_STREAM_SALT_BUCKETS = 32


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, broadcasting it if small enough and using :func:`spread_join` otherwise.

    Estimating the size takes an extra scan of ``lookup_df``, so materialize it if it is expensive to compute.
    """
    return choose_join_strategy(lookup_df)(df, lookup_df, keys, how)


def choose_join_strategy(lookup_df: DataFrame) -> Join:
    """Return a broadcast or salted join function based on the uncompressed size of the right side, ``lookup_df``."""
    if _estimate_size_bytes(lookup_df) > BROADCAST_BYTES.of(lookup_df.sparkSession):
        return spread_join
    return lambda left, right, keys, how: left.join(F.broadcast(right), list(keys), how)


def spread_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a salted shuffle join, splitting hot keys into buckets and replicating matching rows to each bucket.

    The number of salt buckets scales with a hot key's row count; other keys get one bucket. Left, semi and
    anti joins detect hot keys on the left side only, while inner joins detect them on both sides.
    A stream's keys aren't known in advance, so all of them are treated as hot.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat the unmatched rows of the right side"
        )
    if left.isStreaming:
        bucket_counts = {_LEFT_LANE: F.lit(_STREAM_SALT_BUCKETS), _RIGHT_LANE: F.lit(1)}
    else:
        # Cast the join keys to their common types before hashing, so both sides agree on which keys are hot.
        key_schema = left.select(*keys).union(right.select(*keys)).schema
        key = F.xxhash64(
            *[F.col(field.name).cast(field.dataType) for field in key_schema]
        )
        left_hot = find_hot_keys(left, key)
        right_hot = find_hot_keys(right, key) if how == "inner" else {}
        if not left_hot and not right_hot:
            return left.join(right, list(keys), how)
        bucket_counts = {
            _LEFT_LANE: _salt_bucket_count(key, left_hot),
            _RIGHT_LANE: _salt_bucket_count(key, right_hot),
        }

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        # Unlike a hash, the partition ID separates exact duplicates. It is also stable across task retries.
        salted_df = df.withColumn(
            salt_col, F.pmod(F.spark_partition_id(), bucket_counts[salt_col])
        )
        return salted_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), bucket_counts[replica_col] - 1))
        )

    salted_dfs = add_salt(left, _LEFT_LANE, _RIGHT_LANE), add_salt(
        right, _RIGHT_LANE, _LEFT_LANE
    )
    return (
        salted_dfs[0]
        .join(salted_dfs[1], [*keys, *bucket_counts], how)
        .drop(*bucket_counts)
    )


def _salt_bucket_count(key: Column, slices_by_key: dict[object, float]) -> Column:
    """Return each key's salt bucket count, rounded up to a power of four to limit the set lookups per row."""
    keys_by_count = defaultdict(list)
    for value, num_slices in slices_by_key.items():
        keys_by_count[4 ** math.ceil(math.log(num_slices, 4))].append(value)
    return F.coalesce(
        *[F.when(key.isin(values), count) for count, values in keys_by_count.items()],
        F.lit(1),
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate size as eight bytes per row and per value, plus the string length of variable-width values."""
    fixed_width_types = (NumericType, BooleanType, DateType, TimestampType)
    variable_cols = [
        quoted(field.name)
        for field in df.schema
        if not isinstance(field.dataType, fixed_width_types)
    ]
    length_terms = "".join(
        f" + coalesce(octet_length(CAST({name} AS STRING)), 0)"
        for name in variable_cols
    )
    [(total_bytes,)] = df.selectExpr(
        f"sum({8 * (len(df.columns) + 1)}L{length_terms})"
    ).collect()
    return total_bytes or 0
