"""Key-based table partitioning, so that a small batch reads and writes only a few partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.columns import ColumnOrName
from tillstream.operators.joins import lookup_join
from tillstream.session import TABLE_PARTS, parallelism
from tillstream.sinks.folders import get_or_set_metadata
from tillstream.storage import Location

PARTITION_COLUMN = "part"


def hash_partition_id(root: Location, *keys: ColumnOrName) -> Column:
    """Hash ``keys`` to a partition ID. The partition count is fixed on first use and stored under ``root``."""
    num_partitions = get_or_set_metadata(
        root, "parts", str(TABLE_PARTS.of(root.spark) or parallelism(root.spark))
    )
    return F.pmod(F.xxhash64(*keys), F.lit(int(num_partitions))).cast("int")


def collect_partition_ids(df: DataFrame, partition_expr: Column) -> list[int]:
    """Collect the distinct partition IDs of the rows in ``df``."""
    return [
        partition_id
        for (partition_id,) in df.select(partition_expr).distinct().collect()
    ]


def write_partitions(
    df: DataFrame, partition_expr: Column, keys: Sequence[str], folder: Location
) -> None:
    """Write ``df`` sorted by ``keys``, with one file per small partition and large partitions split across tasks."""
    rebalanced = df.withColumn(PARTITION_COLUMN, partition_expr).hint(
        "rebalance", PARTITION_COLUMN
    )
    rebalanced.sortWithinPartitions(PARTITION_COLUMN, *keys).write.parquet(
        folder.path, partitionBy=PARTITION_COLUMN
    )


def filter_by_keys(df: DataFrame, keys: DataFrame, partition_expr: Column) -> DataFrame:
    """Semi-join ``df`` with ``keys``, pruning partitions that cannot contain a match."""
    return lookup_join(
        df.filter(
            F.col(PARTITION_COLUMN).isin(collect_partition_ids(keys, partition_expr))
        ),
        keys.distinct(),
        keys.columns,
        "left_semi",
    )
