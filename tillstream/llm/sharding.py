"""Range-partition a corpus into balanced shards, using splitters from size-weighted key samples."""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillstream.functions.columns import ColumnOrName, as_column
from tillstream.functions.numbers import sum_or_zero
from tillstream.llm.batches import annotate
from tillstream.llm.texts import counts_to_offsets
from tillstream.session import SLICE_ROWS
from tillstream.storage import materialize

# A sort key has three parts of 16 hex digits: group hash, doc ID, and a row ID that distinguishes duplicate rows.
_GROUP, _ID, _ROW = 16, 32, 48
_KEY_UPPER_BOUND = "~"
_SAMPLES_PER_RANGE = 16
_SLICES_PER_RANGE = 20
_MAX_RANGES = 20_000


def text_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null), plus one for the trailing separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def assign_shards(
    records: DataFrame,
    shards: int,
    group: ColumnOrName = "text",
    size: ColumnOrName | None = None,
    ranges_per_shard: int = 64,
    max_group_fraction: float = 0.1,
) -> DataFrame:
    """Add a zero-based ``shard`` to each row, and a ``slot``: its contiguous, zero-based index in that shard.

    Rows are sorted by a hash of ``group`` and then by ``doc_id``, and each shard is contiguous in that order.
    Sampled splitters partition the rows into ranges, which are measured exactly and resampled while oversized.
    Each range is then assigned to the shard that contains its midpoint. Measured by ``size``, which defaults to
    :func:`text_size`, a shard therefore deviates from the mean by at most its largest range:
    2 / ``ranges_per_shard`` of a shard, one row, or one group.

    Rows with the same ``group`` are colocated unless they exceed ``max_group_fraction`` of a shard or the row
    limit for one task. Null groups and IDs are treated as ordinary values, sizes that are null or below 1 count
    as 1, and duplicate rows each get a slot. Some shards are empty if there are too few rows. The result is
    independent of how ``records`` is partitioned.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    key_parts = (
        F.xxhash64(group),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)),
        F.monotonically_increasing_id(),
    )
    key = F.concat(*[F.lpad(F.hex(part), _GROUP, "0") for part in key_parts])
    weight = F.greatest(
        text_size() if size is None else as_column(size), F.lit(1)
    ).cast("long")
    # Materialize so that row IDs are stable across passes and task retries.
    keyed_df = materialize(
        records.select(
            key.alias("key"), weight.alias("size"), F.struct("*").alias("row")
        )
    )
    splitters, range_stats = _compute_balanced_ranges(
        keyed_df.drop("row"), shards, ranges_per_shard, max_group_fraction
    )

    sizes, counts = np.zeros((2, len(splitters) + 1), np.int64)
    for stats in range_stats:
        sizes[stats.range], counts[stats.range] = stats.size, stats.rows
    midpoints = (np.cumsum(sizes) - sizes / 2) / max(sizes.sum(), 1)
    shard_ids = np.minimum(midpoints * shards, shards - 1).astype(np.int64)
    row_offsets = counts_to_offsets(counts)[:-1]
    assigned_df = _with_ranges(
        keyed_df,
        splitters,
        shard=shard_ids,
        first=row_offsets - row_offsets[shard_ids.searchsorted(shard_ids)],
    )

    slot = (
        F.col("first")
        + F.row_number().over(Window.partitionBy("range").orderBy("key"))
        - 1
    )
    row = (
        F.col("row")
        .withField("shard", F.col("shard").cast("int"))
        .withField("slot", slot)
    )
    return assigned_df.select(row.alias("row")).select("row.*")


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to the new directory ``path``, partitioned by shard.

    Each task writes its own ranges in slot order, which avoids sending a whole shard through a single task.
    """
    assigned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _compute_balanced_ranges(
    keys: DataFrame, shards: int, ranges_per_shard: int, max_group_fraction: float
) -> tuple[list[str], list[Row]]:
    """Return splitters that leave no range oversized, and per-range statistics. The range count is bounded.

    Each range is sorted by a single task, so both its row count and its byte size are capped. ``load`` covers
    both limits by giving each row a minimum weight of the target size divided by the row limit.
    """
    [(row_count, total_size)] = keys.agg(F.count("*"), sum_or_zero("size")).collect()
    max_rows = max(
        _SLICES_PER_RANGE * SLICE_ROWS.of(keys.sparkSession), row_count / _MAX_RANGES
    )
    target_load = total_size / max(shards * ranges_per_shard, row_count / max_rows)
    keys = keys.withColumn(
        "load", F.greatest("size", F.lit(math.ceil(target_load / max_rows)))
    )
    agg_exprs = (
        "sum(size) AS size",
        "sum(load) AS load",
        "count(*) AS rows",
        "min(key) AS low",
        "max(key) AS high",
    )
    splitters, split_groups = [], set()
    for iteration in itertools.count():
        range_stats = (
            _with_ranges(keys, splitters)
            .groupBy("range")
            .agg(*map(F.expr, agg_exprs))
            .collect()
        )
        depths = np.zeros(len(splitters) + 1, np.int64)
        new_splitters = []
        for stats in (
            stats
            for stats in range_stats
            if stats.load > 2 * target_load and stats.rows > 1
        ):
            depth = next(
                depth
                for depth in (_GROUP, _ID, _ROW)
                if stats.low[:depth] != stats.high[:depth]
            )
            if depth > _GROUP and (
                stats.size > max_group_fraction * total_size / shards
                or stats.rows > 2 * max_rows
            ):
                split_groups.add(stats.low[:_GROUP])
            if depth == _GROUP or stats.low[:_GROUP] in split_groups:
                depths[stats.range] = depth
                # Split off the maximum key to guarantee progress regardless of the sample.
                new_splitters.append(stats.high[:depth])
        if not new_splitters:
            return splitters, range_stats
        sampled_splitters = _sample_splitters(
            _with_ranges(keys, splitters, depth=depths), target_load, iteration
        )
        splitters = sorted({*splitters, *new_splitters, *sampled_splitters})


def _sample_splitters(keys: DataFrame, target_load: float, seed: int) -> list[str]:
    """Sample splitters about ``target_load`` apart from keys with a nonzero ``depth``, truncated to that length.

    Each ``seed`` gives a new sample. Rows are sampled with probability proportional to their load and weighted
    by the inverse of that probability.
    """
    step = target_load / _SAMPLES_PER_RANGE
    uniform_hash = (
        F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), F.expr(f"left(key, greatest(depth, {_ID}))")), 11
        )
        / 2**53
    )
    sampled_df = keys.filter(
        (F.col("depth") > 0) & (uniform_hash * step < F.col("load"))
    )
    prefix_loads = (
        sampled_df.groupBy(F.expr("left(key, depth)"))
        .agg(F.sum(F.greatest("load", F.lit(round(step)))))
        .collect()
    )
    splitters, current_load = [], 0
    for key, load in sorted(prefix_loads):
        if current_load + load > target_load:
            splitters += [key, key + _KEY_UPPER_BOUND] if load > target_load else [key]
            current_load = 0
        current_load += load
    return splitters


def _with_ranges(
    keys: DataFrame, splitters: Sequence[str], **facts: np.ndarray
) -> DataFrame:
    """Add the ``range`` index (the number of splitters <= ``key``) and a column for each per-range array in ``facts``."""
    schema = ", ".join(f"{name} long" for name in ("range", *facts))
    return annotate(
        keys,
        schema,
        functools.partial(
            _lookup_ranges, np.array(splitters, bytes), list(facts.values())
        ),
        "key",
    )


def _lookup_ranges(
    splitters: np.ndarray, facts: Sequence[np.ndarray], keys: pa.Array
) -> list[np.ndarray]:
    range_ids = splitters.searchsorted(np.array(keys.to_pylist(), bytes), side="right")
    return [range_ids, *(values[range_ids] for values in facts)]
