"""Hamming-distance similarity join on 64-bit fingerprints, using pivot tables to prune candidate pairs.

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a lower bound
on their distance to each other. Pairs whose lower bound exceeds the threshold for any pivot are pruned, and
exact distances are computed only for the remaining candidates (Micó, Oncina and Vidal, 1994).

The pivot table for a whole corpus would not fit in one task, so fingerprints are first partitioned into
bounded-size cells such that every close pair shares at least one cell. The result is exact at any scale.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.texts import counts_to_offsets, group_indices, iter_group_chunks
from tillstream.operators.joins import choose_join_strategy
from tillstream.storage import materialize

# Every second row of the 64 x 64 Hadamard matrix. Any two differ in half of their bits, so the pivots are
# well separated and each prunes different pairs.
PIVOTS = np.array(
    [
        sum((row & bit).bit_count() % 2 << bit for bit in range(64))
        for row in range(1, 64, 2)
    ],
    np.uint64,
)

_MAX_TABLE_ROWS = 2**15


def build_similarity_edges(
    fingerprints: DataFrame, max_distance: int, max_cell_rows: int
) -> DataFrame:
    """Return edges ``a``, ``b`` between distinct ``fingerprint`` values, preserving the components of all close pairs.

    Each cell emits a spanning forest of its pairs, so a dense cluster produces fewer edges than it has members.
    """
    if max_cell_rows < 2**max_distance:
        raise ValueError(
            f"cells must hold at least {2**max_distance} rows at a distance of {max_distance}"
        )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy()
            for rows in iter_group_chunks(counts_to_offsets(sizes), _MAX_TABLE_ROWS):
                members = batch["members"][rows].flatten().to_numpy()
                roots = np.arange(len(members))
                for left, right in find_close_pairs(
                    members.view(np.uint64), group_indices(sizes[rows]), max_distance
                ):
                    _union_roots(roots, left, right)
                is_non_root = members != members[roots]
                yield pa.record_batch(
                    {"a": members[roots[is_non_root]], "b": members[is_non_root]}
                )

    assignments = functools.reduce(
        DataFrame.unionByName,
        _partition_into_cells(fingerprints, max_distance + 1, max_cell_rows),
    )
    cells = assignments.groupBy("cell").agg(
        F.sort_array(F.collect_list("fingerprint")).alias("members")
    )
    return cells.filter(F.size("members") > 1).mapInArrow(find_edges, "a long, b long")


def find_close_pairs(
    members: np.ndarray, cell_ids: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for ``members`` that share a cell and differ in at most ``max_distance`` bits."""
    pivot_table = np.bitwise_count(PIVOTS[:, None] ^ members).astype(np.int8)
    # Sort by cell and distance to the first pivot, so each row only scans ahead until that bound is exceeded.
    sort_keys = cell_ids * 256 + pivot_table[0]
    order = np.argsort(sort_keys)
    sort_keys = np.append(sort_keys[order], np.iinfo(np.int64).max)
    pivot_table = pivot_table.take(order, axis=1)
    rows = np.arange(len(members))
    for offset in itertools.count(1):
        rows = candidates = rows[
            sort_keys[rows + offset] - sort_keys[rows] <= max_distance
        ]
        if not len(rows):
            return
        for distances in pivot_table[1:]:
            candidates = candidates[
                np.abs(distances[candidates + offset] - distances[candidates])
                <= max_distance
            ]
            if not len(candidates):
                break
        left = order[candidates]
        right = order[candidates + offset]
        is_match = np.bitwise_count(members[left] ^ members[right]) <= max_distance
        yield left[is_match], right[is_match]


def _partition_into_cells(
    fingerprints: DataFrame, num_bands: int, max_cell_rows: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``cell`` and ``fingerprint`` with at most ``max_cell_rows`` rows per cell.

    The varying bits of an oversized cell are split into one more band than the maximum distance, so a close
    pair matches exactly on some band. Each band value becomes a smaller cell, until no cell is oversized.
    """
    initial_masks = (
        fingerprints.sparkSession.range(1, numPartitions=1)
        .select(_split_bitmask("-1L", num_bands))
        .scalar()
    )
    pending = fingerprints.select(
        "fingerprint", F.lit(0).alias("cell"), initial_masks.alias("masks")
    )
    while True:
        exploded = pending.select(
            "fingerprint", "cell", F.explode("masks").alias("mask")
        )
        assignments = exploded.selectExpr(
            "xxhash64(cell, mask, fingerprint & mask) AS cell", "fingerprint"
        )
        varying_bits = F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying")
        cell_stats = assignments.groupBy("cell").agg(
            F.count("*").alias("size"), varying_bits
        )
        oversized = materialize(
            cell_stats.filter(F.col("size") > max_cell_rows).select(
                "cell", _split_bitmask("varying", num_bands)
            )
        )
        if oversized.isEmpty():
            yield assignments
            return
        join = choose_join_strategy(oversized)
        yield join(assignments, oversized, ["cell"], "left_anti")
        pending = materialize(join(assignments, oversized, ["cell"], "inner"))


def _split_bitmask(bits_expr: str, num_bands: int) -> Column:
    """Distribute the set bits of the SQL expression ``bits_expr`` round-robin across ``num_bands`` masks."""
    bit_positions = f"filter(sequence(0, 63), place -> getbit({bits_expr}, place) = 1)"
    band_positions = (
        f"filter({bit_positions}, (place, turn) -> turn % {num_bands} = part)"
    )
    mask = (
        f"aggregate({band_positions}, 0L, (mask, place) -> mask | shiftleft(1L, place))"
    )
    return F.expr(f"transform(sequence(0, {num_bands - 1}), part -> {mask}) AS masks")


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Apply union-find to the pairs in place, so each entry of ``roots`` is the smallest index in its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
