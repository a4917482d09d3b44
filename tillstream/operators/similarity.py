"""Approximate set similarity search using MinHash LSH to avoid an all-pairs comparison."""

from __future__ import annotations

import json
import math
import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators.groups import latest_per_key
from tillstream.operators.ordered import with_lag
from tillstream.session import SLICE_ROWS, parallelism
from tillstream.storage import materialize, materialized

BANDS = 128

_SORTING_HASHES = 4
_BUCKET = ("lead", "band")
_ORDER = (*(f"hash{rank}" for rank in range(_SORTING_HASHES)), "lot", "owner")
_LAG_COLUMNS = {"partner": "owner", "theirs": "elements"}
_ROW_BYTES, _TASK_BYTES = 128, 128 * 2**20


@materialized
def similar_owners(
    holdings: DataFrame,
    threshold: float,
    min_size: int = 1,
    bands: int = BANDS,
    seed: int = 0,
) -> DataFrame:
    """Find the best-matching ``partner`` for each ``owner`` with at least ``min_size`` distinct ``element`` values.

    Candidates from :func:`generate_candidate_pairs` are ranked by exact Jaccard ``similarity``, which must be
    at least ``threshold``. The same algorithm is used at every input size, and its cost is proportional to
    the number of owners times ``bands``. More bands improve recall.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and at most at 1")
    sets_df = holdings.groupBy("owner").agg(
        F.collect_set(F.xxhash64("element")).alias("elements")
    )
    pairs_df = generate_candidate_pairs(
        materialize(sets_df.filter(F.size("elements") >= min_size)), bands, seed
    )
    # Wrap in explode() so that the filter doesn't recompute the intersection.
    overlap_df = pairs_df.withColumn(
        "shared", F.explode(F.array(F.size(F.array_intersect("elements", "theirs"))))
    )
    scored_df = overlap_df.withColumn(
        "similarity", F.expr("shared / (size(elements) + size(theirs) - shared)")
    )
    symmetric_pairs = "inline(array(struct(owner, partner), struct(partner AS owner, owner AS partner)))"
    matches_df = scored_df.filter(F.col("similarity") >= threshold).selectExpr(
        symmetric_pairs, "similarity"
    )
    return latest_per_key(matches_df, ["owner"], ["similarity"])


def generate_candidate_pairs(
    sets_df: DataFrame, bands: int = BANDS, seed: int = 0
) -> DataFrame:
    """Generate up to ``bands`` candidate pairs per set: ``owner`` and ``elements``, ``partner`` and ``theirs``.

    In each band, sets are bucketed by one MinHash and sorted by a few others, and each is paired with its
    predecessor. Adjacent sets share the most hashes, so the search becomes more selective as buckets grow (Bawa
    et al., "LSH Forest", 2005). A pair is emitted once for each band in which its sets are adjacent.

    Sets with the same MinHash share the element that produced it, stored in ``lead``. Partitioning by ``lead``
    co-locates its buckets across all bands, so a set is shuffled once per ``lead`` and pairs are never shuffled.
    A hot element's buckets are instead distributed across tasks, and large buckets are sorted in slices. Both
    paths produce the same pairs. ``sets_df`` is read several times, so materialize it if it is expensive to compute.
    """
    rng = random.Random(seed)
    sort_bands_json = json.dumps(
        [rng.choices(range(bands), k=_SORTING_HASHES) for _ in range(bands)]
    )
    sort_bands = f"from_json('{sort_bands_json}', 'array<array<int>>')"

    [(num_sets, num_elements)] = sets_df.selectExpr(
        "count(*)", "coalesce(sum(size(elements)), 0)"
    ).collect()
    num_partitions = max(
        parallelism(sets_df.sparkSession),
        math.ceil(bands * (_ROW_BYTES * num_sets + 8 * num_elements) / _TASK_BYTES),
    )
    minhash_df = _explode_by_minhash(
        sets_df.repartition(num_partitions, "owner"), bands, sort_bands, seed
    )
    hot_elements = _find_hot_elements(sets_df, num_sets, bands)
    is_hot = F.col("lead").isin(hot_elements)

    banded_df = _explode_by_band(
        minhash_df.filter(~is_hot).repartition(num_partitions, "lead"), sort_bands, seed
    )
    bucket_window = Window.partitionBy(*_BUCKET).orderBy(*_ORDER)
    pairs_df = banded_df.withColumns(
        {
            name: F.lag(source).over(bucket_window)
            for name, source in _LAG_COLUMNS.items()
        }
    )
    if hot_elements:
        banded_df = _explode_by_band(
            materialize(minhash_df.filter(is_hot)), sort_bands, seed
        )
        pairs_df = pairs_df.unionByName(
            with_lag(banded_df, _BUCKET, _ORDER, **_LAG_COLUMNS)
        )
    return pairs_df.dropna().select("owner", "partner", "elements", "theirs")


def _explode_by_minhash(
    sets_df: DataFrame, bands: int, sort_bands: str, seed: int
) -> DataFrame:
    """Emit one row per set and MinHash element (``lead``), with its ``bands`` and sort element indices (``places``)."""
    # Pack the hash into the upper 32 bits and the element index into the lower 32, so array_min acts as argmin.
    packed = f"transform(elements, (element, place) -> shiftleft(bigint(hash({seed}, number, element)), 32) + place)"
    min_indices = f"transform(sequence(1, {bands}), number -> int(array_min({packed}) & {2**32 - 1}))"
    # Wrap in explode() so that each set's hashes are computed only once.
    signatures_df = sets_df.selectExpr(
        "owner", "elements", f"explode(array({min_indices})) AS least"
    )
    minhash_df = signatures_df.selectExpr(
        "*", "explode(array_distinct(least)) AS own"
    ).selectExpr(
        "*",
        "elements[own] AS lead",
        f"filter(sequence(0, {bands - 1}), band -> least[band] = own) AS bands",
    )
    sort_indices = f"flatten(transform(bands, band -> transform({sort_bands}[band], pick -> least[pick])))"
    return minhash_df.selectExpr(
        "lead", "owner", "elements", "bands", f"{sort_indices} AS places"
    )


def _explode_by_band(minhash_df: DataFrame, sort_bands: str, seed: int) -> DataFrame:
    """Explode the output of :func:`_explode_by_minhash` by ``band`` and add the hashes used to sort each bucket."""
    sort_hashes = [
        f"hash({seed}, {sort_bands}[band][{rank}] + 1, elements[places[{_SORTING_HASHES} * entry + {rank}]]) AS hash{rank}"
        for rank in range(_SORTING_HASHES)
    ]
    # Use the outer variant, or the optimizer would recompute the bands array to check that it is non-empty.
    banded_df = minhash_df.selectExpr("*", "posexplode_outer(bands) AS (entry, band)")
    return banded_df.selectExpr(
        *_BUCKET, *sort_hashes, "hash(band, owner) AS lot", "owner", "elements"
    )


def _find_hot_elements(sets_df: DataFrame, num_sets: int, bands: int) -> list:
    """Return MinHash elements whose expected row count exceeds both one slice and a quarter of the rows per core.

    Every element of a set is equally likely to produce its MinHash. There are at most four hot elements per core.
    """
    spark = sets_df.sparkSession
    max_rows = max(
        SLICE_ROWS.of(spark),
        num_sets * bands / (4 * spark.sparkContext.defaultParallelism),
    )
    weights_df = sets_df.selectExpr(
        "explode(elements) AS lead", f"try_divide({bands}, size(elements)) AS share"
    )
    expected_counts_df = weights_df.groupBy("lead").agg(F.sum("share").alias("load"))
    return [
        row.lead
        for row in expected_counts_df.filter(F.col("load") > max_rows).collect()
    ]
