"""Tests that shard assignment is balanced, complete and deterministic."""

import random
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    to_multiset,
    make_edge_case_rows,
    prose,
    table,
    with_extra_columns,
)
from tillstream.llm.sharding import assign_shards, write_shards
from tillstream.session import SHUFFLE_PARTITIONS, overridden


def get_byte_size(text):
    return len((text or "").encode()) + 1


def get_validated_shard_sizes(sharded_rows, input_rows):
    """Assert that all rows are preserved and slots are contiguous, then return each shard's size in bytes."""
    assert to_multiset((row.doc_id, row.text) for row in sharded_rows) == to_multiset(
        input_rows
    )
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for row in sharded_rows:
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += get_byte_size(row.text)
    assert all(
        sorted(slots) == [*range(len(slots))] for slots in slots_by_shard.values()
    )
    return shard_sizes


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    texts = [prose(seed, int(rng.lognormvariate(2, 1)) + 3) for seed in range(4000)]
    return [*enumerate(texts + texts[:500])]


def test_shards_are_balanced_and_colocate_duplicates(spark, rows):
    actual = assign_shards(table(spark, rows), 7).collect()
    shard_sizes = get_validated_shard_sizes(actual, rows)
    assert [shard_sizes[shard] for shard in range(7)] == pytest.approx(
        [shard_sizes.total() / 7] * 7, rel=0.04
    )
    assert len({(row.text, row.shard) for row in actual}) == len(
        {text for _, text in rows}
    )
    assert sorted(
        assign_shards(table(spark, rows[::-1]).repartition(5), 7).collect()
    ) == sorted(actual)


@pytest.mark.parametrize(
    "ids", [range(10_000, 13_000), [None] * 3000], ids=["copies", "repeated rows"]
)
def test_hot_key_is_split_across_shards(spark, rows, ids):
    skewed_rows = [*rows, *((doc_id, prose(9, 13)) for doc_id in ids)]
    shard_sizes = get_validated_shard_sizes(
        assign_shards(table(spark, skewed_rows), 8).collect(), skewed_rows
    )
    assert [shard_sizes[shard] for shard in range(8)] == pytest.approx(
        [shard_sizes.total() / 8] * 8, rel=0.04
    )


def test_many_null_texts_do_not_skew_sort_partitions(spark, rows, tiny_limits):
    rows_with_nulls = [*rows, *((doc_id, None) for doc_id in range(10_000, 13_000))]
    with overridden(
        spark,
        {
            SHUFFLE_PARTITIONS: "40",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        actual = (
            assign_shards(table(spark, rows_with_nulls), 2)
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    assert (
        len(get_validated_shard_sizes(actual, rows_with_nulls)) == 2
        and max(Counter(row.task for row in actual).values()) < 1500
    )


def test_edge_case_rows_are_written_in_slot_order(spark, output):
    write_shards(
        assign_shards(
            with_extra_columns(
                table(spark, make_edge_case_rows()), "shard", "slot", "size", "range"
            ),
            30,
        ),
        output,
    )
    actual = (
        spark.read.parquet(output)
        .selectExpr("*", "_metadata.file_path AS file")
        .collect()
    )
    assert set(get_validated_shard_sizes(actual, make_edge_case_rows())) <= set(
        range(30)
    ) and {row.size for row in actual} == {"extra"}
    for file in {row.file for row in actual}:
        slots = [row.slot for row in actual if row.file == file]
        assert slots == sorted(slots)


def test_handles_empty_input(spark):
    assert assign_shards(table(spark, []), 8).collect() == []
