"""Tests that skew-aware operators match their standard equivalents and distribute hot keys across partitions."""

import math
import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tillstream.operators.joins import lookup_join, spread_join
from tillstream.operators.ordered import (
    running_max,
    exact_medians,
    running,
    total,
    with_positions,
    with_lag,
)
from tillstream.plans.summary import summarize_plan
from tillstream.session import BROADCAST_BYTES, overridden


@pytest.fixture
def many_tasks(spark, tiny_limits):
    """Pin shuffles to 64 partitions so the largest partition's share of rows can be measured."""
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
    }
    with overridden(spark, conf_overrides):
        yield


def largest_task_share(df) -> float:
    row_counts = [
        row[1]
        for row in df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(F.hash("*")))
        .collect()
    ]
    return max(row_counts) / sum(row_counts)


@pytest.mark.parametrize("keys", [["key"], ["key", "value"]])
def test_running_aggregates_match_window_functions(spark, tiny_limits, keys):
    rng = random.Random(1)
    edge_case_times = [None, math.nan, -math.inf, 0.0, -0.0, 7.0, 7.0]
    rows = [
        (
            rng.choice(["hot", "hot", None, str(rng.randrange(30))]),
            rng.choice([rng.choice(edge_case_times), rng.uniform(-20, 20)]),
            rng.choice([None, -3, 5]),
        )
        for _ in range(900)
    ]
    df = spark.createDataFrame(rows, "key string, time double, value int")
    actual_df = running(
        df,
        keys,
        ["time"],
        sum=total("value"),
        top=running_max(F.struct("value", "key")),
    )
    window = Window.partitionBy(*keys).orderBy("time")
    expected_df = df.select(
        "*", F.sum("value").over(window), F.max(F.struct("value", "key")).over(window)
    )
    assert summarize_plan(actual_df).broadcasts == 1
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_lag_finds_previous_row_across_range_boundaries(spark, tiny_limits):
    df = spark.range(600).selectExpr(
        "least(id % 9, 3) AS key", "-id AS time", "nullif(id % 4, 0) AS value"
    )
    expected_df = df.withColumn(
        "before", F.lag("value").over(Window.partitionBy("key").orderBy("time"))
    )
    assert_same_rows(
        with_lag(df, ["key"], ["time"], before="value").collect(), expected_df.collect()
    )


@pytest.mark.parametrize("time", ["id", "0"], ids=["distinct rows", "copies"])
def test_running_total_distributes_hot_key_across_partitions(spark, many_tasks, time):
    df = spark.range(20_000, numPartitions=32).selectExpr(
        "'hot' AS key", f"{time} AS time"
    )
    assert (
        largest_task_share(running(df, ["key"], ["time"], rows=total(F.lit(1)))) < 0.25
    )


def test_with_positions_distributes_duplicates_across_partitions(spark, many_tasks):
    numbered_df = with_positions(
        spark.range(4_000, numPartitions=32).selectExpr("id DIV 3900 AS value"),
        ["value"],
    )
    assert largest_task_share(numbered_df) < 0.25
    assert numbered_df.collect() == [(i + 1, i // 3900) for i in range(4_000)]


def test_medians_are_exact(spark, tiny_limits):
    rng = random.Random(2)
    groups = {
        key: [float(rng.randrange(-99, 99)) for _ in range(size)]
        for key, size in enumerate((1, 2, 5, 400))
    }
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]],
        "key int, value double",
    )
    expected = {key: statistics.median(values) for key, values in groups.items()}
    assert dict(exact_medians(df, ["key"], "value", "median").collect()) == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_spread_join_matches_standard_join(spark, tiny_limits, how):
    left = spark.range(300).selectExpr(
        "nullif(greatest(id, 150) % 100, 99) AS key", "id % 2 AS side"
    )
    key_expr = (
        "CASE WHEN id < 160 THEN nullif(id % 80, 7) WHEN id < 200 THEN 50 ELSE 60 END"
    )
    right = spark.range(260).selectExpr(
        f"CAST({key_expr} AS INT) AS key", "id AS detail"
    )
    assert_same_rows(
        spread_join(left, right, ["key"], how).collect(),
        left.join(right, "key", how).collect(),
    )


def test_spread_join_distributes_duplicates_across_partitions(spark, many_tasks):
    duplicates_df = spark.range(8_000, numPartitions=64).selectExpr("id DIV 8000 AS id")
    lookup_df = spark.range(100)
    assert largest_task_share(spread_join(duplicates_df, lookup_df, ["id"])) < 0.34
    assert largest_task_share(spread_join(lookup_df, duplicates_df, ["id"])) < 0.34


def test_spread_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError):
        spread_join(spark.range(1), spark.range(1), ["id"], "full")


def test_lookup_join_broadcasts_only_below_size_threshold(spark, many_tasks):
    small_df, large_df = (
        spark.range(10).withColumn("text", F.array(F.lit("x" * width)))
        for width in (1, 200)
    )
    with overridden(spark, {BROADCAST_BYTES.key: "1000"}):
        assert [
            summarize_plan(lookup_join(spark.range(99), df, ["id"])).broadcasts
            for df in (small_df, large_df)
        ] == [1, 0]
