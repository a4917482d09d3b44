"""Tests that queries using slicing, salting and checkpoints return the same results after executor loss."""

import pytest

from tests.support import assert_same_rows
from tillstream.plans.registry import discover_queries


def simulate_executor_loss(spark):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name", ["sort_canonically", "loyalty_statement", "sample_invoices_for_audit"]
)
def test_result_is_unchanged_after_executor_loss(spark, awkward_dir, tiny_limits, name):
    result_df = discover_queries()[name](spark, awkward_dir)
    expected = result_df.collect()
    simulate_executor_loss(spark)
    assert_same_rows(result_df.collect(), expected)
