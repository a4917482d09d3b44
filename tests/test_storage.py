"""Tests that scratch tables are retained while a result depends on them and released afterwards."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tillstream.operators.graph import connected_components
from tillstream.storage import (
    Location,
    materialize,
    materialized,
    release,
    get_shared_folder,
)


@pytest.fixture
def new_tables(spark):
    """Return a function that counts the scratch tables created by the test and not yet released."""
    folder = Location(spark, get_shared_folder(spark))
    existing_names = set(folder.names())
    return lambda: sum(
        name.startswith("tillstream-table")
        for name in set(folder.names()) - existing_names
    )


@materialized
def doubled(numbers):
    return materialize(materialize(numbers).selectExpr("2 * id AS id"))


def test_nested_materialization_retains_only_input_and_result(spark, new_tables):
    input_df = materialize(spark.range(3))
    result_df = materialized(lambda numbers: doubled(doubled(numbers)))(input_df)
    assert new_tables() == 2
    assert sorted(input_df.collect()) == [(0,), (1,), (2,)] and sorted(
        result_df.collect()
    ) == [(0,), (4,), (8,)]
    release(result_df)
    assert new_tables() == 1


def test_failed_step_releases_scratch_tables(spark, new_tables):
    @materialized
    def materialize_then_fail():
        release(doubled(spark.range(3)))
        doubled(spark.range(3))
        raise LookupError

    with pytest.raises(LookupError):
        materialize_then_fail()
    assert new_tables() == 0


def test_table_created_by_concurrent_thread_is_not_released(spark):
    thread_results = []

    @materialized
    def materialize_in_thread():
        with ThreadPoolExecutor(1) as pool:
            thread_results.append(pool.submit(materialize, spark.range(3)).result())
        return spark.range(1)

    materialize_in_thread()
    assert thread_results[0].count() == 3


@pytest.mark.parametrize("links", [0, 20])
def test_connected_components_releases_intermediate_tables(spark, new_tables, links):
    components_df = connected_components(
        spark.range(links).selectExpr("id AS a", "id + 1 AS b")
    )
    assert new_tables() == 1 and components_df.columns == ["node", "component"]
    assert [
        size for _, size in components_df.groupBy("component").count().collect()
    ] == ([links + 1] if links else [])
