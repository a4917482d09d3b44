"""Tests for table comparison, canonical ordering and column profiling."""

import math

import pytest

from tests.support import assert_same_rows
from tillstream.operators import compare
from tillstream.operators.profile import profile_columns

PEOPLE_SCHEMA = "name string, score double"


@pytest.mark.parametrize(
    ("left", "right", "surplus"),
    [
        ([("a", 1.0), ("b", 2.0)], [("a", 1.0), ("b", 2.0)], (0, 0)),
        ([("a", 1.0), ("b", 2.0)], [("b", 2.0), ("a", 1.0)], (0, 0)),
        (
            [(None, math.nan), ("a", None), ("z", 0.0)],
            [(None, math.nan), ("a", None), ("z", -0.0)],
            (0, 0),
        ),
        ([], [], (0, 0)),
        ([("a", 1.0)], [("a", 1.0)] * 3, (0, 2)),
        ([("a", 1.0), ("b", 2.0)], [("a", 1.0), ("B", 2.0)], (1, 1)),
        ([("a", 0.3)], [("a", 0.1 + 0.2)], (1, 1)),
        ([("", 1.0)], [(None, 1.0)], (1, 1)),
    ],
)
def test_compares_rows_as_multisets(spark, left, right, surplus):
    reordered_right_df = spark.createDataFrame(right, PEOPLE_SCHEMA).select(
        "score", "name"
    )
    result = compare.compare_tables(
        spark.createDataFrame(left, PEOPLE_SCHEMA), reordered_right_df
    )
    assert (result.only_left, result.only_right) == surplus
    assert result.same_schema and result.equivalent == (surplus == (0, 0))


def test_compares_nested_types_and_special_column_names(spark):
    schema = "`a.b` map<string, int>, left_count array<struct<x: int>>"
    base_df = spark.createDataFrame([({"p": 1, "q": 2}, [(1,), None])], schema)
    reordered_map_df = spark.createDataFrame([({"q": 2, "p": 1}, [(1,), None])], schema)
    reordered_array_df = spark.createDataFrame(
        [({"p": 1, "q": 2}, [None, (1,)])], schema
    )
    compare.assert_equivalent(base_df, reordered_map_df)
    with pytest.raises(
        AssertionError, match="1 rows are only on the left and 1 only on the right"
    ):
        compare.assert_equivalent(base_df, reordered_array_df)


def test_schema_mismatch_logs_both_schemas_without_reading_rows(spark, caplog):
    fail_on_read_df = spark.range(1).selectExpr(
        "CAST(raise_error('read') AS INT) AS id", "id AS extra"
    )
    result = compare.compare_tables(fail_on_read_df, spark.range(1))
    assert {match.name: match.status for match in result.mismatches} == {
        "id": "type_differs",
        "extra": "only_left",
    }
    assert (result.equivalent, result.only_left, result.only_right) == (
        False,
        None,
        None,
    )
    assert "id: integer" in caplog.text and "id: long" in caplog.text


def test_nullability_is_checked_unless_disabled(spark):
    non_nullable_df = spark.range(2)
    nullable_df = spark.createDataFrame([(0,), (1,)], "id long")
    with pytest.raises(AssertionError, match="nullability_differs"):
        compare.assert_equivalent(non_nullable_df, nullable_df)
    compare.assert_equivalent(non_nullable_df, nullable_df, check_nullability=False)


def test_canonical_order_sorts_and_numbers_rows(spark):
    expected = [
        (None, 1.0),
        ("10", None),
        *[("10", 2.0)] * 40,
        ("10", math.inf),
        ("10", math.nan),
        ("9", 0.0),
    ]
    unsorted_df = spark.createDataFrame(expected[::-1], PEOPLE_SCHEMA).select(
        "score", "name"
    )
    rows = compare.canonical_order(unsorted_df).collect()
    assert [repr(tuple(row)) for row in rows] == [
        repr((row_number, *row)) for row_number, row in enumerate(expected, 1)
    ]


def test_fingerprint_ignores_row_order_but_not_null_positions(spark):
    def compute_fingerprint(rows):
        return compare.fingerprint(spark.createDataFrame(rows, "a string, b string"))

    assert compute_fingerprint([("x", None), ("y", "z")]) == compute_fingerprint(
        [("y", "z"), ("x", None)]
    )
    assert compute_fingerprint([("x", None)]) != compute_fingerprint([(None, "x")])
    assert compute_fingerprint([("x", "y")] * 2) != compute_fingerprint(
        [("y", "y")] * 2
    )


def test_profile_columns_counts_typed_values(spark):
    rows = [("", 0.0), ("a", -0.0), ("A", math.nan), (None, math.nan), (None, math.nan)]
    profile_df = profile_columns(spark.createDataFrame(rows, PEOPLE_SCHEMA))
    assert_same_rows(
        profile_df.collect(), [("name", 5, 2, 3, 1), ("score", 5, 0, 2, 3)]
    )
