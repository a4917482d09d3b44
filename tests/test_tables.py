"""Tests for the micro-batch folder and table sinks."""

import itertools
import os
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tillstream.operators.literals import literal_table
from tillstream.session import TABLE_PARTS, TABLE_SUBFOLDERS, overridden
from tillstream.sinks.folders import BatchFolder
from tillstream.sinks.history import HistoryTable
from tillstream.sinks.tables import (
    INITIAL_LOAD,
    KeyedTable,
    SnapshotTable,
    VersionedTable,
)
from tillstream.storage import Location

SCHEMA = "key string, value int"


@pytest.fixture
def rows(spark):
    return lambda *pairs: literal_table(spark, pairs, SCHEMA)


def test_batch_folder_writes_are_idempotent_and_atomic(spark, rows, output):
    folder = BatchFolder(spark, output, rows().schema, "json")
    assert folder.read().collect() == []
    folder.add(rows(("a", 1)), 0)
    with pytest.raises(SparkRuntimeException):
        folder.add(
            rows(("b", 2)).selectExpr(
                "key", "CAST(raise_error('lost') AS INT) AS value"
            ),
            1,
        )
    for _ in range(2):
        folder.add(rows(("b", None)), 1)
    assert sorted(folder.read().collect()) == [("a", 1), ("b", None)]
    assert sorted(spark.read.json(output).select("key", "batch").collect()) == [
        ("a", 0),
        ("b", 1),
    ]


def test_keyed_table_upserts_rows_by_key(spark, rows, output):
    table = KeyedTable(spark, output, SCHEMA, ["key"])
    table.add(rows(("a", 5), ("b", 5), (None, 5)), 0)
    table.add(rows(("a", None), (None, 1)), 1)
    assert dict(table.read().collect()) == {"a": None, "b": 5, None: 1}
    assert table.read(matching=rows(("b", 0), ("b", 1)).select("key")).collect() == [
        ("b", 5)
    ]


def test_upsert_stores_one_row_per_key_and_rewrites_only_affected_partitions(
    spark, rows, output
):
    with overridden(spark, {TABLE_PARTS.key: "16"}):
        KeyedTable(spark, output, SCHEMA, ["key"]).add(
            spark.range(500).selectExpr("id AS key", "1 AS value"), 0
        )
    files_before = set(Path(output).glob("part=*/*.parquet"))
    KeyedTable(spark, output, SCHEMA, ["key"], keep="value > 0").add(
        rows(("7", 2), ("8", 0)), 1
    )
    expected = [(str(key), 1 + (key == 7)) for key in range(500) if key != 8]
    assert sorted(
        spark.read.parquet(output).select("key", "value").collect()
    ) == sorted(expected)
    assert (
        len(files_before) == 16
        and len(files_before & set(Path(output).glob("part=*/*.parquet"))) >= 14
    )


@pytest.mark.parametrize("renames", range(5))
def test_batch_replay_recovers_from_crash_between_renames(
    spark, rows, output, monkeypatch, renames
):
    def open_table():
        return KeyedTable(
            spark, output, SCHEMA, ["key"], F.ascii("key"), keep="value > 0"
        )

    def move_or_crash(
        source, target, original_move=Location.move_to, call_counter=itertools.count()
    ):
        if next(call_counter) >= renames:
            raise SystemExit("made-up crash")
        original_move(source, target)

    open_table().add(rows(("a", 1), ("b", 1), ("c", 1)), 0)
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(Location, "move_to", move_or_crash)
        open_table().add(rows(("a", 2), ("b", 0)), 1)
    open_table().add(rows(("a", 2), ("b", 0)), 1)
    assert sorted(open_table().read().collect()) == [("a", 2), ("c", 1)]


def test_versioned_table_keeps_highest_version_regardless_of_arrival_order(
    spark, rows, output
):
    table = VersionedTable(spark, output, SCHEMA, ["key"], ["value"])
    table.add(rows(("a", 5), ("a", 7), ("b", None)), INITIAL_LOAD)
    table.add(rows(("a", 6), ("b", -1)), 0)
    assert dict(table.read().collect()) == {"a": 7, "b": -1}


def test_history_compaction_preserves_rows_and_skips_large_base_batch(
    spark, rows, output
):
    history = HistoryTable(spark, output, SCHEMA, "key")
    history.add(
        spark.range(5_000).selectExpr("md5(CAST(id AS STRING)) AS key", "-1 AS value"),
        0,
    )
    appended_rows = [("abc"[batch_id % 3], batch_id) for batch_id in range(1, 10)]
    with overridden(spark, {TABLE_SUBFOLDERS.key: "4"}):
        for key, batch_id in appended_rows:
            history.add(rows((key, batch_id)), batch_id)
            history.add(rows((key, batch_id)), batch_id)

    assert sorted(history.read().filter("value >= 0").collect()) == sorted(
        appended_rows
    )
    assert sorted(history.read(before=9, matching=rows(("a", 0))).collect()) == [
        ("a", 3),
        ("a", 6),
    ]
    assert "batches=0_0" in history.root.names() and len(history.root.names()) <= 6


def test_writer_removes_only_its_own_superseded_snapshots(spark, rows, output):
    SnapshotTable(spark, output, SCHEMA).add(rows(("old", 0)), 0)
    table = SnapshotTable(spark, output, SCHEMA)
    for batch_id in (1, 2, 3, 3):
        table.add(rows(("new", batch_id)), batch_id)
    assert spark.read.parquet(output, recursiveFileLookup=True).collect() == [
        ("new", 3)
    ]
    [retained_snapshot] = os.listdir(f"{output}/_replaced")
    assert spark.read.parquet(
        f"{output}/_replaced/{retained_snapshot}/part=0"
    ).collect() == [("old", 0)]
    assert len(list(Path(output).rglob("*.parquet"))) == 2


def test_table_rejects_batches_from_another_checkpoint(spark, rows, output):
    SnapshotTable(spark, output, SCHEMA).add(rows(), 4)
    with pytest.raises(RuntimeError, match="another checkpoint"):
        SnapshotTable(spark, output, SCHEMA).add(rows(), 0)
