"""Helpers for producing job input and comparing results against DuckDB."""

from __future__ import annotations

import functools
import itertools
import json
import math
import os
import time
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tests.awkward import NEW_YEAR, to_utc_datetime
from tillstream.plans.statements import with_shared_ctes
from tillstream.schemas import TOPIC_RECORD
from tillstream.sources.tables import TABLE_SCHEMAS, table_path
from tillstream.sources.topics import FolderTopic

_SQL_TYPES = {"string": "VARCHAR", "int": "INTEGER"}
_arrivals = itertools.count(int(time.time()) - 86_400)


@functools.cache
def database(data_dir: str):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(table_path(data_dir, name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    return connection


def sql(data_dir: str, statement: str) -> list[tuple]:
    """Run a SQL statement in DuckDB and return its rows. The statement may reference the shared CTEs."""
    return database(data_dir).sql(with_shared_ctes(statement)).fetchall()


def assert_matches_statement(
    actual_df: DataFrame, data_dir: str, statement: str
) -> None:
    """Assert that the DataFrame matches the DuckDB result in schema (column names, order and types) and rows."""
    expected = database(data_dir).sql(statement)
    assert actual_df.columns == list(expected.columns)
    for (name, spark_type), duckdb_type in zip(actual_df.dtypes, expected.types):
        assert "<" in spark_type or _SQL_TYPES.get(
            spark_type, spark_type.upper()
        ) == str(duckdb_type), name
    assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that the rows are equal as multisets, tolerating floating-point error from summation order."""
    actual_rows, expected_rows = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for left, right in itertools.zip_longest(actual_rows, expected_rows):
        assert _is_close(
            left, right
        ), f"{left} != {right} ({len(actual_rows)} and {len(expected_rows)} rows)"


def _normalize_value(value):
    if isinstance(value, dict):
        value = tuple(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (tuple, list))
        else value
    )


def _sort_key(row: tuple):
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    float_values = [value for value in row if isinstance(value, float)]
    return exact_values, [
        (math.isnan(value), 0 if math.isnan(value) else round(value, 4))
        for value in float_values
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-8) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def area_under_curve(scores_and_labels: Iterable[tuple[float, bool]]) -> float:
    """Return the ROC AUC: the probability that a positive scores above a negative, with ties counting as half."""
    u_statistic = positives = negatives = 0
    for _, tied_pairs in itertools.groupby(
        sorted(scores_and_labels), key=lambda pair: pair[0]
    ):
        labels = [label for _, label in tied_pairs]
        u_statistic += labels.count(True) * (negatives + labels.count(False) / 2)
        positives = positives + labels.count(True)
        negatives = negatives + labels.count(False)
    return u_statistic / (positives * negatives)


def invoice(number: str | None, *codes: str, **fields) -> dict:
    """Build an invoice with one line item per item code."""
    items = [{"ItemCode": code, "ItemQty": 1} for code in codes]
    return {
        "InvoiceNumber": number,
        "CreatedTime": NEW_YEAR,
        "InvoiceLineItems": items,
        **fields,
    }


def land(folder: Path, filename: str, *lines: str | dict) -> Path:
    """Atomically write a text file to a landing folder, with a later mtime than any previously landed file."""
    folder.mkdir(parents=True, exist_ok=True)
    serialized_lines = (
        line if isinstance(line, str) else json.dumps(line) for line in lines
    )
    staging_path = folder / f"_{filename}"
    staging_path.write_text(
        "".join(f"{text}\n" for text in serialized_lines), encoding="utf-8"
    )
    return _publish_file(staging_path, folder / filename)


def _publish_file(staging_path: Path, target_path: Path) -> Path:
    mtime = next(_arrivals)
    os.utime(staging_path, (mtime, mtime))
    return staging_path.rename(target_path)


class Producer:
    """Appends records to a folder-backed topic, one file per call."""

    def __init__(self, folder: Path):
        folder.mkdir(parents=True)
        self.folder = folder
        self.topic = FolderTopic(folder.name, str(folder))
        self._offsets = itertools.count()

    def send(
        self, *payloads: dict | bytes | None, partition: int = 0, at: int = NEW_YEAR
    ) -> None:
        rows = [
            {
                "record_value": (
                    json.dumps(payload).encode()
                    if isinstance(payload, dict)
                    else payload
                ),
                "topic": self.topic.name,
                "partition_no": partition,
                "record_offset": next(self._offsets),
                "record_time": to_utc_datetime(at),
                "record_time_type": 0,
            }
            for payload in payloads
        ]
        filename = f"{rows[0]['record_offset']}.parquet"
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(TOPIC_RECORD)),
            self.folder / f"_{filename}",
        )
        _publish_file(self.folder / f"_{filename}", self.folder / filename)


def delete_last_commit(checkpoint_dir: str) -> None:
    """Delete the latest commit from a checkpoint, simulating a crash before commit so the batch is replayed."""
    commits_dir = Path(checkpoint_dir) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink(missing_ok=True)


def wait_until(condition: Callable[[], object], timeout_seconds: float = 60) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "timed out"
        time.sleep(0.05)


@contextmanager
def task_metrics(spark, folder: Path) -> Iterator[list[dict]]:
    """Yield a list that is filled on exit with the ``with`` block's task metrics, from an event log in ``folder``."""
    jvm, sc, metrics = spark._jvm, spark._jsc.sc(), []
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open() as event_log:
        metrics += [
            event["Task Metrics"]
            for event in map(json.loads, event_log)
            if "Task Metrics" in event
        ]
