"""Monitoring and graceful shutdown for an application's streaming queries."""

from __future__ import annotations

import json
import signal
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tillstream.operators.literals import literal_table
from tillstream.storage import Location

_POLL_SECONDS = 0.01
_PROGRESS_UPDATE_SECONDS = 5.0
_STATUS_SCHEMA = (
    "name string, state string, batches bigint, input_rows bigint, busy_ms bigint, state_rows bigint,"
    " backlog_rows bigint, error string"
)


@dataclass
class JobStatus:
    """Status and metrics of a streaming query since it started.

    ``state`` is ``running``, ``waiting`` (for data or its next trigger), ``ended`` or ``failed``.
    ``backlog_rows`` is None if the source's backlog is unknown.
    """

    name: str
    state: str = "running"
    batches: int = 0
    input_rows: int = 0
    busy_ms: int = 0
    state_rows: int = 0
    backlog_rows: int | None = None
    error: str | None = None


def get_consumer_lag(progress: dict) -> int | None:
    """Return the total offset lag across topic partitions in a progress report, or None if unavailable."""
    lags = [
        latest_offset - source["endOffset"].get(topic, {}).get(partition, 0)
        for source in progress["sources"]
        if isinstance(source.get("latestOffset"), dict)
        and isinstance(source.get("endOffset"), dict)
        for topic, partition_offsets in source["latestOffset"].items()
        if isinstance(partition_offsets, dict)
        for partition, latest_offset in partition_offsets.items()
    ]
    return sum(lags) if lags else None


class _ProgressTracker:
    """Accumulates a query's metrics, since Spark retains only the most recent progress reports."""

    def __init__(self, query: StreamingQuery, waiting_rows: int | None):
        self.query = query
        self.status = JobStatus(query.name, backlog_rows=waiting_rows)
        self._last_batch = -1

    def refresh(self) -> JobStatus:
        status = self.status
        is_active = self.query.isActive
        if self._is_news(self.query.lastProgress):
            for progress in filter(self._is_news, self.query.recentProgress):
                if "addBatch" in progress.durationMs:
                    self._tally(json.loads(progress.json))
        exception = self.query.exception()
        if exception is not None:
            status.state, status.error = "failed", str(exception)
        elif is_active:
            status.state = (
                "running" if self.query.status["isTriggerActive"] else "waiting"
            )
        else:
            status.state = "ended"
        return status

    def _is_news(self, progress: StreamingQueryProgress | None) -> bool:
        return progress is not None and progress.batchId > self._last_batch

    def _tally(self, progress: dict) -> None:
        status = self.status
        input_rows = sum(source["numInputRows"] for source in progress["sources"])
        self._last_batch = progress["batchId"]
        status.batches += 1
        status.input_rows += input_rows
        status.busy_ms += progress["durationMs"]["triggerExecution"]
        status.state_rows = sum(
            operator["numRowsTotal"] for operator in progress["stateOperators"]
        )
        if (lag := get_consumer_lag(progress)) is not None:
            status.backlog_rows = lag
        elif status.backlog_rows is not None:
            status.backlog_rows = max(status.backlog_rows - input_rows, 0)


class Supervisor:
    """Manages a set of streaming queries. When used as a context manager, stops them all on exit.

    Creating ``stop_file`` requests a shutdown, even where the application cannot receive signals.
    """

    def __init__(
        self,
        *queries: StreamingQuery,
        stop_file: Location | None = None,
        grace_seconds: int = 60,
    ):
        self.stop_file = stop_file
        self.grace_seconds = grace_seconds
        self._watches = [_ProgressTracker(query, None) for query in queries]
        self._stop_requested = threading.Event()

    def __enter__(self) -> Supervisor:
        return self

    def __exit__(self, *_) -> None:
        self.stop()

    def watch(self, query: StreamingQuery, waiting_rows: int | None = None) -> None:
        """Register a query. File sources report no backlog, so pass it as ``waiting_rows`` if known."""
        self._watches.append(_ProgressTracker(query, waiting_rows))

    def statuses(self) -> list[JobStatus]:
        return [tracker.refresh() for tracker in self._watches]

    def report(self, spark: SparkSession) -> DataFrame:
        """Return the current :class:`JobStatus` of every query as a DataFrame."""
        return literal_table(spark, map(astuple, self.statuses()), _STATUS_SCHEMA)

    def request_stop(self) -> None:
        """Unblock :meth:`wait`. Safe to call from another thread or a signal handler."""
        self._stop_requested.set()

    @contextmanager
    def stopping_on_signals(self) -> Iterator[None]:
        """Handle SIGINT and SIGTERM as stop requests within this context. Main thread only."""
        previous_handlers = {
            signum: signal.signal(signum, lambda *_: self.request_stop())
            for signum in (signal.SIGINT, signal.SIGTERM)
        }
        try:
            yield
        finally:
            for signum, handler in previous_handlers.items():
                signal.signal(signum, handler)

    def wait(self, for_all: bool = False, raise_failure: bool = True) -> None:
        """Block until any query terminates (all queries if ``for_all``) or a stop is requested.

        Query failures are raised immediately. If ``raise_failure`` is False, they only appear in the report.
        """
        last_refresh_time = time.monotonic()
        while not self._stop_requested.is_set():
            terminated_queries = [
                tracker.query for tracker in self._watches if not tracker.query.isActive
            ]
            if raise_failure:
                for query in terminated_queries:
                    query.awaitTermination()
            if len(terminated_queries) == len(self._watches) or (
                terminated_queries and not for_all
            ):
                return
            if time.monotonic() - last_refresh_time > _PROGRESS_UPDATE_SECONDS:
                self.statuses()
                last_refresh_time = time.monotonic()
                if self.stop_file is not None and self.stop_file.exists():
                    return
            time.sleep(_POLL_SECONDS)

    def stop(self) -> None:
        """Stop all queries, allowing in-flight micro-batches to finish within the grace period."""
        deadline = time.monotonic() + self.grace_seconds
        pending = {
            tracker: tracker.refresh().batches
            for tracker in self._watches
            if tracker.query.isActive
        }
        while pending:
            for tracker, initial_batches in list(pending.items()):
                status = tracker.refresh()
                if (
                    status.state != "running"
                    or status.batches > initial_batches
                    or time.monotonic() > deadline
                ):
                    tracker.query.stop()
                    del pending[tracker]
            time.sleep(_POLL_SECONDS)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its exception."""
    with Supervisor(*queries) as supervisor:
        supervisor.wait(for_all=True)
