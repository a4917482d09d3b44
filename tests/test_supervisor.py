"""Tests for supervising long-running streaming queries."""

import threading
import time
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import land, wait_until
from tillstream.sources.files import ONE_FILE_PER_BATCH
from tillstream.sources.lines import stream_lines
from tillstream.streaming.launch import start_foreach_batch_query
from tillstream.streaming.supervisor import Supervisor, get_consumer_lag, await_queries


@pytest.fixture
def start(spark, tmp_path, settings):
    """Return a function that starts a foreachBatch query over three two-line files, one file per batch."""
    for name in "abc":
        land(tmp_path / "inbox", name, "one", "two")

    def start_query(name, batch_fn, interval=None, drain=False):
        lines = stream_lines(spark, str(tmp_path / "inbox"), ONE_FILE_PER_BATCH)
        return start_foreach_batch_query(
            lines,
            batch_fn,
            replace(settings.branch(name), drain=drain, interval=interval),
            name,
        )

    return start_query


def count(rows, _):
    rows.count()


def fail(rows, _):
    raise ValueError("made-up failure")


def test_trigger_interval_throttles_batches_and_status_reports_backlog(start):
    with Supervisor() as supervisor:
        supervisor.watch(start("paced", count, "1000 days"), waiting_rows=6)
        supervisor.watch(start("eager", count), waiting_rows=6)
        wait_until(
            lambda: [status.batches for status in supervisor.statuses()] == [1, 3]
        )
        wait_until(lambda: supervisor.statuses()[0].state == "waiting")
    report = [
        (s.name, s.state, s.batches, s.input_rows, s.backlog_rows)
        for s in supervisor.statuses()
    ]
    assert report == [("paced", "ended", 1, 2, 4), ("eager", "ended", 3, 6, 0)]


def test_drain_respects_trigger_interval_and_terminates(start):
    start_times = []
    await_queries(
        start(
            "paced",
            lambda rows, _: start_times.append(time.time()),
            "2 seconds",
            drain=True,
        )
    )
    assert (
        len(start_times) == 3
        and start_times[2] - start_times[0] > 1.5
        and start_times[2] // 2 > start_times[1] // 2
    )


def test_drain_with_trigger_interval_propagates_failure(start):
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        await_queries(start("broken", fail, "1 second", drain=True))


def test_query_failure_propagates_and_stops_other_queries(spark, start):
    supervisor = Supervisor(start("sound", count), start("broken", fail))
    with pytest.raises(StreamingQueryException, match="made-up failure"), supervisor:
        supervisor.wait()
    healthy, failed = supervisor.report(spark).collect()
    assert (healthy.state, healthy.error, failed.state) == ("ended", None, "failed")
    assert "made-up failure" in failed.error and not spark.streams.active


def test_graceful_stop_completes_in_flight_batch(start, settings):
    supervisor = Supervisor()
    finished = threading.Event()

    def process_slow_batch(rows, _):
        supervisor.request_stop()
        time.sleep(1)
        rows.count()
        finished.set()

    with supervisor:
        supervisor.watch(start("slow", process_slow_batch, "1000 days"))
        supervisor.wait()
    assert finished.is_set() and Path(settings.checkpoint, "slow/commits/0").exists()
    assert supervisor.statuses()[0].state == "ended"


def test_consumer_lag_sums_offset_differences_for_kafka_sources():
    kafka_source = {
        "endOffset": {"t": {"0": 5}},
        "latestOffset": {"t": {"0": 9, "1": 2}},
    }
    file_source = {"endOffset": {"logOffset": 3}, "latestOffset": {"logOffset": 4}}
    assert get_consumer_lag({"sources": [kafka_source, file_source]}) == 6
    assert get_consumer_lag({"sources": [file_source, {"endOffset": None}]}) is None
