"""Example of supervising streaming queries over the captured feeds in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.invoices.flattening import start_file_flattening, start_topic_flattening
from tillstream.loyalty.notifications import start_notifications
from tillstream.sources.files import Intake
from tillstream.sources.replay import Replay
from tillstream.sources.topics import NOTIFICATION_TOPIC
from tillstream.streaming.supervisor import Supervisor
from tillstream.words.running import start_word_count


def supervise_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the three feeds with four concurrent jobs and report each job's state, progress, backlog and failure."""
    with Replay(spark, data_dir) as replay, Supervisor() as supervisor:
        row_counts = {
            name: replay.table(name).count()
            for name in ("invoice_topic", "invoice_files", "text_lines")
        }
        settings_for = replay.settings.branch
        supervisor.watch(
            start_word_count(
                replay.stream("text_lines"),
                replay.path("words"),
                settings_for("word_count"),
                "line_text",
            ),
            row_counts["text_lines"],
        )
        supervisor.watch(
            start_topic_flattening(
                replay.records(),
                replay.path("topic_lines"),
                settings_for("flatten_topic"),
            ),
            row_counts["invoice_topic"],
        )
        supervisor.watch(
            start_notifications(
                replay.records(),
                replay.new_topic(NOTIFICATION_TOPIC),
                settings_for("notifications"),
            ),
            row_counts["invoice_topic"],
        )
        files = replay.invoice_files()
        supervisor.watch(
            start_file_flattening(
                spark,
                files,
                replay.path("file_lines"),
                settings_for("flatten_files"),
                Intake(),
            ),
            row_counts["invoice_files"],
        )
        supervisor.wait(for_all=True, raise_failure=False)
    # Drop the run-specific name prefix and timings to keep the report deterministic.
    job_name = F.replace("name", F.lit(f"{replay.settings.name}_"))
    return supervisor.report(spark).withColumn("name", job_name).drop("busy_ms")
