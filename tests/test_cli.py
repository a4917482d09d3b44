"""End-to-end CLI tests using folder-backed topics."""

import json
import os
import signal
import threading
from pathlib import Path

import pytest

from tests.support import invoice, land, wait_until
from tillstream.cli.commands import COMMANDS
from tillstream.cli.main import main
from tillstream.schemas import CARD_LINE

TOPIC_ARGS = "--topic-folder {home}/topics"
CATALOG_ARGS = "--catalog {home}/catalog.json"
OUTPUT_ARGS = "--output {home}/out"

# Maps each streaming job to its CLI options and output folder (None if the output table must be exported).
JOBS = {
    "word-count": (f"--source {{home}}/text {OUTPUT_ARGS}", None),
    "word-count-upsert": (f"--source {{home}}/text {OUTPUT_ARGS}", None),
    "frequent-words": (f"--source {{home}}/text {OUTPUT_ARGS}", None),
    "top-words": (f"{CATALOG_ARGS} {OUTPUT_ARGS} --size 3", None),
    "vocabulary": (f"{CATALOG_ARGS} {OUTPUT_ARGS}", None),
    "flatten-files": (
        f"{CATALOG_ARGS} {OUTPUT_ARGS} --infer-schema --all-fields",
        "out",
    ),
    "flatten-backlog": (
        f"{CATALOG_ARGS} {OUTPUT_ARGS} --receipts {{home}}/receipts",
        "receipts",
    ),
    "flatten-topic": (
        f"{TOPIC_ARGS} {OUTPUT_ARGS} --topic-option maxFilesPerTrigger=2",
        "out",
    ),
    "flatten-traced": (f"{TOPIC_ARGS} {OUTPUT_ARGS} --log {{home}}/log", "log"),
    "archive-lines": (f"--source {{home}}/text {OUTPUT_ARGS}", "out"),
    "archive-topic": (f"{TOPIC_ARGS} {OUTPUT_ARGS} --schema wide", "out"),
    "refine": (f"{TOPIC_ARGS} {OUTPUT_ARGS} --data {{data}}", "out/sales"),
    "redrive-records": (
        f"--quarantine {{data}}/invoice_quarantine.parquet {TOPIC_ARGS} --topic new {OUTPUT_ARGS}",
        "topics/new",
    ),
    "enrich-lines": (f"{TOPIC_ARGS} {OUTPUT_ARGS} --data {{data}}", "out"),
    "archive-files": (f"{CATALOG_ARGS} {OUTPUT_ARGS} --dataset sample", "out"),
    "decode-topic": (f"{TOPIC_ARGS} {OUTPUT_ARGS}", "out"),
    "publish": (f"{CATALOG_ARGS} {TOPIC_ARGS} --topic again", "topics/again"),
    "dedupe": (f"{TOPIC_ARGS} {OUTPUT_ARGS}", "out"),
    "merge-archive": (f"{TOPIC_ARGS} {OUTPUT_ARGS} --data {{data}}", None),
    "upsert-lines": (f"{TOPIC_ARGS} {OUTPUT_ARGS}", None),
    "route-late": (f"{TOPIC_ARGS} {OUTPUT_ARGS} --late-output {{home}}/late", "late"),
    "notify": (f"{TOPIC_ARGS} --rate 0.5", "topics/notifications"),
    "fan-out": (f"{TOPIC_ARGS} {OUTPUT_ARGS}", "topics/notifications"),
    "card-register": (f"{CATALOG_ARGS} {OUTPUT_ARGS}", None),
    "card-balances": (f"{TOPIC_ARGS} {OUTPUT_ARGS}", None),
    "card-milestones": (TOPIC_ARGS, "topics/milestones"),
    "card-alerts": (TOPIC_ARGS, "topics/card_alerts"),
    "quarantine": (
        f"{TOPIC_ARGS} {OUTPUT_ARGS} --rejected {{home}}/rejected",
        "rejected",
    ),
    "invoice-counts": (f"{TOPIC_ARGS} {OUTPUT_ARGS}", None),
    "hourly-sales": (f"{TOPIC_ARGS} {OUTPUT_ARGS}", None),
    "closed-hours": (
        f"{CATALOG_ARGS} {OUTPUT_ARGS} --dataset invoices_parquet --files-per-batch 0",
        "out",
    ),
    "item-demand": (f"{CATALOG_ARGS} {OUTPUT_ARGS}", None),
    "till-sessions": (f"{CATALOG_ARGS} {OUTPUT_ARGS}", None),
}
DRAIN_ARGS = "--drain --state-partitions 2 --checkpoint {home}/checkpoint"


@pytest.fixture
def cli(spark, tmp_path, awkward_dir):
    """Return a CLI runner backed by a temporary directory containing a topic, input files and a catalog."""
    (tmp_path / "topics").mkdir()
    (tmp_path / "topics/invoices").symlink_to(f"{awkward_dir}/invoice_topic.parquet")
    land(tmp_path / "text", "1.txt", "a b a")
    land(tmp_path / "json", "1.json", invoice("1", "a"))
    land(tmp_path / "csv", "1.csv", ",".join(CARD_LINE.names), "07,PRIME,1,Doe,Ash")
    catalog_entries = {
        "invoices_json": {
            "format": "json",
            "path": f"{tmp_path}/json",
            "schema": "invoice",
        },
        "sample": {
            "format": "csv",
            "path": f"{tmp_path}/csv",
            "options": {"header": "true"},
        },
        "invoices_parquet": {
            "format": "parquet",
            "path": f"{awkward_dir}/invoices.parquet",
            "schema": "invoice",
        },
        "text_lines": {
            "format": "parquet",
            "path": f"{awkward_dir}/text_lines.parquet",
        },
        "invoice_files": {
            "format": "parquet",
            "path": f"{awkward_dir}/invoice_files.parquet",
        },
    }
    land(tmp_path, "catalog.json", catalog_entries)
    return lambda command: main(
        [arg.format(home=tmp_path, data=awkward_dir) for arg in command.split()]
    )


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(capsys, name):
    with pytest.raises(SystemExit) as exc_info:
        main([name, "--help"])
    assert exc_info.value.code == 0 and f"tillstream {name}" in capsys.readouterr().out


@pytest.mark.parametrize("job", JOBS)
def test_job_drains_input_and_reports_status(spark, cli, tmp_path, capsys, job):
    options, output_dir = JOBS[job]
    assert cli(f"{job} {options} {DRAIN_ARGS}") == 0
    statuses = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert statuses and all(
        status["state"] == "ended" and status["input_rows"] for status in statuses
    )
    if output_dir:
        assert any(
            file.stat().st_size for file in (tmp_path / output_dir).rglob("part-*")
        )
    else:
        cli(f"export {job} {{home}}/out --output {{home}}/export")
        assert spark.read.parquet(f"{tmp_path}/export").count()


def test_jobs_can_be_chained(spark, cli, tmp_path):
    cli(f"fan-out --single-read {TOPIC_ARGS} {OUTPUT_ARGS} {DRAIN_ARGS}/1")
    cli("compact --source {home}/out --output {home}/compacted")
    cli(f"backfill {TOPIC_ARGS} --output {{home}}/backfilled")
    assert (
        spark.read.parquet(f"{tmp_path}/compacted").count()
        == spark.read.parquet(f"{tmp_path}/backfilled").count()
    )

    cli("nest --source {home}/out --output {home}/nested")
    [(line_count,)] = (
        spark.read.parquet(f"{tmp_path}/nested").selectExpr("sum(line_count)").collect()
    )
    assert line_count == spark.read.parquet(f"{tmp_path}/compacted").count()

    cli(f"latest-notifications {TOPIC_ARGS} --output {{home}}/latest {DRAIN_ARGS}/2")
    cli("export latest-notifications {home}/latest --output {home}/kept")
    cli("run consume_latest_notifications --data {data} --output {home}/replayed")
    assert cli("compare {home}/kept {home}/replayed") == 0
    assert cli("compare {home}/kept {home}/compacted") == 1


def test_invoice_counts_supports_custom_grouping_keys(cli, capsys):
    cli(f"invoice-counts {TOPIC_ARGS} {OUTPUT_ARGS} {DRAIN_ARGS} --keys DeliveryType")
    cli("export invoice-counts {home}/out")
    assert "TAKEAWAY" in capsys.readouterr().out


def test_unmatched_routes_can_be_reported_on_demand(cli, capsys):
    cli(f"match-routes {TOPIC_ARGS} {CATALOG_ARGS} {OUTPUT_ARGS} {DRAIN_ARGS}")
    cli("unmatched-routes --pairs {home}/out --checkpoint {home}/checkpoint")
    assert "topic_only" in capsys.readouterr().out


def test_trained_model_scores_topic_records(spark, cli, tmp_path):
    cli("train-delivery --data {data} --before 2024-03-04 --model {home}/model")
    cli(
        f"score-delivery {TOPIC_ARGS} {OUTPUT_ARGS} {DRAIN_ARGS} --data {{data}} --model {{home}}/model"
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out")
        .filter("probability BETWEEN 0 AND 1")
        .count()
    )


def test_query_parameters_can_be_set(cli, capsys):
    cli("run forecast_store_traffic --data {data} --set first_day=2024-02-26")
    assert "2024-03-03" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="has no size; it has share, seed"):
        cli("run sample_invoices_for_audit --data {data} --set size=3")


def test_export_fails_for_missing_table(cli):
    with pytest.raises(SystemExit, match="no job has written"):
        cli("export hourly-sales {home}/missing")


def test_prints_query_plan_and_dataset_inventory(cli, capsys):
    cli("run word_count --data {data} --explain")
    cli(f"stock {CATALOG_ARGS}")
    stdout = capsys.readouterr().out
    assert "1 scans, 1 shuffles" in stdout and "invoices_parquet" in stdout


@pytest.mark.parametrize("request_by", ["signal", "file"])
def test_job_runs_until_shutdown_is_requested(spark, cli, tmp_path, capsys, request_by):
    def request_shutdown():
        wait_until(Path(tmp_path, "out/part=0").exists)
        if request_by == "signal":
            os.kill(os.getpid(), signal.SIGTERM)
        else:
            (tmp_path / "stop").touch()

    threading.Thread(target=request_shutdown).start()
    assert (
        cli(
            f"word-count --source {{home}}/text {OUTPUT_ARGS} --checkpoint {{home}}/c --stop-file {{home}}/stop"
        )
        == 0
    )
    assert (
        json.loads(capsys.readouterr().out)["batches"] == 1 and not spark.streams.active
    )
