"""Restart and crash recovery tests for streaming jobs: no data loss, double counting or duplicate messages."""

import datetime as dt
import json
import os
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import DAY, HOUR, MINUTE, NEW_YEAR, to_utc_datetime
from tests.support import Producer, assert_same_rows, delete_last_commit, invoice, land
from tillstream.invoices import (
    archiving,
    backlog,
    compaction,
    evolution,
    flattening,
    lateness,
    tracing,
    versions,
)
from tillstream.invoices.decoding import decode_invoices
from tillstream.loyalty import alerts, balances, fanout, notifications, register
from tillstream.operators.literals import literal_table
from tillstream.quality import payloads, redrive, routes
from tillstream.sales import delivery, live
from tillstream.sales.refinery import MedallionPipeline
from tillstream.schemas import (
    CARD_LINE,
    FILE_LINE,
    FLAT_LINE,
    INVOICE,
    TEXT,
    WIDE_INVOICE,
    build_struct,
)
from tillstream.session import SHUFFLE_PARTITIONS, TABLE_PARTS, overridden
from tillstream.sinks.folders import BatchFolder, read_folder
from tillstream.sources.catalog import CSV_WITH_HEADER
from tillstream.sources.files import Dataset, Intake
from tillstream.sources.lines import stream_lines
from tillstream.sources.tables import TABLE_SCHEMAS, read_table
from tillstream.sources.topics import FolderTopic
from tillstream.storage import create_scratch_folder
from tillstream.streaming.launch import start_foreach_batch_query
from tillstream.streaming.supervisor import await_queries
from tillstream.words import estimates, running


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def files(inbox) -> Dataset:
    return Dataset("json", str(inbox), schema=INVOICE)


@pytest.fixture
def till(tmp_path) -> Producer:
    return Producer(tmp_path / "invoices")


@pytest.fixture
def records(spark, till):
    return till.topic.stream(spark)


@pytest.fixture
def topic(tmp_path) -> FolderTopic:
    return FolderTopic("out", str(tmp_path / "out"))


@pytest.fixture
def crash_after(settings):
    """Simulate a crash: await the query, then delete its last commit so a restart replays that batch."""

    def simulate_crash(query):
        await_queries(query)
        delete_last_commit(settings.checkpoint)

    return simulate_crash


def read_messages(spark, topic):
    return [
        (row.record_key.decode(), *json.loads(row.record_value).values())
        for row in topic.read(spark).collect()
    ]


def sale(invoice_no, card_no, amount, minute=0, **fields):
    return invoice(
        invoice_no,
        CustomerCardNo=card_no,
        TotalAmount=amount,
        CreatedTime=NEW_YEAR + minute * MINUTE,
        **fields,
    )


def item_codes(lines_df):
    return "".join(sorted(row.ItemCode for row in lines_df.collect()))


@pytest.mark.parametrize(
    ("start", "table"),
    [
        (running.start_word_count, running.published_counts),
        (running.start_word_count_upsert, running.maintained_counts),
    ],
)
def test_word_counts_resume_after_restart(
    spark, inbox, output, settings, crash_after, start, table
):
    lines_df = stream_lines(spark, str(inbox))
    first_file = land(inbox, "1.txt", "a b  a", "")
    crash_after(start(lines_df, output, settings))
    land(inbox, "2.txt", "b c")
    await_queries(start(lines_df, output, settings))
    first_file.write_text("never read again")
    land(inbox, "3.txt", "c")
    await_queries(start(lines_df, output, settings))
    assert dict(table(spark, output).read().collect()) == {
        "a": 2,
        "b": 2,
        "c": 2,
        "": 2,
    }


def test_upsert_writes_only_changed_counts(spark, inbox, output, settings):
    files_per_run = []
    for file_no, line in enumerate(["a b c d e f g h", "b"]):
        land(inbox, str(file_no), line)
        query = running.start_word_count_upsert(
            stream_lines(spark, str(inbox)), output, settings
        )
        await_queries(query)
        files_per_run.append(set(Path(output).glob("part=*/*.parquet")))
    [rewritten_file] = files_per_run[1] - files_per_run[0]
    assert ("b", 2) in spark.read.parquet(
        str(rewritten_file)
    ).collect() and spark.read.parquet(output).count() == 8
    assert query.lastProgress.stateOperators[0].numRowsUpdated == 1


@pytest.mark.parametrize(
    "start",
    [
        running.start_word_count,
        running.start_word_count_upsert,
        running.start_line_archive,
        lambda df, path, settings: start_foreach_batch_query(
            df, BatchFolder(df.sparkSession, path, df.schema).add, settings, "q"
        ),
    ],
    ids=["snapshot", "keyed table", "file sink", "batch folder"],
)
def test_single_batch_output_rejects_new_checkpoint(
    spark, inbox, output, settings, start
):
    land(inbox, "1", "a")
    await_queries(
        start(stream_lines(spark, str(inbox)), output, settings.branch("first"))
    )
    land(inbox, "2", "b")
    with pytest.raises(
        (RuntimeError, StreamingQueryException), match="another checkpoint"
    ):
        await_queries(
            start(stream_lines(spark, str(inbox)), output, settings.branch("second"))
        )
    await_queries(
        start(stream_lines(spark, str(inbox)), output, settings.branch("first"))
    )
    assert spark.read.parquet(output).count() == 2


def test_replays_are_idempotent_for_producers_sharing_a_topic(
    spark, till, records, topic, settings
):
    for invoice_no in "12":
        till.send(sale(invoice_no, "c", 5.0))
        for query_settings in (settings.branch("one"), settings.branch("other")):
            await_queries(
                notifications.start_notifications(records, topic, query_settings)
            )
            delete_last_commit(query_settings.checkpoint)
    assert sorted(key for key, *_ in read_messages(spark, topic)) == list("1122")
    assert (
        topic.read(spark).select("partition_no", "record_offset").distinct().count()
        == 4
    )


def test_vocabulary_estimate_resumes_after_restart(
    spark, inbox, output, settings, crash_after
):
    lines_df = Dataset("json", str(inbox), schema=TABLE_SCHEMAS["text_lines"]).stream(
        spark
    )
    for file_no, (day, text) in enumerate([(1, "a b"), (2, "b c"), (1, "a d")]):
        land(
            inbox,
            str(file_no),
            {"sent_at": f"2024-01-0{day}T12:00:00Z", "line_text": text},
        )
        crash_after(estimates.start_vocabulary_growth(lines_df, output, settings))
    daily_rows = sorted(estimates.vocabulary_table(spark, output).read().collect())
    assert [row[1:] for row in daily_rows] == [(4, 3, 3), (2, 2, 4)]


def test_enrichment_and_scoring_resume(
    spark, tmp_path, awkward_dir, till, records, output, settings
):
    archive_df, stores_df, products_df = (
        read_table(spark, awkward_dir, name)
        for name in ("invoices", "stores", "products")
    )
    model_path = str(tmp_path / "model")
    line_settings = settings.branch("lines")
    score_settings = settings.branch("scores")
    delivery.train_delivery_model(
        archive_df, stores_df, dt.date(2024, 3, 4), model_path
    )
    for invoice_no in "12":
        till.send(invoice(invoice_no, "8", StoreID="S1"))
        await_queries(
            flattening.start_line_enrichment(
                records, stores_df, products_df, f"{output}/lines", line_settings
            ),
            delivery.start_delivery_scoring(
                records, stores_df, model_path, f"{output}/scores", score_settings
            ),
        )
        for query_settings in (line_settings, score_settings):
            delete_last_commit(query_settings.checkpoint)
    enriched_df = spark.read.parquet(f"{output}/lines").select(
        "InvoiceNumber", "store_name"
    )
    assert sorted(enriched_df.collect()) == [("1", "Store S1"), ("2", "Store S1")]
    assert sorted(
        row.InvoiceNumber for row in spark.read.parquet(f"{output}/scores").collect()
    ) == ["1", "2"]


def test_archive_schema_evolution_allows_only_additive_changes(
    spark, till, records, output, settings
):
    for invoice_no, schema in zip("123", (INVOICE, WIDE_INVOICE, WIDE_INVOICE)):
        till.send(invoice(invoice_no, GiftWrap=True))
        await_queries(
            evolution.start_evolving_archive(records, output, settings, schema)
        )
    for schema in (INVOICE, build_struct(WIDE_INVOICE[:-1], GiftWrap=TEXT)):
        with pytest.raises(ValueError, match="GiftWrap boolean"):
            evolution.start_evolving_archive(records, output, settings, schema)
    archive_df = evolution.read_evolving_archive(spark, output).select(
        "InvoiceNumber", "schema_version", "GiftWrap"
    )
    assert sorted(archive_df.collect()) == [
        ("1", 1, None),
        ("2", 2, True),
        ("3", 2, True),
    ]


def test_medallion_pipeline_retracts_superseded_versions(
    spark, till, records, output, settings
):
    products_df = literal_table(
        spark, [("a", "tea")], "ItemCode string, category string"
    )
    high_value_items = [{"ItemCode": "a", "TotalValue": 1e15}] * 2
    originals = invoice("1", InvoiceLineItems=high_value_items), invoice(
        "2", InvoiceLineItems=[{"ItemCode": "a", "TotalValue": 0.1}]
    )
    for batch in (
        [*originals, invoice("3", "b"), None],
        [invoice("1", "a", CreatedTime=NEW_YEAR + DAY), invoice("3")],
    ):
        till.send(*batch)
        pipeline = MedallionPipeline(spark, output)
        await_queries(*pipeline.start(records, products_df, settings))
        for stage in ("raw", "clean", "report"):
            delete_last_commit(settings.branch(stage).checkpoint)
    expected = [
        (dt.date(2024, 1, 1), None, "tea", 1, 1, 0, 0.1),
        (dt.date(2024, 1, 2), None, "tea", 1, 1, 1, 0.0),
    ]
    assert sorted(pipeline.sales.read().collect()) == expected
    assert (
        pipeline.raw.read().count(),
        pipeline.quarantine.read().count(),
        pipeline.lines.lines().count(),
    ) == (6, 1, 2)


def test_redrive_and_tracing_are_idempotent(
    spark, till, records, topic, output, settings
):
    for invoice_no in "12":
        till.send(invoice(invoice_no, "a", TotalAmount="5"), None)
        await_queries(
            redrive.start_redrive(
                records, topic, f"{output}/hopeless", settings.branch("redrive")
            ),
            tracing.start_traced_flattening(
                records, f"{output}/lines", f"{output}/log", settings.branch("trace")
            ),
        )
        for name in ("redrive", "trace"):
            delete_last_commit(settings.branch(name).checkpoint)
    redriven_df = redrive.read_redriven_invoices(topic.read(spark)).select(
        "record_offset", "TotalAmount"
    )
    assert (
        sorted(redriven_df.collect()) == [(0, 5.0), (2, 5.0)]
        and spark.read.parquet(f"{output}/hopeless").count() == 2
    )
    log_df = spark.read.parquet(f"{output}/log").select(
        "record_offset", "line_count", "batch_no"
    )
    assert sorted(log_df.collect()) == [(0, 1, 0), (1, 0, 0), (2, 1, 1), (3, 0, 1)]
    assert item_codes(spark.read.json(f"{output}/lines")) == "aa"


@pytest.mark.parametrize("job", ["versions", "sent", "arrivals"])
def test_small_batch_reads_only_one_state_table_partition(
    spark, inbox, till, records, topic, output, settings, job
):
    empty_lines_df = Dataset("json", str(inbox), schema=FILE_LINE).stream(spark)
    start = {
        "versions": lambda: balances.start_balances(records, output, settings),
        "sent": lambda: balances.start_milestones(records, topic, settings),
        "arrivals": lambda: routes.RouteMatcher(spark, output, settings).start(
            records, empty_lines_df
        ),
    }[job]
    till.send(*[sale(str(i), str(i), 5000.0) for i in range(300)])
    with overridden(spark, {TABLE_PARTS.key: "16"}):
        await_queries(start())
    state_files = Path(settings.state_table(job)).rglob("*.parquet")
    unrelated_files = [
        file
        for file in state_files
        if not any("7" in row.values() for row in pq.read_table(file).to_pylist())
    ]
    for file in unrelated_files:
        file.write_text("made up to fail any reader")
    till.send(sale("7", "7", 5000.0, 1))
    await_queries(start())
    assert len(unrelated_files) == 15


def test_unranked_word_can_enter_top_words_in_later_batch(
    spark, inbox, output, settings, crash_after
):
    lines_df = Dataset("json", str(inbox), schema=TABLE_SCHEMAS["text_lines"]).stream(
        spark
    )
    for file_no, text in enumerate(["a a a b b c", "c c c"]):
        land(
            inbox, str(file_no), {"sent_at": "2024-01-01T23:59:59Z", "line_text": text}
        )
        crash_after(running.start_top_words(lines_df, output, settings, size=2))
    ranking_df = running.top_words_table(spark, output).read().drop("sent_day")
    assert sorted(ranking_df.collect()) == [(1, "c", 4), (2, "a", 3)]


def test_frequent_words_state_is_bounded(spark, inbox, output, settings, crash_after):
    for batch_id in range(3):
        land(
            inbox,
            str(batch_id),
            *[f"{batch_id}-{i}" for i in range(80)],
            *["often"] * 10,
            *[f"burst{batch_id}"] * 10,
        )
        lines_df = stream_lines(spark, str(inbox))
        crash_after(
            estimates.start_frequent_words(
                lines_df, output, settings, share=0.1, error=0.05
            )
        )
    [(word, estimate, total)] = (
        estimates.frequent_words_table(spark, output).read().collect()
    )
    assert (word, total) == ("often", 300) and 15 <= estimate <= 30
    assert spark.read.parquet(settings.state_table("counters")).count() <= 21


def test_file_flattening_resumes_and_omits_null_fields(
    spark, inbox, files, output, settings, crash_after
):
    land(inbox, "z.json", invoice("1", "a", "b"), "broken")
    crash_after(flattening.start_file_flattening(spark, files, output, settings))
    land(inbox, "y.json", invoice("2", "c", DeliveryAddress={"City": "Ash"}))
    land(inbox, "x.json", invoice("3", "d"))
    query = flattening.start_file_flattening(spark, files, output, settings)
    await_queries(query)
    assert (query.name, query.lastProgress.batchId) == ("flatten_json_files", 2)
    assert item_codes(read_folder(spark, output, FLAT_LINE, "json")) == "abcd"
    assert not any("null" in file.read_text() for file in Path(output).glob("*.json"))


def test_flattening_handles_inferred_schema_without_address(
    spark, inbox, output, settings
):
    for file_no, extra_fields in enumerate(
        [{"storeid": "x", "StoreID": "S"}, {"DeliveryAddress": {"City": "Ash"}}]
    ):
        land(
            inbox,
            str(file_no),
            invoice("1", InvoiceLineItems=[{"ItemQty": 2**40}], **extra_fields),
        )
        await_queries(
            flattening.start_file_flattening(
                spark, Dataset("json", str(inbox)), output, settings
            )
        )
    lines_df = spark.read.json(output).select("StoreID", "City", "ItemQty")
    assert_same_rows(lines_df.collect(), [("S", None, 2**40), (None, "Ash", 2**40)])


def test_backlog_is_processed_oldest_first(
    spark, tmp_path, inbox, files, output, settings, crash_after
):
    audit_path = str(tmp_path / "receipts")
    land(inbox, "z.json", invoice("1", "a", "b"), "", "broken")
    land(inbox, "y.json", invoice("2", "c"))
    crash_after(
        backlog.start_backlog_flattening(spark, files, output, audit_path, settings)
    )
    land(inbox, "x.json", " ")
    await_queries(
        backlog.start_backlog_flattening(spark, files, output, audit_path, settings)
    )
    expected = [("z.json", 0, 2, 2), ("y.json", 1, 1, 1), ("x.json", 2, 0, 0)]
    assert_same_rows(backlog.audit_folder(spark, audit_path).read().collect(), expected)
    assert item_codes(spark.read.json(output)) == "abc"


@pytest.mark.parametrize("cleanup", ["off", "archive", "delete"])
def test_source_file_cleanup_is_opt_in(spark, tmp_path, output, settings, cleanup):
    dataset = Dataset(
        "json", create_scratch_folder(spark, "inbox").path, schema=INVOICE
    )
    landing_dir = Path(dataset.path.removeprefix("file:"))
    for name in "abc":
        land(landing_dir, name, invoice(name))
    stream_options = Intake(
        1, cleanup, str(tmp_path / "done") if cleanup == "archive" else None
    )
    await_queries(
        archiving.start_file_archiving(spark, dataset, output, settings, stream_options)
    )

    assert_same_rows(
        spark.read.parquet(output).select("file_name", "InvoiceNumber").collect(),
        zip("abc", "abc"),
    )
    assert set(os.listdir(landing_dir)) == set("abc" if cleanup == "off" else "c")
    archived_names = {
        path.name for path in tmp_path.glob("done/**/*") if path.is_file()
    }
    assert archived_names == set("ab" if cleanup == "archive" else "")


def test_cleanup_never_deletes_external_files(spark, inbox, files, output, settings):
    for path in (files.path, f"{create_scratch_folder(spark, 'inbox').path}/.."):
        with pytest.raises(ValueError, match="not made by this process"):
            replace(files, path=path).stream(spark, Intake(1, "delete"))
    for name in "ab":
        land(inbox, name, invoice(name))
    dataset_with_cleanup = replace(files, options={"cleansource": "delete"})
    await_queries(
        archiving.start_file_archiving(
            spark, dataset_with_cleanup, output, settings, Intake(1)
        )
    )
    assert set(os.listdir(inbox)) == set("ab")


def test_topic_flattening_resumes_and_compacts(
    spark, tmp_path, till, records, output, settings, crash_after
):
    till.send(invoice("1", *"abcdef"), None)
    crash_after(flattening.start_topic_flattening(records, output, settings))
    till.send(
        invoice("2", "g", CreatedTime=0), invoice("3", "h", CreatedTime=NEW_YEAR + DAY)
    )
    await_queries(flattening.start_topic_flattening(records, output, settings))
    land(Path(output), "part-never-committed.json", {"ItemCode": "x"})

    compacted_path = str(tmp_path / "compacted")
    for _ in range(2):
        compaction.compact_lines(spark, output, compacted_path)
    assert item_codes(compaction.read_compacted(spark, compacted_path)) == "abcdefgh"
    stats_df = compaction.describe_days(spark, compacted_path).selectExpr(
        "string(sale_day)", "line_count", "file_count"
    )
    assert_same_rows(
        stats_df.collect(), [(None, 1, 1), ("2024-01-01", 6, 1), ("2024-01-02", 1, 1)]
    )


def test_compaction_adds_date_partitions_without_data_loss(
    spark, tmp_path, output, monkeypatch
):
    def compact(source, item_code, created_time):
        land(
            tmp_path / source,
            f"{item_code}.json",
            {"ItemCode": item_code, "CreatedTime": created_time},
        )
        compaction.compact_lines(spark, str(tmp_path / source), output)

    compact("old", "a", NEW_YEAR)
    compact("new", "b", None)
    compact("new", "c", None)
    paths_before = set(Path(output).rglob("*"))
    with pytest.raises(RuntimeError, match="lacks in sale_day=2024-01-01"):
        compact("same day", "x", NEW_YEAR)
    original_write = compaction._write_days
    monkeypatch.setattr(
        compaction, "_write_days", lambda df, *args: original_write(df.limit(1), *args)
    )
    with pytest.raises(RuntimeError, match="not the 2 rows"):
        compact("old", "y", NEW_YEAR)
    assert (
        set(Path(output).rglob("*")) == paths_before
        and item_codes(spark.read.parquet(output)) == "abc"
    )


def test_backfill_overwrites_only_affected_date_partitions(
    spark, tmp_path, till, output
):
    till.send(invoice("1", "a"))
    till.send(invoice("2", "b"), at=NEW_YEAR + DAY)
    flattening.backfill_lines(till.topic.read(spark), output)
    backfill_producer = Producer(tmp_path / "retained")
    backfill_producer.send(invoice("2", "c"), at=NEW_YEAR + 2 * DAY - 1)
    flattening.backfill_lines(backfill_producer.topic.read(spark), output)
    assert item_codes(spark.read.parquet(output)) == "ac"


def test_published_invoices_round_trip_through_topic(
    spark, inbox, files, topic, output, settings
):
    for invoice_no in "12":
        land(inbox, invoice_no, invoice(invoice_no, "a"))
        await_queries(
            archiving.start_publishing(
                files.stream(spark), topic, settings.branch("publish")
            )
        )
        await_queries(
            archiving.start_topic_decoding(
                topic.stream(spark), output, settings.branch("decode")
            )
        )
    assert_same_rows(
        spark.read.parquet(output).select(*INVOICE.names).collect(),
        files.read(spark).collect(),
    )


def test_duplicates_are_dropped_after_restart(
    spark, till, records, output, settings, crash_after
):
    till.send(*[sale("1", "c", None)] * 50, sale(None, "c", 1.0))
    crash_after(archiving.start_deduplication(records, output, settings))
    till.send(sale("1", "c", None), sale("1", "c", 2.0), partition=1)
    await_queries(archiving.start_deduplication(records, output, settings))
    assert_same_rows(
        spark.read.parquet(output).select("TotalAmount", "partition_no").collect(),
        [(None, 0), (2.0, 1)],
    )


def test_deduplication_evicts_state_without_dropping_old_invoices(
    spark, till, records, output, settings
):
    for invoice_numbers in ("11", "2", "33"):
        till.send(
            *[
                invoice(invoice_no, CreatedTime=NEW_YEAR - int(invoice_no) * DAY)
                for invoice_no in invoice_numbers
            ]
        )
        query = archiving.start_deduplication(
            records, output, settings, forget_after="1 millisecond"
        )
        await_queries(query)
    assert sorted(
        row.InvoiceNumber for row in spark.read.parquet(output).collect()
    ) == list("123")
    assert sorted(
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ) == [1, 2]


def test_deduplication_evicts_salted_state_but_retains_keys(
    spark, till, records, output, settings
):
    for invoice_numbers in ("12", "3", "4", "1"):
        till.send(*map(invoice, invoice_numbers))
        query = archiving.start_deduplication(
            records, output, settings, lane_memory="1 millisecond"
        )
        await_queries(query)
    assert sorted(
        row.InvoiceNumber for row in spark.read.parquet(output).collect()
    ) == list("1234")
    assert sorted(
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ) == [2, 4]


def test_archive_loads_once_and_takes_precedence_over_resends(
    spark, till, records, output, settings, crash_after
):
    archive_df = spark.createDataFrame(
        [sale(invoice_no, "c", 5.0, 10) for invoice_no in "123"], INVOICE
    )
    till.send(sale("1", "c", 5.0, 10), sale("2", "c", 1.0, 11))
    crash_after(versions.start_archive_merge(archive_df, records, output, settings))
    till.send(sale("2", "c", 9.0, 9), sale("4", "c", None))
    await_queries(
        versions.start_archive_merge(archive_df.limit(0), records, output, settings)
    )
    current_df = (
        versions.current_invoices_table(spark, output)
        .read()
        .select("InvoiceNumber", "TotalAmount", "origin")
    )
    expected = [
        ("1", 5.0, "archive"),
        ("2", 1.0, "topic"),
        ("3", 5.0, "archive"),
        ("4", None, "topic"),
    ]
    assert sorted(current_df.collect()) == expected


def test_correction_replaces_all_line_items_even_when_empty(
    spark, till, records, output, settings, crash_after
):
    till.send(
        invoice("1", "a", "b", "c"),
        invoice("2", "d"),
        invoice("3", CreatedTime=NEW_YEAR + 1),
    )
    crash_after(versions.start_line_upsert(records, output, settings))
    till.send(invoice("1", "e"), invoice("2"), invoice("3", "f"))
    await_queries(versions.start_line_upsert(records, output, settings))
    assert item_codes(versions.CurrentLinesTable(spark, output).lines()) == "e"


def test_lateness_is_measured_across_restarts(
    spark, tmp_path, till, records, output, settings, crash_after
):
    late_path = str(tmp_path / "late")
    till.send(sale("1", "c", 1.0, 200), invoice("2", CreatedTime=NEW_YEAR * 1000))
    crash_after(lateness.start_late_routing(records, output, late_path, settings))
    till.send(sale("3", "c", 1.0, 140), sale("4", "c", 1.0, 139), None)
    till.send(sale("5", "c", 1.0), partition=1)
    await_queries(lateness.start_late_routing(records, output, late_path, settings))
    assert spark.read.parquet(late_path).select(
        "InvoiceNumber", "behind_ms"
    ).collect() == [("4", 61 * MINUTE)]
    assert_same_rows(
        spark.read.parquet(output).select("InvoiceNumber").collect(),
        zip([*"1235", None]),
    )


def test_each_record_is_accepted_or_rejected_once(
    spark, tmp_path, till, records, output, settings, crash_after
):
    rejected_path = str(tmp_path / "rejected")
    for invoice_no in "12":
        # The bytes are deliberately invalid UTF-8.
        till.send(invoice(invoice_no, "a"), b"\xff" + invoice_no.encode())
        crash_after(payloads.start_quarantine(records, output, rejected_path, settings))
    assert sorted(
        row.InvoiceNumber for row in spark.read.parquet(output).collect()
    ) == ["1", "2"]
    assert sorted(
        row.record_value for row in spark.read.parquet(rejected_path).collect()
    ) == [b"\xff1", b"\xff2"]


def test_routes_match_as_soon_as_both_sides_arrive(
    spark, inbox, till, records, output, settings, crash_after
):
    def make_file_line(line_no, invoice_no, delay_ms):
        landed_at = to_utc_datetime(NEW_YEAR + delay_ms).isoformat()
        return {
            "file_name": "f",
            "line_no": line_no,
            "landed_at": landed_at,
            "line_text": json.dumps(invoice(invoice_no)),
        }

    def run_matcher():
        matcher = routes.RouteMatcher(spark, output, settings)
        crash_after(
            matcher.start(
                records, Dataset("json", str(inbox), schema=FILE_LINE).stream(spark)
            )
        )
        return sorted(matcher.report().select("InvoiceNumber", "status").collect())

    till.send(invoice("1"), invoice("3"))
    land(inbox, "1", make_file_line(1, "2", 0))
    assert run_matcher() == [
        ("1", "topic_only"),
        ("2", "file_only"),
        ("3", "topic_only"),
    ]
    till.send(invoice("2"))
    land(
        inbox, "2", make_file_line(2, "1", 7 * DAY), make_file_line(3, "3", 7 * DAY + 1)
    )
    assert run_matcher() == [
        ("1", "matched"),
        ("2", "matched"),
        ("3", "file_only"),
        ("3", "topic_only"),
    ]


def test_latest_notification_is_selected_by_source_time(
    spark, till, records, topic, output, settings
):
    for amount, record_time in ((10.0, NEW_YEAR + 1), (20.0, NEW_YEAR)):
        till.send(sale("1", "c", amount), None, at=record_time)
        await_queries(
            notifications.start_notifications(records, topic, settings.branch("send"))
        )
        await_queries(
            notifications.start_notification_consumer(
                topic.stream(spark), output, settings.branch("keep")
            )
        )
    assert notifications.latest_notifications_table(spark, output).read().collect() == [
        ("1", 2, "c", 10.0, 2.0)
    ]


class UnreachableTopic(FolderTopic):
    def send(self, messages, batch_id):
        raise ConnectionError("made-up outage")


@pytest.mark.parametrize("single_read", [False, True])
def test_fan_out_recovers_when_only_one_output_was_written(
    spark, till, records, topic, output, settings, single_read
):
    def start(target_topic):
        if single_read:
            return [fanout.start_single_read(records, output, target_topic, settings)]
        return fanout.start_side_by_side(records, output, target_topic, settings)

    till.send(invoice("1", "a", "b", TotalAmount=5.0))
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        await_queries(*start(UnreachableTopic(topic.name, topic.path)))
    assert not spark.streams.active and read_messages(spark, topic) == []
    till.send(invoice("2", "c"))
    await_queries(*start(topic))
    assert item_codes(spark.read.json(output)) == "abc"
    assert sorted(read_messages(spark, topic)) == [("1", "1", 5.0, 1.0), ("2", "2")]


def test_register_upsert_ignores_stale_and_duplicate_exports(
    spark, inbox, output, settings, crash_after
):
    for file_no, csv_line in enumerate(
        ["07,PRIME,20,,Ash", "07,NONPRIME,3,Doe,Elm", "07,PRIME,20,,Ash"]
    ):
        land(inbox, str(file_no), ",".join(CARD_LINE.names), csv_line)
        exports_df = Dataset("csv", str(inbox), CSV_WITH_HEADER).stream(spark)
        crash_after(register.start_register_upsert(exports_df, output, settings))
    assert register.register_table(spark, output).read().collect() == [
        ("07", "PRIME", 20, None, "Ash")
    ]


def test_corrections_retract_points_without_precision_loss(
    spark, till, records, output, settings, crash_after
):
    till.send(
        sale("1", "a", 0.1),
        sale("2", "a", 1e15),
        sale("3", "b", 50.0),
        sale("4", "a", float("inf")),
    )
    crash_after(balances.start_balances(records, output, settings))
    assert sorted(balances.BalanceTable(spark, output).balances().collect()) == [
        ("a", 3, float("inf")),
        ("b", 1, 10.0),
    ]
    till.send(
        sale("1", "a", 0.1),
        sale("2", "a", None, 1),
        sale("3", "c", -5.0, 1),
        sale("4", None, 1.0, 1),
    )
    till.send(sale("3", "b", 70.0, -1))
    await_queries(balances.start_balances(records, output, settings))
    assert sorted(balances.BalanceTable(spark, output).balances().collect()) == [
        ("a", 2, 0.1 * 0.2),
        ("c", 1, -1.0),
    ]


def test_milestones_are_sent_once(spark, till, records, topic, settings, crash_after):
    for amounts in ([4999.0, -9000.0], [1.0], [1.0], [600_000.0]):
        till.send(*[sale("1", "c", amount) for amount in amounts])
        crash_after(balances.start_milestones(records, topic, settings))
    expected = [
        ("c", "c", 1_000, 1_000.0),
        ("c", "c", 10_000, 121_000.2),
        ("c", "c", 100_000, 121_000.2),
    ]
    assert_same_rows(read_messages(spark, topic), expected)


def test_card_alerts_are_sent_once_regardless_of_arrival_order(
    spark, till, records, topic, settings, crash_after
):
    for card_uses in ([("B", 65), ("B", 66)], [("A", 55)], [("B", 65), ("C", 55)]):
        till.send(
            *[sale("1", "c", 1.0, minute, StoreID=store) for store, minute in card_uses]
        )
        crash_after(alerts.start_card_alerts(records, topic, settings))
    sent_alerts = [
        (store, (time - NEW_YEAR) // MINUTE, other_store)
        for _, _, store, time, other_store in read_messages(spark, topic)
    ]
    assert sorted(sent_alerts) == [("A", 55, "C"), ("B", 65, "A"), ("C", 55, "A")]


def test_closed_hourly_window_is_final_and_evicted_from_state(
    spark, inbox, files, output, settings
):
    land(inbox, "1", sale("1", "c", 1.0, 59), sale("2", "c", 2.0, 179))
    await_queries(
        live.start_closed_hours(files.stream(spark, Intake(1)), output, settings)
    )
    land(inbox, "2", sale("3", "c", 4.0, 0), sale("4", "c", 8.0, 180))
    land(inbox, "3", sale("too late", "c", 16.0, 59))
    query = live.start_closed_hours(files.stream(spark, Intake(1)), output, settings)
    await_queries(query)
    assert spark.read.parquet(output).collect() == [(NEW_YEAR, 2, 5.0)]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_late_invoices_update_live_aggregates(spark, till, records, output, settings):
    jobs = {
        live.start_invoice_counts: (live.invoice_counts_table, [("S", None, 3)]),
        live.start_hourly_sales: (
            live.hourly_sales_table,
            [("S", NEW_YEAR, 2, 2.0), ("S", NEW_YEAR + HOUR, 1, 1.0)],
        ),
        live.start_till_sessions: (
            live.till_sessions_table,
            [("S", "P", NEW_YEAR, NEW_YEAR + HOUR, 3, 3.0)],
        ),
        live.start_item_demand: (
            live.item_demand_table,
            [("a", NEW_YEAR - n * 6 * HOUR, 3, 0) for n in range(4)],
        ),
    }
    fields = {"StoreID": "S", "PosID": "P", "InvoiceLineItems": [{"ItemCode": "a"}]}
    for minutes in ([0, 60], [30]):
        till.send(*[sale("1", "c", 1.0, minute, **fields) for minute in minutes])
        invoices_df = decode_invoices(records)
        await_queries(
            *[
                start(invoices_df, f"{output}/{n}", settings.branch(str(n)))
                for n, start in enumerate(jobs)
            ]
        )
    for n, (table, expected) in enumerate(jobs.values()):
        assert_same_rows(table(spark, f"{output}/{n}").read().collect(), expected)


def test_sessions_are_recomputed_only_near_new_invoices(
    spark, till, records, output, settings, crash_after
):
    def run_batch(*minutes):
        till.send(
            *[sale("1", "c", 1.0, minute, StoreID="S", PosID="P") for minute in minutes]
        )
        crash_after(
            live.start_till_sessions(decode_invoices(records), output, settings)
        )
        return set(Path(output).glob("part=*/*.parquet"))

    # The table has a partition boundary three days into the year.
    boundary_minute = 3 * DAY // MINUTE
    [old_partition_file] = run_batch(-50_000)
    run_batch(boundary_minute - 70, boundary_minute - 40, boundary_minute - 10)
    run_batch(boundary_minute + 50, boundary_minute + 81)
    assert old_partition_file in run_batch(boundary_minute + 20, boundary_minute - 55)
    sessions = spark.read.parquet(output).filter(f"first_time > {NEW_YEAR}").collect()
    session_stats = [
        ((row.last_time - row.first_time) // MINUTE, row.invoice_count)
        for row in sessions
    ]
    assert sorted(session_stats) == [(0, 1), (120, 6)]


def test_starting_job_preserves_session_config(spark, inbox, settings):
    land(inbox, "1", "to the console")
    original_conf = spark.conf.getAll
    await_queries(
        running.start_word_count(
            stream_lines(spark, str(inbox)), None, replace(settings, state_partitions=3)
        )
    )
    assert spark.conf.getAll == original_conf
    assert sorted(
        name for name in os.listdir(f"{settings.checkpoint}/state/0") if name.isdigit()
    ) == list("012")


@pytest.fixture
def wide_cluster(spark, monkeypatch):
    """Simulate a cluster session with a shuffle partition count sized for large inputs."""
    monkeypatch.setattr("tillstream.session.is_local", lambda _: False)
    with overridden(spark, {SHUFFLE_PARTITIONS: "300"}):
        yield


def get_state_partition_count(query) -> int:
    await_queries(query)
    return query.lastProgress.stateOperators[0].numShufflePartitions


def test_window_state_partitions_are_independent_of_shuffle_config(
    spark, wide_cluster, inbox, files, output, settings
):
    land(inbox, "1", sale("1", "c", 1.0, 59), sale("2", "c", 2.0, 180))
    query = live.start_closed_hours(
        files.stream(spark), output, replace(settings, state_partitions=None)
    )
    assert get_state_partition_count(query) == max(
        32, spark.sparkContext.defaultParallelism
    )
    assert spark.read.parquet(output).collect() == [(NEW_YEAR, 1, 1.0)]


def test_foreach_batch_keeps_shuffle_config_with_fewer_state_partitions(
    spark, wide_cluster, inbox, files, settings
):
    batches = []

    def capture_batch(batch_df, _):
        batches.append(
            (batch_df.sparkSession.conf.get(SHUFFLE_PARTITIONS), batch_df.collect())
        )

    land(inbox, "1", sale("1", "c", 1.0))
    counts_df = files.stream(spark).groupBy("InvoiceNumber").count()
    query = start_foreach_batch_query(
        counts_df,
        capture_batch,
        replace(settings, state_partitions=None),
        "counts",
        "update",
    )
    assert get_state_partition_count(query) == max(
        32, spark.sparkContext.defaultParallelism
    )
    assert batches == [("300", [("1", 1)])]
