"""Tests for catalogs, line sources, topics and scratch storage. Hostnames are fake and never contacted."""

import json
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.awkward import NEW_YEAR, to_utc_datetime, write_tables
from tests.support import invoice, land
from tillstream.loyalty.queries import card_type_history, ingest_card_csv
from tillstream.schemas import INVOICE, TOPIC_RECORD
from tillstream.sources.catalog import Catalog, build_default_catalog
from tillstream.sources.files import Dataset, Intake
from tillstream.sources.landing import LandingFolder
from tillstream.sources.lines import stream_lines
from tillstream.sources.stock import summarize_datasets
from tillstream.sources.replay import Replay
from tillstream.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_rows,
    to_kafka_rows,
)
from tillstream.storage import materialize, create_scratch_folder, get_shared_folder
from tillstream.streaming.launch import start_foreach_batch_query
from tillstream.streaming.supervisor import await_queries
from tillstream.words.counts import count_words
from tillstream.words.running import published_counts, start_word_count


def test_dataset_batch_and_streaming_reads_match(spark, tmp_path):
    land(
        tmp_path / "invoices_json",
        "a b+c.json",
        invoice("1"),
        "",
        " \t",
        "broken",
        "[{}, {}]",
    )
    land(tmp_path / "sample", "a.csv", "card,since", "007,1", "", "008")
    spark.createDataFrame([invoice("2")], INVOICE).write.parquet(
        str(tmp_path / "invoices_parquet")
    )
    catalog = build_default_catalog(str(tmp_path))

    assert catalog.read(spark, "sample").collect() == [("007", "1"), ("008", None)]
    invoices_df = (
        catalog["invoices_json"]
        .read(spark, file_name=True)
        .select("file_name", "InvoiceNumber")
    )
    assert invoices_df.collect() == [
        ("a b+c.json", "1"),
        ("a b+c.json", None),
        ("a b+c.json", None),
    ]
    assert summarize_datasets(spark, catalog).collect() == [
        ("sample", "csv", 2, 2),
        ("invoices_json", "json", 16, 3),
        ("invoices_parquet", "parquet", 16, 1),
    ]
    assert (tmp_path / "sample" / "a.csv").exists()


def test_catalog_loads_formats_options_and_schemas_from_file(spark, tmp_path):
    path = str(land(tmp_path, "one.txt", '{"InvoiceNumber":"1;2"}'))
    entries = {
        "typed": {"format": "json", "path": path, "schema": "invoice"},
        "cut": {
            "format": "json",
            "path": path,
            "options": {"sep": ";"},
            "schema": "a string, b string",
        },
    }
    catalog = Catalog.from_file(
        str(land(tmp_path, "catalog.json", json.dumps(entries)))
    )
    assert catalog.stream(spark, "typed").schema == INVOICE
    assert catalog.read(spark, "cut", format="csv").collect() == [
        ('{"InvoiceNumber":"1', '2"}')
    ]
    with pytest.raises(KeyError, match="holds cut, typed"):
        catalog.stream(spark, "missing")


def test_multiline_json_uses_json_reader(spark, tmp_path):
    land(tmp_path, "pretty.json", json.dumps([invoice("1"), invoice("2")], indent=2))
    rows = Dataset("json", str(tmp_path), {"multiLine": "true"}).read(spark).collect()
    assert [row.InvoiceNumber for row in rows] == ["1", "2"]


@pytest.mark.parametrize(
    "choice", [{"cleanup": "shred"}, {"cleanup": "archive"}, {"archive_folder": "x"}]
)
def test_invalid_file_stream_options_are_rejected(choice):
    with pytest.raises(ValueError):
        Intake(**choice)


def test_stream_lines_supports_socket_source(spark):
    lines_df = stream_lines(spark, "socket://lines.invalid:9999")
    assert lines_df.isStreaming and lines_df.dtypes == [("value", "string")]
    with pytest.raises(ValueError):
        stream_lines(spark, "socket://lines.invalid")


def test_kafka_topic_starts_at_earliest_offsets_and_forwards_options():
    topic = KafkaTopic(
        "invoices",
        "broker.invalid:9092",
        {"kafka.client.id": "me", "minPartitions": "64"},
    )
    common_options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.client.id": "me",
    }
    read_options = {
        "subscribe": "invoices",
        "startingOffsets": "earliest",
        "minPartitions": "64",
    }
    assert (common_options | read_options).items() <= topic.source_options().items()
    assert topic.sink_options() == common_options | {"topic": "invoices"}


def test_kafka_row_round_trip_preserves_timestamp(spark):
    df = spark.createDataFrame(
        [(b"k", b"v", to_utc_datetime(NEW_YEAR))],
        "key binary, value binary, record_time timestamp",
    )
    sent_df = to_kafka_rows(df).unionByName(
        to_kafka_rows(df.drop("record_time")), allowMissingColumns=True
    )
    kafka_df = sent_df.selectExpr(
        "*",
        "'t' AS topic",
        "1 AS partition",
        "2L AS offset",
        "timestamp_millis(5) AS timestamp",
        "0 AS timestampType",
    )
    received_df = from_kafka_rows(kafka_df)
    assert received_df.schema.simpleString() == TOPIC_RECORD.simpleString()
    assert received_df.select("record_key", F.unix_millis("record_time")).collect() == [
        (b"k", NEW_YEAR),
        (b"k", 5),
    ]


def test_folder_topic_assigns_unique_increasing_offsets(spark, output):
    topic = FolderTopic("t", output)
    for batch_id in (0, 1, 1):
        topic.send(
            spark.range(6, numPartitions=2).selectExpr(
                "NULL AS key", f"'{batch_id}' AS value"
            ),
            batch_id,
        )
    records = topic.read(spark).orderBy("partition_no", "record_offset").collect()
    assert len({(row.partition_no, row.record_offset) for row in records}) == 12
    assert b"".join(row.record_value for row in records) == b"000111000111"


def make_captured_lines(spark, file_name_expr: str):
    return spark.range(400, numPartitions=20).selectExpr(
        f"string({file_name_expr}) AS file_name",
        "id AS line_no",
        "timestamp_millis(-id) AS landed_at",
        "string(id) AS line_text",
    )


@pytest.mark.parametrize(
    "file_name", ["id DIV 20", "id % 20"], ids=["together", "scattered"]
)
def test_captured_files_land_intact_and_oldest_first_regardless_of_partitioning(
    spark, file_name
):
    landing = LandingFolder(
        create_scratch_folder(spark, "landing"), make_captured_lines(spark, file_name)
    ).land()
    assert landing.landed == [f"{i + 1}-{19 - i}.txt" for i in range(20)]
    assert sorted(
        int(row.value) for row in spark.read.text(landing.path).collect()
    ) == list(range(400))


def test_oversized_file_sets_chunk_count_for_all_files(spark, tiny_limits):
    landing = LandingFolder(
        create_scratch_folder(spark, "landing"),
        make_captured_lines(spark, "id = 0"),
        even=True,
    ).land()
    assert landing.pieces_per_file == min(13, spark.sparkContext.defaultParallelism)
    names = [name.partition("-")[2] for name in landing.landed]
    assert (
        names
        == ["false.txt"] * landing.pieces_per_file
        + ["true.txt"] * landing.pieces_per_file
    )


def test_export_with_truncated_header_keeps_all_columns(spark, tmp_path):
    # The truncated header and the card record are synthetic test data.
    rows = [
        {
            "file_name": "exports/a.csv",
            "line_no": line_no,
            "landed_at": to_utc_datetime(0),
            "line_text": text,
        }
        for line_no, text in enumerate(["CustomerCa", "07,PRIME,1,Doe,Ash"], start=1)
    ]
    ingested_df = ingest_card_csv(spark, write_tables(tmp_path, {"card_files": rows}))
    assert ingested_df.collect() == [("a.csv", "07", "PRIME", "1", "Doe", "Ash")]


def test_streaming_and_batch_reads_map_export_columns_by_header(spark, tmp_path):
    # The card record is synthetic test data.
    lines = [
        "City,HolderName,ChangedTime,CustomerType,CustomerCardNo",
        "Ash,Doe,1,PRIME,07",
    ]
    rows = [
        {
            "file_name": "a.csv",
            "line_no": line_no,
            "landed_at": to_utc_datetime(0),
            "line_text": text,
        }
        for line_no, text in enumerate(lines, start=1)
    ]
    data_dir = write_tables(tmp_path, {"card_files": rows})
    assert ingest_card_csv(spark, data_dir).collect() == [
        ("a.csv", "07", "PRIME", "1", "Doe", "Ash")
    ]
    assert card_type_history(spark, data_dir).collect() == [("07", "PRIME", 1, None)]


def test_streaming_word_count_matches_batch_count(spark, awkward_dir):
    with Replay(spark, awkward_dir) as replay:
        await_queries(
            start_word_count(replay.document_lines(3), replay.output, replay.settings)
        )
    lines_df = replay.table("documents").select(
        F.explode(F.split("text", "\n")).alias("value")
    )
    assert lines_df.filter("value = ''").count()
    assert sorted(published_counts(spark, replay.output).read().collect()) == sorted(
        count_words(lines_df).collect()
    )


def test_ordered_replay_respects_batch_limit(spark, awkward_dir, tiny_limits):
    batches = []

    def capture_batch(batch_df, _):
        batches.append(sorted(row.record_offset for row in batch_df.collect()))

    with Replay(spark, awkward_dir) as replay:
        replay.deliver_in_order(
            lambda records, settings: start_foreach_batch_query(
                records, capture_batch, settings, "note"
            )
        )
    offsets = sorted(
        row.record_offset for row in replay.table("invoice_topic").collect()
    )
    assert len(batches) == 3 and sum(batches, []) == offsets


def test_scratch_tables_are_written_to_shared_folder(spark):
    root = get_shared_folder(spark).removeprefix("file:")
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(root in file for file in files)


def test_cluster_never_falls_back_to_local_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
