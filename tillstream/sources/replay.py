"""Replay captured feeds through the streaming jobs.

A data directory holds captures of the live feeds: invoice topic records, lines of landed files and text
lines. A replay exposes them in the same form as the live sources and runs a job until they are consumed,
with its checkpoint and output in scratch space. The captured data is never modified.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.schemas import CARD_LINE, INVOICE, project_schema
from tillstream.session import REPLAY_BATCH_BYTES
from tillstream.sources.catalog import CSV_WITH_HEADER
from tillstream.sources.files import Dataset, Intake
from tillstream.sources.landing import (
    LandingFolder,
    reorder_schema_by_header,
    bulk_land_files,
)
from tillstream.sources.lines import stream_lines
from tillstream.sources.tables import (
    TABLE_SCHEMAS,
    ensure_parallelism,
    read_table,
    table_path,
    estimate_task_count,
)
from tillstream.sources.topics import INVOICE_TOPIC, FolderTopic
from tillstream.storage import Location, OwnedFolder, create_scratch_folder
from tillstream.streaming.launch import StreamSettings
from tillstream.streaming.supervisor import Supervisor, await_queries

_FILE_BYTES = 128 * 2**20
_POLL_SECONDS = 0.02


class Replay:
    """The sources, settings and output folder for one run of a job against a data directory.

    When used as a context manager, it deletes its temporary input copies on exit. The output is kept until
    the application ends, so DataFrames that read it remain valid.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir
        self._home = create_scratch_folder(spark, "replay")
        self._copies: list[OwnedFolder] = []
        self._pace = {"maxBytesPerTrigger": str(REPLAY_BATCH_BYTES.of(spark))}
        self.output = self.path("output")
        self.settings = StreamSettings(
            self.path("checkpoint"), drain=True, name=self._home.name
        )

    def __enter__(self) -> Replay:
        return self

    def __exit__(self, *_) -> None:
        for folder in self._copies:
            folder.remove()

    def path(self, name: str) -> str:
        """Return the path of ``name`` in this run's scratch folder."""
        return f"{self._home.path}/{name}"

    def new_topic(self, name: str) -> FolderTopic:
        return FolderTopic(name, self.path(f"topics/{name}"))

    def new_folder(self, prefix: str) -> OwnedFolder:
        """Create an empty temporary folder that is deleted when the replay exits."""
        folder = OwnedFolder(self.spark, self._home.path, prefix)
        folder.make_folder()
        self._copies.append(folder)
        return folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def dataset(self, name: str) -> Dataset:
        """Return a dataset that streams the table in place, in size-limited batches."""
        return Dataset(
            "parquet", table_path(self.data_dir, name), self._pace, TABLE_SCHEMAS[name]
        )

    def stream(self, name: str, *fields: str) -> DataFrame:
        """Stream a table, optionally projected to the dot-separated paths in ``fields``."""
        dataset = self.dataset(name)
        if fields:
            dataset = replace(dataset, schema=project_schema(dataset.schema, *fields))
        return ensure_parallelism(dataset.stream(self.spark), dataset.path)

    def stream_in_batches(self, name: str, num_batches: int) -> DataFrame:
        """Stream a table in about ``num_batches`` batches, using a repartitioned copy if it has too few files."""
        df = self.table(name)
        path = table_path(self.data_dir, name)
        num_files = Location(self.spark, path).file_count()
        if num_files < num_batches:
            num_files = num_batches * self._files_per_batch(name, num_batches)
            path = self.new_folder("input").path
            df.repartition(num_files).write.parquet(path, mode="append")
        dataset = Dataset("parquet", path, schema=df.schema)
        return dataset.stream(
            self.spark, Intake(files_per_batch=num_files // num_batches)
        )

    def document_lines(self, num_batches: int) -> DataFrame:
        """Write the documents as text files and stream their lines in about ``num_batches`` batches."""
        path = self.new_folder("texts").path
        batch_files = self._files_per_batch("documents", num_batches)
        self.table("documents").select("text").dropna().repartition(
            num_batches * batch_files
        ).write.mode("append").text(path)
        return stream_lines(self.spark, path, Intake(batch_files))

    def records(self) -> DataFrame:
        """Stream the captured invoice topic in file order."""
        path = table_path(self.data_dir, "invoice_topic")
        return ensure_parallelism(
            FolderTopic(INVOICE_TOPIC, path, self._pace).stream(self.spark), path
        )

    def deliver_in_order(
        self,
        start_job: Callable[[DataFrame, StreamSettings], StreamingQuery],
        num_batches: int = 1,
    ) -> None:
        """Run ``start_job`` on the invoice topic, delivering each partition in offset order as a broker would.

        Captured files are unordered, so records are range-partitioned by offset into ``num_batches`` batches,
        or more if the batch size limit requires it. Each batch is published after the previous one is committed.
        """
        capture = Location(self.spark, table_path(self.data_dir, "invoice_topic"))
        required_batches = math.ceil(capture.size() / REPLAY_BATCH_BYTES.of(self.spark))
        num_batches = max(num_batches, min(required_batches, capture.file_count()))
        if num_batches == 1:
            await_queries(start_job(self.records(), self.settings))
            return

        staging = self.new_folder("portions")
        topic = self.new_folder("topic")
        batch_files = self._files_per_batch("invoice_topic", num_batches)
        df = self.table("invoice_topic").repartitionByRange(
            num_batches * batch_files, "record_offset", "partition_no"
        )
        batched_df = df.withColumn(
            "portion", F.expr(f"lpad(spark_partition_id() div {batch_files}, 9, '0')")
        )
        batched_df.write.parquet(staging.path, "append", "portion")

        query = start_job(
            FolderTopic(INVOICE_TOPIC, topic.path).stream(self.spark),
            replace(self.settings, drain=False),
        )
        commits = Location(self.spark, f"{self.settings.checkpoint}/commits")
        with Supervisor(query):
            for batch_id, name in enumerate(staging.names()):
                (staging / name).move_to(topic / name)
                while not (commits / str(batch_id)).exists():
                    if query.awaitTermination(_POLL_SECONDS):
                        raise RuntimeError(
                            f"{query.name} was stopped before it had taken all records"
                        )

    def landing_folder(
        self, name: str, header: bool = False, even: bool = False
    ) -> LandingFolder:
        """Create a landing folder and stage the files captured in table ``name``."""
        return LandingFolder(self.new_folder("landing"), self.table(name), header, even)

    def invoice_files(self) -> Dataset:
        """Rebuild the captured invoice files as a JSON Lines dataset."""
        path = self.new_folder("landing").path
        bulk_land_files(self.table("invoice_files"), path)
        return Dataset(
            "json", path, {"recursiveFileLookup": "true", **self._pace}, INVOICE
        )

    def invoice_files_one_by_one(self) -> tuple[Dataset, Intake]:
        """Return the invoice file dataset and stream options that read exactly one captured file per batch."""
        landing = self.landing_folder("invoice_files", even=True).land()
        return Dataset("json", landing.path, schema=INVOICE), Intake(
            landing.pieces_per_file
        )

    def card_files(self) -> Dataset:
        """Rebuild the captured card register exports as a CSV dataset with header rows."""
        schema = reorder_schema_by_header(self.table("card_files"), CARD_LINE)
        landing = self.landing_folder("card_files", header=True).land()
        return Dataset("csv", landing.path, CSV_WITH_HEADER | self._pace, schema)

    def _files_per_batch(self, name: str, num_batches: int) -> int:
        location = Location(self.spark, table_path(self.data_dir, name))
        return max(
            estimate_task_count(location),
            math.ceil(location.size() / num_batches / _FILE_BYTES),
        )
