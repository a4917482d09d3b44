"""Streaming and batch readers for file-based datasets."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillstream.functions.payloads import parse_json_fields
from tillstream.functions.text import has_content
from tillstream.operators.inference import infer_json_schema
from tillstream.storage import Location, is_scratch


@dataclass(frozen=True)
class Intake:
    """Rate limit and cleanup options for a file stream. Files are processed oldest first.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch. None reads all available files.
        cleanup: What Spark's file source does with a file once its batch is committed: ``off`` leaves
            it, ``archive`` moves it under ``archive_folder`` and ``delete`` deletes it. Cleanup runs
            when the next batch starts, so the last batch's files remain. ``delete`` is allowed only
            for this process's scratch folders, because the library only deletes files it created.
    """

    files_per_batch: int | None = None
    cleanup: str = "off"
    archive_folder: str | None = None

    def __post_init__(self) -> None:
        if self.cleanup not in ("off", "archive", "delete"):
            raise ValueError(
                f"cleanup must be off, archive or delete, not {self.cleanup!r}"
            )
        if (self.cleanup == "archive") != bool(self.archive_folder):
            raise ValueError(
                "an archive folder goes with the cleanup mode 'archive', and only with it"
            )

    def options(self) -> dict[str, str]:
        source_options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "cleanSource": self.cleanup,
            "sourceArchiveDir": self.archive_folder,
        }
        return {
            option: str(value)
            for option, value in source_options.items()
            if value is not None
        }


ONE_FILE_PER_BATCH = Intake(files_per_batch=1)


@dataclass(frozen=True)
class Dataset:
    """A file-based dataset, defined by its format, path and Spark reader options.

    If ``schema`` is omitted, it is inferred from the existing files: from all lines for JSON, the header
    for CSV and the footer for Parquet. JSON Lines files are parsed like topic payloads to keep both
    sources consistent: each non-blank line produces exactly one row.
    """

    format: str
    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    schema: StructType | None = None

    def stream(
        self,
        spark: SparkSession,
        stream_options: Intake = Intake(),
        file_name: bool = False,
    ) -> DataFrame:
        """Stream existing and new files. If ``file_name`` is set, prepend a ``file_name`` column."""
        path = self.path
        if stream_options.cleanup == "delete" and not is_scratch(path):
            raise ValueError(
                f"{path} was not made by this process; clean it up with 'archive' instead"
            )
        if Location(spark, path).is_file():
            # Spark only streams directories and glob patterns, so pass a single file as a glob.
            folder, separator, name = path.rpartition("/")
            path = f"{folder}{separator}{{{name}}}"
        options = {
            key.lower(): value
            for key, value in (*self.options.items(), *stream_options.options().items())
        }
        if stream_options.files_per_batch is not None:
            # maxFilesPerTrigger and maxBytesPerTrigger are mutually exclusive.
            options.pop("maxbytespertrigger", None)
        return self._load(spark, spark.readStream.options(**options), path, file_name)

    def read(self, spark: SparkSession, file_name: bool = False) -> DataFrame:
        """Read the existing files as a batch DataFrame, with the same rows as :meth:`stream`."""
        return self._load(
            spark, spark.read.options(**self.options), self.path, file_name
        )

    def inferred(self, spark: SparkSession) -> Dataset:
        """Return a copy of this dataset with the schema inferred from the existing files."""
        reader = spark.read.options(**self.options)
        if not self._is_json_lines():
            return replace(self, schema=reader.load(self.path, self.format).schema)
        return replace(self, schema=infer_json_schema(reader.load(self.path, "text")))

    def _is_json_lines(self) -> bool:
        options = {
            option.lower(): str(value).lower() for option, value in self.options.items()
        }
        return self.format == "json" and options.get("multiline") != "true"

    def _load(
        self,
        spark: SparkSession,
        reader: DataFrameReader | DataStreamReader,
        path: str,
        file_name: bool,
    ) -> DataFrame:
        schema = self.inferred(spark).schema if self.schema is None else self.schema
        # Spark reports the name URI-encoded. Escape plus signs so url_decode doesn't turn them into spaces.
        decoded_name = F.url_decode(
            F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
        )
        metadata_cols = [decoded_name.alias("file_name")] if file_name else []
        if self._is_json_lines():
            lines_df = reader.load(path, "text").filter(has_content("value"))
            return lines_df.select(*metadata_cols, parse_json_fields("value", schema))
        return reader.load(path, self.format, schema).select(*metadata_cols, "*")
