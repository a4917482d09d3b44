"""Shared CLI options, and the sources and settings built from them."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillstream.invoices.decoding import decode_invoices
from tillstream.loyalty.notifications import POINTS_RATE
from tillstream.plans.registry import Query
from tillstream.sources.catalog import Catalog, build_default_catalog
from tillstream.sources.files import Dataset, Intake
from tillstream.sources.lines import stream_lines
from tillstream.sources.tables import read_table
from tillstream.sources.topics import INVOICE_TOPIC, FolderTopic, KafkaTopic, Topic
from tillstream.streaming.launch import StreamSettings

Options = Callable[[argparse.ArgumentParser], object]


def _key_and_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


_KEY_VALUE_KWARGS = {
    "action": "append",
    "default": [],
    "type": _key_and_value,
    "metavar": "KEY=VALUE",
}


def option(*names: str, **kwargs) -> Options:
    return lambda parser: parser.add_argument(*names, **kwargs)


def spark_settings(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--conf",
        **_KEY_VALUE_KWARGS,
        help="a Spark setting, such as spark.master=local[4]",
    )


def query_settings(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--set",
        **_KEY_VALUE_KWARGS,
        help="a parameter of the query, such as as_of=2024-06-03",
    )


def output(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="the folder to write to")


def data_folder(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--data", required=True, help="the folder of tables, such as invoices.parquet"
    )


def points_rate(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--rate", type=float, default=POINTS_RATE, help="points per unit (%(default)s)"
    )


def streaming(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("running")
    group.add_argument(
        "--checkpoint", required=True, help="this job's folder for progress and state"
    )
    group.add_argument(
        "--interval", help="the time between batches, such as '30 seconds'"
    )
    group.add_argument(
        "--drain", action="store_true", help="process what has arrived, then end"
    )
    group.add_argument("--name", help="the name of the streaming query")
    group.add_argument(
        "--state-partitions",
        type=int,
        help="parts of the state, fixed at the first start",
    )
    group.add_argument("--stop-file", help="stop cleanly once this path exists")


def input_topic(default: str = INVOICE_TOPIC) -> Options:
    def add_arguments(parser: argparse.ArgumentParser) -> None:
        group = parser.add_argument_group("topics")
        source_group = group.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--brokers", help="the Kafka brokers, as HOST:PORT,..."
        )
        source_group.add_argument(
            "--topic-folder", help="a folder whose subfolders stand in for the topics"
        )
        group.add_argument(
            "--topic", default=default, help="the topic's name (%(default)s)"
        )
        group.add_argument(
            "--topic-option",
            **_KEY_VALUE_KWARGS,
            help="for the source, such as maxOffsetsPerTrigger=100000",
        )

    return add_arguments


def output_topic(default: str) -> Options:
    return option(
        "--output-topic", default=default, help="the topic to write to (%(default)s)"
    )


def catalog(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_argument_group("catalog").add_mutually_exclusive_group(
        required=True
    )
    source_group.add_argument(
        "--catalog", help="a JSON file that describes the datasets"
    )
    source_group.add_argument(
        "--catalog-root",
        help="the folder of sample, invoices_json and invoices_parquet",
    )


def dataset(default: str) -> Options:
    def add_arguments(parser: argparse.ArgumentParser) -> None:
        catalog(parser)
        group = parser.add_argument_group("dataset")
        group.add_argument(
            "--dataset", default=default, help="its name in the catalog (%(default)s)"
        )
        group.add_argument("--format", help="a format to use instead of the catalog's")
        group.add_argument(
            "--infer-schema", action="store_true", help="let the files present decide"
        )

    return add_arguments


def intake(files_per_batch: int | None = None) -> Options:
    def add_arguments(parser: argparse.ArgumentParser) -> None:
        group = parser.add_argument_group("intake")
        group.add_argument(
            "--files-per-batch",
            type=int,
            default=files_per_batch,
            help="0 for all (%(default)s)",
        )
        group.add_argument(
            "--cleanup",
            choices=["off", "archive"],
            default="off",
            help="whether input files leave their folder once their rows are committed (%(default)s)",
        )
        group.add_argument(
            "--archive-folder", help="where --cleanup archive moves them"
        )

    return add_arguments


def line_source(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--source", required=True, help="a folder of text files, or socket://HOST:PORT"
    )
    intake()(parser)


@dataclass(frozen=True)
class Call:
    """The Spark session and parsed arguments for a subcommand invocation."""

    spark: SparkSession
    args: argparse.Namespace

    @property
    def output(self) -> str:
        return self.args.output

    @property
    def settings(self) -> StreamSettings:
        args = self.args
        return StreamSettings(
            args.checkpoint, args.interval, args.drain, args.name, args.state_partitions
        )

    @property
    def intake(self) -> Intake:
        return Intake(
            self.args.files_per_batch or None,
            self.args.cleanup,
            self.args.archive_folder,
        )

    def settings_for(self, query: Query) -> dict[str, object]:
        """Return the ``--set`` overrides, each converted to the type of the parameter's default value."""
        parameters = inspect.signature(query).parameters.values()
        param_types = {
            param.name: type(param.default)
            for param in parameters
            if param.default is not param.empty
        }
        overrides = dict(self.args.set)
        if unknown := sorted(overrides.keys() - param_types):
            raise SystemExit(
                f"{query.__name__} has no {', '.join(unknown)}; it has {', '.join(param_types) or 'nothing'}"
            )
        return {
            name: getattr(param_types[name], "fromisoformat", param_types[name])(text)
            for name, text in overrides.items()
        }

    def catalog(self) -> Catalog:
        if self.args.catalog:
            return Catalog.from_file(self.args.catalog)
        return build_default_catalog(self.args.catalog_root)

    def dataset(self) -> Dataset:
        source = self.catalog().dataset(self.args.dataset, self.args.format)
        return source.inferred(self.spark) if self.args.infer_schema else source

    def dataset_stream(self) -> DataFrame:
        return self.dataset().stream(self.spark, self.intake)

    def lines(self) -> DataFrame:
        return stream_lines(self.spark, self.args.source, self.intake)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.args.data, name)

    def topic(self, name: str | None = None) -> Topic:
        name = name or self.args.topic
        options = dict(self.args.topic_option)
        if self.args.brokers:
            return KafkaTopic(name, self.args.brokers, options)
        return FolderTopic(name, f"{self.args.topic_folder}/{name}", options)

    def output_topic(self) -> Topic:
        return self.topic(self.args.output_topic)

    def records(self) -> DataFrame:
        return self.topic().stream(self.spark)

    def invoices(self, *fields: str) -> DataFrame:
        return decode_invoices(self.records(), *fields)
