"""The subcommands. A streaming one returns its queries; any other returns an exit status or nothing."""

from __future__ import annotations

import datetime as dt
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillstream.cli import options
from tillstream.cli.options import Call, Options, option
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
from tillstream.loyalty import alerts, balances, fanout, notifications, register
from tillstream.operators.compare import compare_tables
from tillstream.plans.registry import discover_queries
from tillstream.plans.summary import summarize_plan
from tillstream.quality import payloads, redrive, routes
from tillstream.sales import delivery, live
from tillstream.sales.refinery import MedallionPipeline
from tillstream.schemas import INVOICE, QUARANTINED_RECORD, WIDE_INVOICE, as_schema
from tillstream.sinks.parts import PARTITION_COLUMN
from tillstream.sinks.tables import SnapshotTable
from tillstream.sources.files import Dataset
from tillstream.sources.stock import summarize_datasets
from tillstream.sources.topics import NOTIFICATION_TOPIC
from tillstream.streaming.launch import StreamSettings
from tillstream.words import estimates, running

COMMANDS: dict[str, tuple[Callable[[Call], object], tuple[Options, ...]]] = {}

_FOLDER_SINK_OPTIONS = (options.output, options.streaming)
_TOPIC_TO_FOLDER_OPTIONS = (options.input_topic(), *_FOLDER_SINK_OPTIONS)
_SHOW_OR_SAVE_OPTIONS = (
    option(
        "--output",
        help="a new Parquet folder for the whole result; without it, rows are printed",
    ),
    option("--rows", type=int, default=20, help="how many rows to print (%(default)s)"),
)

# The jobs that keep a table up to date, and how to read those whose tables also hold their bookkeeping.
_PLAIN_TABLES = (
    "word-count word-count-upsert top-words frequent-words vocabulary merge-archive latest-notifications"
    " card-register invoice-counts hourly-sales item-demand till-sessions"
)
_TABLE_READERS = {
    **dict.fromkeys(
        _PLAIN_TABLES.split(),
        lambda spark, path: spark.read.parquet(path).drop(PARTITION_COLUMN),
    ),
    "upsert-lines": lambda *place: versions.CurrentLinesTable(*place).lines(),
    "card-balances": lambda *place: balances.BalanceTable(*place).balances(),
}


def command(*groups: Options):
    """Offer a function as the subcommand of its name, with the options of ``groups``."""

    def offer(function):
        COMMANDS[function.__name__.replace("_", "-")] = (function, groups)
        return function

    return offer


def _dataset_to_folder_options(
    name: str, files_per_batch: int | None = None
) -> tuple[Options, ...]:
    return (
        options.dataset(name),
        options.intake(files_per_batch),
        *_FOLDER_SINK_OPTIONS,
    )


def _topic_to_topic_options(name: str) -> tuple[Options, ...]:
    return (options.input_topic(), options.output_topic(name), options.streaming)


@command(
    options.line_source,
    option("--output", help="the table; the console without it"),
    options.streaming,
)
def word_count(call: Call):
    """Publish the running count of every word after each batch."""
    return running.start_word_count(call.lines(), call.output, call.settings)


@command(options.line_source, *_FOLDER_SINK_OPTIONS)
def word_count_upsert(call: Call):
    """Count words, writing only the counts that each batch changed."""
    return running.start_word_count_upsert(call.lines(), call.output, call.settings)


@command(options.line_source, *_FOLDER_SINK_OPTIONS)
def archive_lines(call: Call):
    """Store every line of text with its number of words."""
    return running.start_line_archive(call.lines(), call.output, call.settings)


@command(options.line_source, *_FOLDER_SINK_OPTIONS)
def frequent_words(call: Call):
    """Find the frequent words with a fixed number of counters."""
    return estimates.start_frequent_words(call.lines(), call.output, call.settings)


@command(
    *_dataset_to_folder_options("text_lines"),
    option("--size", type=int, default=20, help="words per day"),
)
def top_words(call: Call):
    """Rank each day's words, from rows with sent_at and line_text."""
    return running.start_top_words(
        call.dataset_stream(), call.output, call.settings, call.args.size
    )


@command(*_dataset_to_folder_options("text_lines"))
def vocabulary(call: Call):
    """Estimate the distinct words by day, from rows with sent_at and line_text."""
    return estimates.start_vocabulary_growth(
        call.dataset_stream(), call.output, call.settings
    )


@command(
    *_dataset_to_folder_options("invoices_json", files_per_batch=1),
    option(
        "--all-fields",
        action="store_true",
        help="write every field, not just the 15 of a flat line",
    ),
)
def flatten_files(call: Call):
    """Flatten JSON or Parquet invoice files as they land, by default one a minute."""
    return flattening.start_file_flattening(
        call.spark,
        call.dataset(),
        call.output,
        call.settings,
        call.intake,
        call.args.all_fields,
    )


@command(
    options.dataset("invoices_json"),
    *_FOLDER_SINK_OPTIONS,
    option("--receipts", required=True, help="a folder"),
)
def flatten_backlog(call: Call):
    """Flatten one JSON file per batch, oldest first, leaving a receipt for each."""
    files = call.dataset()
    receipts = call.args.receipts
    return backlog.start_backlog_flattening(
        call.spark, files, call.output, receipts, call.settings
    )


@command(*_TOPIC_TO_FOLDER_OPTIONS)
def flatten_topic(call: Call):
    """Flatten the invoices on a topic into a JSON folder, by default once a minute."""
    return flattening.start_topic_flattening(call.records(), call.output, call.settings)


@command(
    *_TOPIC_TO_FOLDER_OPTIONS,
    option("--log", required=True, help="the folder for the batch log"),
)
def flatten_traced(call: Call):
    """Flatten a topic, by default once a minute, and log which batch took each record."""
    return tracing.start_traced_flattening(
        call.records(), call.output, call.args.log, call.settings
    )


@command(
    option("--source", required=True, help="a folder of flat lines"),
    option("--format", default="json", help="its format (%(default)s)"),
    options.output,
)
def nest(call: Call):
    """Rebuild nested invoices from flat lines."""
    flattening.nest_folder(call.spark, call.args.source, call.output, call.args.format)


@command(*_TOPIC_TO_FOLDER_OPTIONS, options.data_folder)
def refine(call: Call):
    """Keep a raw copy of the topic, its clean current lines, and daily sales by store and category."""
    return MedallionPipeline(call.spark, call.output).start(
        call.records(), call.table("products"), call.settings
    )


@command(*_TOPIC_TO_FOLDER_OPTIONS, options.data_folder)
def enrich_lines(call: Call):
    """Add store and product details to the line items on a topic."""
    stores = call.table("stores")
    products = call.table("products")
    return flattening.start_line_enrichment(
        call.records(), stores, products, call.output, call.settings
    )


@command(options.input_topic(), options.output)
def backfill(call: Call):
    """Flatten all that a topic holds into a Parquet table split by day."""
    flattening.backfill_lines(call.topic().read(call.spark), call.output)


@command(
    option("--source", required=True, help="the JSON folder of a flattening job"),
    options.output,
)
def compact(call: Call):
    """Rewrite flat JSON lines as a few Parquet files per day, and verify them."""
    compaction.compact_lines(call.spark, call.args.source, call.output)


@command(*_dataset_to_folder_options("invoices_json"))
def archive_files(call: Call):
    """Append the rows of landed JSON or CSV files, with the file's name, to a Parquet folder."""
    return archiving.start_file_archiving(
        call.spark, call.dataset(), call.output, call.settings, call.intake
    )


@command(*_TOPIC_TO_FOLDER_OPTIONS)
def decode_topic(call: Call):
    """Store every record of a topic as a typed invoice."""
    return archiving.start_topic_decoding(call.records(), call.output, call.settings)


@command(
    *_TOPIC_TO_FOLDER_OPTIONS,
    option(
        "--schema", default="invoice", help="invoice, wide, or a list of columns in SQL"
    ),
)
def archive_topic(call: Call):
    """Store a topic's invoices under a schema that later runs may widen."""
    schema = {"invoice": INVOICE, "wide": WIDE_INVOICE}.get(
        call.args.schema
    ) or as_schema(call.args.schema)
    return evolution.start_evolving_archive(
        call.records(), call.output, call.settings, schema
    )


@command(
    options.dataset("invoices_parquet"),
    options.intake(),
    options.input_topic(),
    options.streaming,
)
def publish(call: Call):
    """Send the invoices of a dataset to a topic as JSON."""
    return archiving.start_publishing(
        call.dataset_stream(), call.topic(), call.settings
    )


@command(
    *_TOPIC_TO_FOLDER_OPTIONS,
    option("--forget-after", help="bound the state, for example to '7 days'"),
)
def dedupe(call: Call):
    """Store each invoice on a topic once."""
    return archiving.start_deduplication(
        call.records(), call.output, call.settings, call.args.forget_after
    )


@command(*_TOPIC_TO_FOLDER_OPTIONS, options.data_folder)
def merge_archive(call: Call):
    """Keep the current version of every invoice of the archive and the topic."""
    return versions.start_archive_merge(
        call.table("invoices"), call.records(), call.output, call.settings
    )


@command(*_TOPIC_TO_FOLDER_OPTIONS)
def upsert_lines(call: Call):
    """Keep the flat lines of the current version of every invoice."""
    return versions.start_line_upsert(call.records(), call.output, call.settings)


@command(
    *_TOPIC_TO_FOLDER_OPTIONS,
    option("--late-output", required=True, help="the folder for late invoices"),
)
def route_late(call: Call):
    """Set aside the invoices that arrive more than an hour out of order."""
    return lateness.start_late_routing(
        call.records(), call.output, call.args.late_output, call.settings
    )


@command(*_topic_to_topic_options(NOTIFICATION_TOPIC), options.points_rate)
def notify(call: Call):
    """Send a loyalty notification for every invoice on a topic."""
    topic = call.output_topic()
    return notifications.start_notifications(
        call.records(), topic, call.settings, call.args.rate
    )


@command(
    *_topic_to_topic_options(NOTIFICATION_TOPIC),
    options.output,
    options.points_rate,
    option(
        "--single-read",
        action="store_true",
        help="read the topic once for both outputs",
    ),
)
def fan_out(call: Call):
    """Write flat lines and send notifications from one invoice stream."""
    start = (
        fanout.start_single_read if call.args.single_read else fanout.start_side_by_side
    )
    return start(
        call.records(), call.output, call.output_topic(), call.settings, call.args.rate
    )


@command(options.input_topic(NOTIFICATION_TOPIC), *_FOLDER_SINK_OPTIONS)
def latest_notifications(call: Call):
    """Keep the latest notification of each invoice."""
    return notifications.start_notification_consumer(
        call.records(), call.output, call.settings
    )


@command(*_dataset_to_folder_options("sample"))
def card_register(call: Call):
    """Keep the current entry of every card from CSV exports."""
    return register.start_register_upsert(
        call.dataset_stream(), call.output, call.settings
    )


@command(*_TOPIC_TO_FOLDER_OPTIONS, options.points_rate)
def card_balances(call: Call):
    """Keep every card's balance, with resends earning once and corrections replacing."""
    return balances.start_balances(
        call.records(), call.output, call.settings, call.args.rate
    )


@command(*_topic_to_topic_options("milestones"), options.points_rate)
def card_milestones(call: Call):
    """Tell each card once when it reaches 1,000, 10,000 and 100,000 points."""
    return balances.start_milestones(
        call.records(), call.output_topic(), call.settings, rate=call.args.rate
    )


@command(*_topic_to_topic_options("card_alerts"))
def card_alerts(call: Call):
    """Raise an alert when a card is used at two stores within ten minutes."""
    return alerts.start_card_alerts(call.records(), call.output_topic(), call.settings)


@command(
    *_TOPIC_TO_FOLDER_OPTIONS,
    option("--rejected", required=True, help="the folder for rejected records"),
)
def quarantine(call: Call):
    """Set damaged records aside with a reason, and store the others decoded."""
    return payloads.start_quarantine(
        call.records(), call.output, call.args.rejected, call.settings
    )


@command(
    option("--quarantine", required=True, help="the folder of rejected records"),
    *_TOPIC_TO_FOLDER_OPTIONS,
)
def redrive_records(call: Call):
    """Repair quarantined records and send them to a topic; store those that stay unusable."""
    rejected = Dataset(
        "parquet",
        call.args.quarantine,
        {"recursiveFileLookup": "true"},
        QUARANTINED_RECORD,
    )
    return redrive.start_redrive(
        rejected.stream(call.spark), call.topic(), call.output, call.settings
    )


@command(options.input_topic(), *_dataset_to_folder_options("invoice_files"))
def match_routes(call: Call):
    """Pair topic records with the captured lines of landed files as both arrive."""
    matcher = routes.RouteMatcher(call.spark, call.output, call.settings)
    return matcher.start(call.records(), call.dataset_stream())


@command(
    option("--pairs", required=True, help="the output of match-routes"),
    option("--checkpoint", required=True, help="the checkpoint of match-routes"),
    *_SHOW_OR_SAVE_OPTIONS,
)
def unmatched_routes(call: Call):
    """Report the records and lines that match-routes has not paired so far."""
    matcher = routes.RouteMatcher(
        call.spark, call.args.pairs, StreamSettings(call.args.checkpoint)
    )
    _show_or_save(call, matcher.unmatched())


@command(
    *_TOPIC_TO_FOLDER_OPTIONS,
    option("--keys", nargs="+", default=live.COUNT_KEYS, help="invoice fields"),
)
def invoice_counts(call: Call):
    """Publish the running count of invoices by some of their fields."""
    keys = call.args.keys
    return live.start_invoice_counts(
        call.invoices(*keys), call.output, call.settings, keys
    )


@command(*_TOPIC_TO_FOLDER_OPTIONS)
def hourly_sales(call: Call):
    """Keep each store's sales per hour, revising hours for late invoices."""
    return live.start_hourly_sales(
        call.invoices(*live.HOURLY_FIELDS), call.output, call.settings
    )


@command(
    *_dataset_to_folder_options("invoices_json", files_per_batch=1),
    option(
        "--wait", default="2 hours", help="how long an hour stays open (%(default)s)"
    ),
)
def closed_hours(call: Call):
    """Publish each hour's sales once and for good."""
    return live.start_closed_hours(
        call.dataset_stream(), call.output, call.settings, call.args.wait
    )


@command(*_dataset_to_folder_options("invoices_parquet"))
def item_demand(call: Call):
    """Keep each item's demand over 24 hours, in steps of six."""
    return live.start_item_demand(call.dataset_stream(), call.output, call.settings)


@command(*_dataset_to_folder_options("invoices_parquet"))
def till_sessions(call: Call):
    """Publish each till's spells of activity."""
    return live.start_till_sessions(call.dataset_stream(), call.output, call.settings)


@command(
    options.data_folder,
    option(
        "--before",
        required=True,
        type=dt.date.fromisoformat,
        help="learn from sales before this date",
    ),
    option("--model", required=True, help="a new folder for the model"),
)
def train_delivery(call: Call):
    """Learn from the archive which purchases get delivered home."""
    invoices = call.table("invoices")
    stores = call.table("stores")
    delivery.train_delivery_model(invoices, stores, call.args.before, call.args.model)


@command(
    *_TOPIC_TO_FOLDER_OPTIONS,
    options.data_folder,
    option("--model", required=True, help="a trained model"),
)
def score_delivery(call: Call):
    """Score each invoice on a topic for its chance of home delivery."""
    stores = call.table("stores")
    model = call.args.model
    return delivery.start_delivery_scoring(
        call.records(), stores, model, call.output, call.settings
    )


@command(
    option("left"),
    option("right"),
    option(
        "--format", default="parquet", help="the format of both tables (%(default)s)"
    ),
    option("--ignore-nullability", action="store_true"),
)
def compare(call: Call):
    """Say whether two tables hold the same schema and rows; exit with 1 if they don't."""
    args = call.args
    left, right = (
        call.spark.read.load(path, args.format, header=True)
        for path in (args.left, args.right)
    )
    verdict = compare_tables(left, right, check_nullability=not args.ignore_nullability)
    print(verdict)
    return 0 if verdict.equivalent else 1


@command(options.catalog, *_SHOW_OR_SAVE_OPTIONS)
def stock(call: Call):
    """Report the format, columns and rows of every dataset in a catalog."""
    _show_or_save(call, summarize_datasets(call.spark, call.catalog()))


@command(
    option("job", choices=_TABLE_READERS),
    option("table", help="the job's output"),
    *_SHOW_OR_SAVE_OPTIONS,
)
def export(call: Call):
    """Read the current rows of a table that a job keeps up to date."""
    if SnapshotTable(call.spark, call.args.table, StructType()).is_new():
        raise SystemExit(f"no job has written a table to {call.args.table}")
    _show_or_save(call, _TABLE_READERS[call.args.job](call.spark, call.args.table))


@command(
    option(
        "query", choices=discover_queries(), metavar="QUERY", help="one of: %(choices)s"
    ),
    options.data_folder,
    options.query_settings,
    option(
        "--explain",
        action="store_true",
        help="print the plan of the result instead of its rows",
    ),
    *_SHOW_OR_SAVE_OPTIONS,
)
def run(call: Call):
    """Run a report, or replay a streaming job, over a folder of tables."""
    query = discover_queries()[call.args.query]
    print(inspect.getdoc(query))
    result = query(call.spark, call.args.data, **call.settings_for(query))
    if call.args.explain:
        summary = summarize_plan(result)
        print(summary.text, summary, sep="")
    else:
        _show_or_save(call, result)


def _show_or_save(call: Call, result: DataFrame) -> None:
    if call.output:
        result.write.parquet(call.output)
    else:
        result.show(call.args.rows, truncate=40)
