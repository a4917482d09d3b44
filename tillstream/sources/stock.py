"""Summary statistics for the datasets in a catalog."""

from __future__ import annotations

from collections import Counter
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.literals import literal_table
from tillstream.sources.catalog import Catalog
from tillstream.storage import create_scratch_folder
from tillstream.streaming.launch import StreamSettings, start_foreach_batch_query
from tillstream.streaming.supervisor import Supervisor


def summarize_datasets(spark: SparkSession, catalog: Catalog) -> DataFrame:
    """Drain all datasets concurrently and report the format, column count and row count of each."""
    checkpoint_dir = create_scratch_folder(spark, "stock")
    settings = StreamSettings(checkpoint_dir.path, drain=True, name=checkpoint_dir.name)
    streams = {name: catalog.stream(spark, name) for name in catalog}
    row_counts: Counter[str] = Counter()

    def count_rows(name: str, batch_df: DataFrame, _: int) -> None:
        row_counts[name] += batch_df.count()

    with Supervisor() as supervisor:
        for name, df in streams.items():
            supervisor.watch(
                start_foreach_batch_query(
                    df, partial(count_rows, name), settings.branch(name), name
                )
            )
        supervisor.wait(for_all=True)
    report = [
        (name, catalog[name].format, len(df.columns), row_counts[name])
        for name, df in streams.items()
    ]
    return literal_table(
        spark,
        report,
        "dataset string, format string, column_count int, row_count bigint",
    )
