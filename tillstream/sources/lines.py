"""Streaming text sources that produce one row per line in a ``value`` column."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from tillstream.schemas import TEXT, build_struct
from tillstream.sources.files import Dataset, Intake


def stream_lines(
    spark: SparkSession, source: str, stream_options: Intake = Intake()
) -> DataFrame:
    """Stream lines from ``source``, either a folder of text files or ``socket://HOST:PORT``.

    The socket source is meant for manual testing. It has a single reader and can't replay lines after a restart.
    """
    address = urlsplit(source)
    if address.scheme != "socket":
        return Dataset("text", source, schema=build_struct(value=TEXT)).stream(
            spark, stream_options
        )
    if not address.hostname or address.port is None:
        raise ValueError(f"expected socket://HOST:PORT, not {source!r}")
    return spark.readStream.load(
        format="socket", host=address.hostname, port=address.port
    )
