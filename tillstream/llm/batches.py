"""Apply vectorized functions to a DataFrame's text in size-bounded blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillstream.functions.columns import ColumnOrName, quoted
from tillstream.llm.texts import TextBuffer, iter_group_chunks
from tillstream.schemas import as_schema

BLOCK_BYTES = 2**20
"""Target bytes of text per block. Longer texts are never split, so memory use also grows with the longest text."""

BatchFunction = Callable[..., Sequence]

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22


def to_valid_text(column_name: str = "text") -> Column:
    """Cast a column to string, converting null to an empty string and invalid UTF-8 to the replacement character."""
    return F.make_valid_utf8(F.coalesce(F.col(column_name).cast("string"), F.lit("")))


def annotate(
    df: DataFrame,
    schema: str,
    block_fn: BatchFunction,
    *inputs: ColumnOrName,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, replacing any with the same names. Only ``inputs`` are sent to Python workers.

    ``block_fn`` takes one Arrow array per input and returns one array or list per new column.
    The first input must contain strings, bytes or lists of either.
    """
    spark_schema = as_schema(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [
            _to_record_batch(block_fn(*block), arrow_schema)
            for block in _iter_blocks(columns, block_bytes)
        ]
        return pa.concat_batches(results).to_struct_array()

    replaced_columns = [
        df[quoted(name)] for name in df.columns if name.lower() in spark_schema.names
    ]
    # Wrap the UDF in a generator expression; otherwise pushing down a filter on the result would duplicate the UDF call.
    return (
        _limit_arrow_batch_size(df)
        .select(
            "*",
            F.inline_outer(F.array(F.arrow_udf(process_batch, spark_schema)(*inputs))),
        )
        .drop(*replaced_columns)
    )


def flat_map_blocks(
    df: DataFrame,
    schema: str,
    block_fn: Callable[..., Iterable[Sequence]],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Map each block of ``df`` to zero or more rows of ``schema``. The first input column must be string or binary.

    ``block_fn`` can yield the output columns in any number of chunks, so the full output need not fit in memory.
    """
    arrow_schema = to_arrow_schema(as_schema(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _iter_blocks(batch.columns, block_bytes):
                yield from (
                    _to_record_batch(chunk, arrow_schema) for chunk in block_fn(*block)
                )

    return _limit_arrow_batch_size(df).mapInArrow(process_partition, schema)


def sum_over_blocks(
    df: DataFrame,
    size: int,
    block_fn: Callable[..., np.ndarray],
    block_bytes: int = BLOCK_BYTES,
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``block_fn`` returns for each block, pre-aggregating per partition."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros(size)
        for batch in batches:
            for block in _iter_blocks(batch.columns, block_bytes):
                partial_sums += block_fn(*block)
        nonzero_indices = np.flatnonzero(partial_sums)
        yield pa.record_batch(
            {"place": nonzero_indices, "value": partial_sums[nonzero_indices]}
        )

    sums = (
        _limit_arrow_batch_size(df)
        .mapInArrow(sum_partition, "place long, value double")
        .groupBy("place")
        .agg(F.sum("value"))
        .toArrow()
    )
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), size)


def _limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Set an Arrow batch size limit suited to text, unless the session already has one configured.

    Spark's default is many times larger, and both the JVM and each Python worker hold several batches' worth of memory.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))
    return df


def _iter_blocks(
    columns: Sequence[pa.Array], block_bytes: int
) -> Iterator[list[pa.Array]]:
    texts = columns[0]
    offsets = (
        TextBuffer.of(texts.values).bounds[texts.offsets]
        if pa.types.is_list(texts.type)
        else TextBuffer.of(texts).bounds
    )
    for rows in iter_group_chunks(offsets, block_bytes):
        yield [column[rows] for column in columns]


def _to_record_batch(columns: Sequence, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=arrow_schema)
