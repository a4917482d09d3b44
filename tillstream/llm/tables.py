"""Read corpus tables from a data directory and locate tokenizer vocabulary files."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.sources.tables import ensure_parallelism, read_raw_table, table_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_BPE_FILE = "piece_bpe_32k.model"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of a corpus table, with enough partitions to use the available cores."""
    return ensure_parallelism(
        read_raw_table(spark, data_dir, name), table_path(data_dir, name)
    )


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a file in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def is_held_out(num_folds: int, fold: int = 2) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``. False for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
