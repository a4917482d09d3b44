"""Small DataFrames built from driver-side values, such as schemas and validation results."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillstream.schemas import as_schema


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Embed rows of strings, numbers and booleans as a literal in the query plan, avoiding Python workers."""
    struct_type = as_schema(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    parsed_rows = F.from_json(
        F.lit(rows_json), ArrayType(struct_type), {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed_rows))
