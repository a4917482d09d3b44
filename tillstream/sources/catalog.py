"""A catalog of named datasets that decouples jobs from file paths, formats and reader options."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstream.schemas import FLAT_LINE, INVOICE
from tillstream.sources.files import Dataset, Intake

# Reader options for CSV files with a header row. All columns are read as strings.
CSV_WITH_HEADER = {"header": "true", "inferSchema": "false"}

_NAMED_SCHEMAS = {"invoice": INVOICE, "flat_line": FLAT_LINE}


class Catalog(Mapping[str, Dataset]):
    """A read-only mapping from names to datasets."""

    def __init__(self, datasets: Mapping[str, Dataset]):
        self._datasets = dict(datasets)

    def __getitem__(self, name: str) -> Dataset:
        if name not in self._datasets:
            raise KeyError(
                f"no dataset {name!r}; the catalog holds {', '.join(sorted(self))}"
            )
        return self._datasets[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._datasets)

    def __len__(self) -> int:
        return len(self._datasets)

    def dataset(self, name: str, format: str | None = None) -> Dataset:
        """Return the dataset ``name``, optionally overriding its ``format``."""
        return replace(self[name], format=format) if format else self[name]

    def stream(
        self,
        spark: SparkSession,
        name: str,
        format: str | None = None,
        stream_options: Intake = Intake(),
    ) -> DataFrame:
        """Read a dataset as a streaming DataFrame."""
        return self.dataset(name, format).stream(spark, stream_options)

    def read(
        self, spark: SparkSession, name: str, format: str | None = None
    ) -> DataFrame:
        """Read a dataset as a batch DataFrame."""
        return self.dataset(name, format).read(spark)

    @classmethod
    def from_file(cls, path: str) -> Catalog:
        """Load a JSON object that maps each name to its ``format``, ``path``, ``options`` and ``schema``.

        The last two are optional. A schema is ``invoice``, ``flat_line`` or a DDL string.
        """
        entries = json.loads(Path(path).read_text(encoding="utf-8"))
        return cls({name: _build_dataset(**entry) for name, entry in entries.items()})


def build_default_catalog(root: str) -> Catalog:
    """Build a catalog of the three default datasets, each in a subfolder of ``root`` named after it."""
    return Catalog(
        {
            "sample": Dataset("csv", f"{root}/sample", CSV_WITH_HEADER),
            "invoices_json": Dataset("json", f"{root}/invoices_json", schema=INVOICE),
            "invoices_parquet": Dataset(
                "parquet", f"{root}/invoices_parquet", schema=INVOICE
            ),
        }
    )


def _build_dataset(
    format: str, path: str, options: dict | None = None, schema: str | None = None
) -> Dataset:
    resolved_schema = (
        None
        if schema is None
        else _NAMED_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    )
    return Dataset(format, path, options or {}, resolved_schema)
