"""Run one corpus query over a data folder and write its whole result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tillstream.cli.options import spark_settings
from tillstream.llm import queries
from tillstream.session import build_session

QUERIES = {
    name: query
    for name, query in vars(queries).items()
    if inspect.getmodule(query) is queries
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillstream.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "--data", required=True, help="the folder of tables, such as documents.parquet"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    spark_settings(parser)
    args = parser.parse_args(argv)
    spark = build_session(f"tillstream {args.query}", dict(args.conf))
    QUERIES[args.query](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
