"""`python -m edgeflow.llm QUERY DATA_DIR OUTPUT` runs a predefined corpus query and writes the result as Parquet."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence

from edgeflow.llm import queries
from edgeflow.plans.scratch import store_at
from edgeflow.session import build_session
from edgeflow.sources import folders

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, write the result to a new directory and print the row count as a JSON line."""
    parser = argparse.ArgumentParser(
        prog="edgeflow.llm", description="Operators that prepare text for training."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(name, help=query.__doc__.replace("%", "%%"))
        subparser.add_argument(
            "data_dir",
            help="the folder that holds documents.parquet and the other tables",
        )
        subparser.add_argument("output")
    args = parser.parse_args(argv)

    spark = build_session(f"edgeflow {args.query}")
    if folders.exists(spark, args.output):
        parser.error(f"output folder already exists: {args.output}")
    output_table = store_at(QUERIES[args.query](spark, args.data_dir), args.output)
    print(json.dumps({"rows": output_table.rows}))


if __name__ == "__main__":
    main()
