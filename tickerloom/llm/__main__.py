"""The command line: apply one corpus query to a folder and store its result."""

import argparse
import inspect

from tickerloom.llm import queries
from tickerloom.session import build_session
from tickerloom.sources.exports import export_parquet

QUERIES = {
    name: member
    for name, member in inspect.getmembers(queries, inspect.isfunction)
    if member.__module__ == queries.__name__ and not name.startswith("_")
}


def main() -> None:
    parser = argparse.ArgumentParser(prog="tickerloom.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument("--output", required=True, help="Parquet folder to replace")
    args = parser.parse_args()
    export_parquet(QUERIES[args.query](build_session(), args.data), args.output)


if __name__ == "__main__":
    main()
