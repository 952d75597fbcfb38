"""Run a corpus query on a data directory and write the result as Parquet."""

import inspect
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from caselake.llm import queries
from caselake.runtime import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and function is not queries.read_table
}


def main(argv: Sequence[str] | None = None) -> None:
    epilog = "\n".join(
        [
            "queries:",
            *(f"  {name:24}{query.__doc__}" for name, query in QUERIES.items()),
        ]
    )
    parser = ArgumentParser(
        "caselake.llm",
        None,
        __doc__,
        epilog,
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "--master", help="such as local[*]; leave it out under spark-submit"
    )
    parser.add_argument("name", choices=QUERIES, metavar="NAME")
    parser.add_argument(
        "--data",
        required=True,
        help="folder of Parquet tables, such as documents.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder to write the result to"
    )
    args = parser.parse_args(argv)
    QUERIES[args.name](build_session(args.master), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
