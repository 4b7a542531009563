"""Run a text operator with its production parameters on a data directory, and write the result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from emberlake.llm import queries
from emberlake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m emberlake.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(query).parameters) == ["spark", "data_dir"]:
            command = commands.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            command.add_argument(
                "--data", required=True, help="a folder of tables named <table>.parquet"
            )
            command.add_argument(
                "--out", required=True, help="a new folder for the result"
            )
            command.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
