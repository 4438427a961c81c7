"""Run a built-in report on a directory of corpus tables and write the result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from starweave.llm import queries
from starweave.llm.tables import write_report

REPORT_QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="starweave.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}: {query.__doc__}" for name, query in REPORT_QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=REPORT_QUERIES, metavar="name", help="one of those below"
    )
    parser.add_argument("data_dir", help="folder that holds the corpus tables")
    parser.add_argument(
        "output", help="folder for the result; an earlier result there is replaced"
    )
    args = parser.parse_args(argv)
    write_report(REPORT_QUERIES[args.name], args.data_dir, args.output)


if __name__ == "__main__":
    main()
