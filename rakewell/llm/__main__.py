"""Run a predefined corpus query from the command line or under spark-submit."""

import argparse
import inspect
from collections.abc import Sequence

from rakewell.llm import queries
from rakewell.session import build_session
from rakewell.sources.tables import write_table

QUERIES = {
    name: function
    for name, function in vars(queries).items()
    if inspect.isfunction(function) and function.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="rakewell.llm",
        description=__doc__,
        epilog="queries:\n"
        + "\n".join(
            f"  {name}\n      {inspect.getdoc(query)}"
            for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=list(QUERIES), metavar="name")
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder of <table>.parquet files or folders",
    )
    parser.add_argument(
        "--output",
        help="the folder to write under; without it, the first rows are shown",
    )
    args = parser.parse_args(argv)
    result = QUERIES[args.name](build_session(), args.data_dir)
    if args.output:
        write_table(result, args.output, args.name)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
