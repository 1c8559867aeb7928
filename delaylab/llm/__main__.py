"""Run a corpus operator on the tables in a data directory and write the result."""

import argparse
import inspect
from collections.abc import Sequence

from delaylab.llm import queries
from delaylab.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    descriptions = (
        f"{name}\n    {query.__doc__.splitlines()[0]}"
        for name, query in QUERIES.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m delaylab.llm",
        description=__doc__,
        epilog="\n".join(descriptions),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the list below"
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(f"delaylab {args.name}")
    QUERIES[args.name](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
