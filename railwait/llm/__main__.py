"""Run one corpus query on a data folder: ``python -m railwait.llm QUERY DATA_DIR OUTPUT``."""

import argparse
from collections.abc import Sequence

from railwait.catalog import get_public_functions, get_docstring_summary
from railwait.llm import queries
from railwait.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = get_public_functions(queries)
    parser = argparse.ArgumentParser(
        "railwait.llm",
        epilog="\n".join(
            f"{name:24}{get_docstring_summary(query)}"
            for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query",
        choices=queries_by_name,
        metavar="query",
        help="one of those listed below",
    )
    parser.add_argument(
        "data_dir", help="folder that holds the tables as <name>.parquet"
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    result = queries_by_name[args.query](build_session(args.query), args.data_dir)
    result.write.parquet(args.output)


if __name__ == "__main__":
    main()
