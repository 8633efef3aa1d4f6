"""Run a corpus query over a folder of tables, and store its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from stayscope.llm.queries import QUERIES
from stayscope.session import build_session
from stayscope.sources.tables import overwrite_table


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m stayscope.llm", description=__doc__
    )
    parser.add_argument(
        "name", choices=queries_by_name, metavar="name", help="one of: %(choices)s"
    )
    parser.add_argument("--data-dir", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    options = parser.parse_args(argv)
    settings = dict(setting.split("=", 1) for setting in options.conf)
    spark = SparkSession.getActiveSession() or build_session(settings=settings)
    overwrite_table(
        queries_by_name[options.name](spark, options.data_dir), options.output
    ).show()


if __name__ == "__main__":
    main()
