"""Run a single corpus operator on a full table in a corpus folder."""

import argparse
import logging
from collections.abc import Sequence
from inspect import getmembers, isfunction

from pyspark.sql import SparkSession

from gameform.llm import queries
from gameform.session import build_session

QUERIES = {
    name: query
    for name, query in getmembers(queries, isfunction)
    if query.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = build_corpus_parser("gameform.llm", __doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "--output", help="new folder for the result (default: show a few rows)"
    )
    args = parser.parse_args(argv)
    result_df = QUERIES[args.query](start(args), args.corpus)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def build_corpus_parser(program: str, description: str) -> argparse.ArgumentParser:
    """Build an argument parser with the options shared by all corpus commands."""
    parser = argparse.ArgumentParser(program, description=description)
    parser.add_argument("--corpus", required=True, help="folder of the corpus's tables")
    parser.add_argument("--master", help="Spark master (default: that of spark-submit)")
    return parser


def start(args: argparse.Namespace) -> SparkSession:
    """Configure library logging and start the Spark session for a command."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gameform").setLevel(logging.INFO)
    return build_session(args.master)
