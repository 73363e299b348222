"""Run a query on a directory of tables: ``python -m orderlake.llm QUERY TABLES OUTPUT``."""

import argparse
from collections.abc import Sequence

from orderlake.llm import queries
from orderlake.session import build_session

QUERIES = (
    queries.quality_scores,
    queries.document_languages,
    queries.boilerplate_lines,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.personal_data,
    queries.token_counts,
    queries.source_mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "orderlake.llm", description="Inspect or clean a corpus."
    )
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "tables", help="the folder of documents, labels and benchmark"
        )
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(f"orderlake {args.query.__name__}")
    args.query(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
