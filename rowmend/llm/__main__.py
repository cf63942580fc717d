"""CLI for the corpus reports: ``python -m rowmend.llm <report> --tables FOLDER --output LOCATION``."""

import argparse
from collections.abc import Sequence

from rowmend.llm import queries
from rowmend.session import get_session
from rowmend.sources.bundle import Bundle

REPORTS = (
    queries.secret_scan,
    queries.url_verdicts,
    queries.line_dedup,
    queries.quality_scores,
    queries.simhash_groups,
    queries.source_mix,
    queries.shuffled_shards,
    queries.bpe_round_trip,
    queries.approximate_neighbours,
    queries.exact_top_k,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one report, publish the result as a table named after it, and print the first rows."""
    parser = argparse.ArgumentParser(
        prog="rowmend.llm", description="Prepare text corpora for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__, description=report.__doc__
        )
        subparser.add_argument(
            "--tables",
            required=True,
            help="the folder that holds documents.parquet and the others",
        )
        subparser.add_argument(
            "--output", required=True, help="where to publish the result"
        )
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    spark = get_session()
    name = args.report.__name__
    Bundle(spark, args.output).save({name: args.report(spark, args.tables)}).read(
        name
    ).show(truncate=70)


if __name__ == "__main__":
    main()
