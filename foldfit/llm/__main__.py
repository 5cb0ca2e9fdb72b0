"""Write a predefined corpus report: ``python -m foldfit.llm REPORT TABLES OUTPUT``."""

import argparse

from foldfit.llm import queries
from foldfit.session import build_session
from foldfit.sources.folders import require_paths_absent, temporary_work

REPORTS = (
    queries.token_counts,
    queries.benchmark_contamination,
    queries.license_mentions,
    queries.simhash_groups,
    queries.url_verdicts,
    queries.page_texts,
    queries.quality_verdicts,
    queries.deduplicated_texts,
    queries.source_mix,
)


def main() -> None:
    parser = argparse.ArgumentParser(prog="foldfit.llm")
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=report.__doc__)
        subparser.set_defaults(report=report)
        subparser.add_argument("tables", help="the folder that holds the input tables")
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args()
    with build_session() as spark, temporary_work(spark):
        require_paths_absent(spark, args.output)
        args.report(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
