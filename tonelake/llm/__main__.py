"""Runs one corpus job on a data folder."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tonelake.llm import jobs
from tonelake.session import build_session

_JOBS = (
    jobs.document_languages,
    jobs.simhash_components,
    jobs.repeated_strings,
    jobs.benchmark_overlaps,
    jobs.secret_spans,
    jobs.bpe_round_trip,
    jobs.stored_token_ids,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and show its first rows, or write the full result to `--output`."""
    parser = ArgumentParser(prog="tonelake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for job in _JOBS:
        subparser = subparsers.add_parser(job.__name__, help=job.__doc__)
        subparser.add_argument(
            "--data", required=True, help="the folder with documents.parquet"
        )
        subparser.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    result_df = args.job(SparkSession.getActiveSession() or build_session(), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
