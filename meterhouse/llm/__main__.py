"""Command-line interface: ``python -m meterhouse.llm JOB DATA_DIR [--output FOLDER]``."""

import argparse
import inspect
from collections.abc import Sequence

from meterhouse.llm import jobs
from meterhouse.session import build_session, scratch_space

COMMANDS = (
    jobs.extract_articles,
    jobs.archive_pages,
    jobs.recover_archives,
    jobs.judge_documents,
    jobs.score_toxicity,
    jobs.group_near_duplicates,
    jobs.scan_secrets,
    jobs.encode_documents,
    jobs.pack_documents,
    jobs.build_sequences,
    jobs.pair_conversations,
    jobs.search_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="meterhouse.llm", description="Prepare text for training language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in COMMANDS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", metavar="DATA_DIR")
        subparser.add_argument(
            "--output",
            help="a new folder for the result, as Parquet; without it, rows are printed",
        )
        subparser.set_defaults(job=job)

    args = parser.parse_args(argv)
    spark = build_session()
    with scratch_space(spark):
        result = args.job(spark, args.data_dir)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show()


if __name__ == "__main__":
    main()
