"""Command-line interface: ``python -m meterhouse JOB DATA_DIR [options]``.

Each job is exposed as a subcommand, with its keyword-only parameters as options.
"""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterhouse.jobs import Job, all_jobs
from meterhouse.plans.loads.compaction import compact_layers, compact_trusted_table
from meterhouse.plans.loads.files import download_months
from meterhouse.plans.loads.refined import rebuild_stored_reports
from meterhouse.plans.loads.refresh import refresh_from_publisher
from meterhouse.plans.loads.trusted import reclean_stored_files
from meterhouse.plans.quality.stored import audit_warehouse
from meterhouse.plans.reports.questions import answer_from_warehouse
from meterhouse.session import build_session, scratch_space
from meterhouse.sources.database import Database
from meterhouse.streaming.runner import Pace
from meterhouse.trips.validity import Limits
from meterhouse.warehouse.downloads import Patience
from meterhouse.warehouse.layout import Warehouse

# Commands that read from a publisher or an existing warehouse rather than from input tables.
_EXTRA_COMMANDS = (
    download_months,
    refresh_from_publisher,
    reclean_stored_files,
    rebuild_stored_reports,
    answer_from_warehouse,
    audit_warehouse,
    compact_layers,
    compact_trusted_table,
)

# argparse settings for job parameters that map to a single option.
_OPTIONS = {
    "columns": {"nargs": "+", "help": "the columns to read"},
    "database": {
        "type": Database,
        "metavar": "JDBC_URL",
        "help": "the target database",
    },
    "day": {"type": date.fromisoformat, "help": "the day to report on, as YYYY-MM-DD"},
    "file_bytes": {"type": int, "help": "the size of data file to aim at"},
    "files": {"nargs": "+", "help": "the source files to take"},
    "k": {"type": int, "help": "how many trips to list"},
    "months": {
        "type": int,
        "nargs": "+",
        "choices": range(1, 13),
        "metavar": "MONTH",
        "help": "from 1 to 12",
    },
    "seed": {"type": int, "help": "the same seed gives the same sample"},
    "segments": {"type": int, "help": "how many kinds of trips to find"},
    "table": {"help": "the target table"},
    "year": {"type": int, "help": "the year that the files are named after"},
}

# Dataclass job parameters, expanded into one option per field.
_CONFIG_CLASSES = {"limits": Limits, "pace": Pace, "patience": Patience}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="meterhouse", description="Load, check and report on taxi trips."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (*_EXTRA_COMMANDS, *all_jobs().values()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
            conflict_handler="resolve",
        )
        _add_arguments(subparser, job)
    return parser


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    argspec = inspect.getfullargspec(job)
    parser.set_defaults(job=job)
    parser.add_argument("source", metavar=argspec.args[1].upper())
    parser.add_argument(
        "--output", default=None, help="a new folder for the result, as Parquet"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print instead"
    )
    for name in argspec.kwonlyargs:
        if name in _OPTIONS:
            parser.add_argument(f"--{name.replace('_', '-')}", **_OPTIONS[name])
        elif name in _CONFIG_CLASSES:
            for field in dataclasses.fields(_CONFIG_CLASSES[name]):
                arg_type = field.type if field.type in (int, float) else str
                default = getattr(argspec.kwonlydefaults[name], field.name)
                parser.add_argument(
                    f"--{field.name.replace('_', '-')}",
                    type=arg_type,
                    help=f"default: {default}",
                )
        elif name == "location":
            parser.add_argument(
                "--location",
                help="the warehouse folder; by default a new scratch folder",
            )
            parser.add_argument(
                "--catalog-prefix",
                help="what the names of its catalog schemas start with",
            )


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the job selected by the parsed arguments."""
    options, job_kwargs = vars(args), {}
    for name, default in (
        inspect.getfullargspec(args.job).kwonlydefaults or {}
    ).items():
        if name in _CONFIG_CLASSES:
            fields = options.keys() & {
                field.name for field in dataclasses.fields(default)
            }
            job_kwargs[name] = dataclasses.replace(
                default, **{field: options[field] for field in fields}
            )
        elif name == "location":
            job_kwargs[name] = Warehouse(
                spark, options.get(name), catalog_prefix=options.get("catalog_prefix")
            )
        elif name in options:
            job_kwargs[name] = options[name]
    return args.job(spark, args.source, **job_kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("meterhouse").setLevel(logging.INFO)
    spark = build_session()
    with scratch_space(spark):
        result = run(spark, args)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.rows, truncate=False)
