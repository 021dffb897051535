"""Command-line interface: export the registry from CSV, load CSV into tables, or run any other job on tables."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from patientfold.catalog import JOBS
from patientfold.plans.exchange import export_patients, import_patients, load_delivery
from patientfold.settings import RegistrySettings
from patientfold.sources.csv_extracts import DeliveryError
from patientfold.sources.files import replace_table
from patientfold.sources.ndjson import read_lines
from patientfold.sources.scratch import temporary_scratch

# Read the secret from the environment, since CLI arguments are visible in process lists and shell history.
STUDY_KEY_VARIABLE = "PATIENTFOLD_STUDY_KEY"


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. The Spark session is configured by `spark-submit` or the Spark defaults."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command is _list_jobs:
        _list_jobs()
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("patientfold").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("patientfold").getOrCreate()
    with temporary_scratch(spark):
        try:
            arguments.command(spark, arguments)
        except DeliveryError as error:
            raise SystemExit(f"Delivery refused. {error}") from None


def _list_jobs() -> None:
    for name, job in JOBS.items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run_export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    settings = _build_settings(arguments)
    export_patients(
        spark,
        arguments.input,
        arguments.output,
        settings,
        arguments.single_file,
        arguments.multi_line,
    )


def _run_load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    load_delivery(
        spark,
        arguments.input,
        arguments.output,
        _build_settings(arguments),
        arguments.multi_line,
    )


def _run_import(spark: SparkSession, arguments: argparse.Namespace) -> None:
    print(
        f"{import_patients(read_lines(spark, arguments.input), arguments.output).count()} resources imported"
    )


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a catalog job and write its result, unless the job accepts `output_dir` and writes its own tables."""
    job = JOBS[arguments.job]
    available_kwargs = {
        "output_dir": arguments.output,
        "settings": _build_settings(arguments),
        "study_key": os.environ.get(STUDY_KEY_VARIABLE),
        "min_group_size": arguments.min_group_size,
    }
    job_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    if "study_key" in job_kwargs and not job_kwargs["study_key"]:
        raise SystemExit(
            f"{arguments.job} needs a secret in the environment variable {STUDY_KEY_VARIABLE}"
        )
    result = job(spark, arguments.input, **job_kwargs)
    if "output_dir" not in job_kwargs:
        result = replace_table(result, arguments.output, arguments.job)
    if arguments.show:
        result.show(arguments.show, truncate=False)


def _build_settings(arguments: argparse.Namespace) -> RegistrySettings:
    return RegistrySettings(
        arguments.run_date, arguments.identifier_system, arguments.opt_out_url
    )


def _build_parser() -> argparse.ArgumentParser:
    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument("--input", required=True, help="where the input lies")
    io_parser.add_argument(
        "--output", required=True, help="the folder in which the outputs are created"
    )

    defaults = RegistrySettings()
    settings_parser = argparse.ArgumentParser(add_help=False)
    settings_parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=defaults.run_date,
        help="default: today",
    )
    settings_parser.add_argument(
        "--identifier-system",
        default=defaults.identifier_system,
        help="the URI of the patient ids",
    )
    settings_parser.add_argument(
        "--opt-out-url",
        default=defaults.opt_out_url,
        help="the URL of the objection extension",
    )

    parser = argparse.ArgumentParser(prog="patientfold", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    csv_parser = argparse.ArgumentParser(
        add_help=False, parents=[io_parser, settings_parser]
    )
    csv_parser.add_argument(
        "--no-multi-line",
        dest="multi_line",
        action="store_false",
        help="no field spans lines, so files can be split",
    )

    export_parser = subparsers.add_parser(
        "export", parents=[csv_parser], help="four CSV extracts in, FHIR NDJSON out"
    )
    export_parser.add_argument(
        "--single-file",
        action="store_true",
        help="write one file instead of one per task",
    )
    export_parser.set_defaults(command=_run_export)

    load_parser = subparsers.add_parser(
        "load",
        parents=[csv_parser],
        help="four CSV extracts in, tables and reports out",
    )
    load_parser.set_defaults(command=_run_load)

    import_parser = subparsers.add_parser(
        "import", parents=[io_parser], help="FHIR NDJSON files in, a nested table out"
    )
    import_parser.set_defaults(command=_run_import)

    run_parser = subparsers.add_parser(
        "run",
        parents=[io_parser, settings_parser],
        help="run a job on a folder of Parquet tables",
    )
    run_parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the names that `list` prints"
    )
    run_parser.add_argument(
        "--show", type=int, default=0, metavar="N", help="also print the first N rows"
    )
    run_parser.add_argument(
        "--min-group-size",
        type=int,
        default=5,
        metavar="K",
        help="for research_release; default: 5",
    )
    run_parser.set_defaults(command=_run_job)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)
    return parser
