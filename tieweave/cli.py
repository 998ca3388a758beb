"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from tieweave.jobs import (
    analytics,
    audits,
    graph,
    ingestion,
    models,
    serving,
    streams,
    upkeep,
)
from tieweave.session import build_session, persistent_catalog_settings
from tieweave.sources.dataset import MissingTableError

log = logging.getLogger(__name__)

JOBS: dict[str, Callable] = {
    name: job
    for module in (
        ingestion,
        serving,
        upkeep,
        audits,
        analytics,
        graph,
        streams,
        models,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

_SHOWN_ROWS = 20

# Help text for shared options. Job-specific options are documented in each job's docstring.
_OPTION_HELP = {
    "data_dir": "the dataset: a folder that holds each input table as NAME.parquet",
    "output": "the folder for the job's tables, models and progress; without it they last only for this run",
    "source": "the messages: kafka://BROKERS/TOPIC, an archive that ends in .parquet, or a folder of text files",
    "live": "start at the newest messages and run until interrupted, instead of working off the backlog",
    "batch_limit": "the most files, or Kafka messages, that one micro-batch takes",
    "train": "train and save a new model, instead of scoring with the last one saved",
}


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tieweave", description="Analytics on a network of users, run on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(subparser, job)
        subparser.add_argument(
            "--result",
            help="a new folder for the whole result; otherwise its first rows are shown",
        )
        subparser.add_argument(
            "--result-format", choices=["parquet", "json", "orc"], default="parquet"
        )
        subparser.add_argument(
            "--catalog-dir",
            help="a local folder in which table names last from run to run",
        )
        # Previewing even a few rows of the ingest result would require a full scan of the connections table.
        preview_rows = 0 if job is ingestion.ingest else _SHOWN_ROWS
        subparser.add_argument(
            "--show",
            type=int,
            default=preview_rows,
            metavar="ROWS",
            help="rows to show (%(default)s)",
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    """Run one job. The exit code is 2 for a usage error and 1 for a missing table or an invalid value."""
    options = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tieweave").setLevel(logging.INFO)
    job = jobs[options.job]
    spark = (
        build_session(persistent_catalog_settings(options.catalog_dir))
        if options.catalog_dir
        else build_session()
    )
    try:
        result_df = job(spark, **_build_arguments(job, options))
    except (MissingTableError, ValueError) as error:
        log.error("%s", error)
        return 1
    if result_df is not None and options.result:
        result_df.write.save(options.result, format=options.result_format)
    elif result_df is not None and options.show > 0:
        result_df.show(options.show, truncate=60)
    return 0


def _get_job_parameters(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function, eval_str=True).parameters
    return [parameter for name, parameter in parameters.items() if name != "spark"]


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add one option per parameter, expanding dataclass parameters into one option per field."""
    for parameter in _get_job_parameters(function):
        flag = "--" + parameter.name.replace("_", "-")
        arg_type = next(
            iter(typing.get_args(parameter.annotation)), parameter.annotation
        )
        if dataclasses.is_dataclass(arg_type):
            _add_options(parser, arg_type)
        elif parameter.default is parameter.empty:
            nargs = "+" if typing.get_origin(parameter.annotation) is list else None
            parser.add_argument(
                flag,
                type=arg_type,
                nargs=nargs,
                required=True,
                help=_OPTION_HELP.get(parameter.name),
            )
        else:
            kwargs = (
                {"action": argparse.BooleanOptionalAction}
                if arg_type is bool
                else {"type": arg_type}
            )
            help_text = _OPTION_HELP.get(parameter.name, "") + (
                "" if parameter.default is None else " (%(default)s)"
            )
            parser.add_argument(
                flag, default=parameter.default, help=help_text, **kwargs
            )


def _build_arguments(
    function: Callable, options: argparse.Namespace
) -> dict[str, object]:
    def resolve_value(parameter: inspect.Parameter) -> object:
        arg_type = parameter.annotation
        return (
            arg_type(**_build_arguments(arg_type, options))
            if dataclasses.is_dataclass(arg_type)
            else getattr(options, parameter.name)
        )

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_job_parameters(function)
    }
