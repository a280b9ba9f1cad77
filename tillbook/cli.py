"""Command-line interface: `python -m tillbook JOB DATA_DIR`. A job's keyword parameters become CLI options."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs import (
    cleaning,
    csv_analysis,
    csv_store,
    findings,
    models,
    narration,
    narrator,
    quality,
    reports,
    returns,
    revenue,
    store,
    streams,
    three_layers,
)
from tillbook.session import create_cluster_session, create_local_session

# Jobs whose `data_dir` contains CSV files or saved findings instead of the input tables.
FOLDER_JOBS = (
    "analyse_csv_folders",
    "load_csv_folders",
    "reconcile_csv_layers",
    "narrate_findings",
)

# Commands that only validate saved texts: name -> (check function, `findings` help text, `findings` nargs).
_CHECK_COMMANDS = {
    "check_saved_texts": (
        narrator.check_saved_texts,
        "folders of written or delivered findings",
        "+",
    ),
    "check_text_files": (narrator.check_text_files, "the findings document", 1),
}

_JOB_MODULES = (
    three_layers,
    csv_analysis,
    csv_store,
    store,
    quality,
    reports,
    cleaning,
    returns,
    revenue,
    findings,
    narration,
    narrator,
    streams,
    models,
)
_OPTION_TYPES = {
    "int": int,
    "float": float,
    "str": str,
    "str | None": str,
    "date": date.fromisoformat,
}
_LIST_OPTION = "Sequence[str]"


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' public functions whose first parameters are `spark` and `data_dir`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    parent_parser = argparse.ArgumentParser(add_help=False)
    parent_parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine rather than by spark-submit",
    )
    parent_parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    parent_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print if it is not saved",
    )

    parser = argparse.ArgumentParser(
        prog="tillbook", description="Runs one of the library's jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")

    def add_command(name: str, function: Callable) -> argparse.ArgumentParser:
        docstring = inspect.getdoc(function)
        first_line = docstring.splitlines()[0].replace("%", "%%")
        return subparsers.add_parser(
            name, parents=[parent_parser], help=first_line, description=docstring
        )

    for name, job in discover_jobs(modules).items():
        subparser = add_command(name, job)
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.set_defaults(job=job)
        for option in _get_job_options(job):
            flag = "--" + option.name.replace("_", "-")
            option_kwargs = (
                {"nargs": "+"}
                if option.annotation == _LIST_OPTION
                else {"type": _OPTION_TYPES[option.annotation]}
            )
            subparser.add_argument(
                flag,
                default=option.default,
                help="default: %(default)s",
                **option_kwargs,
            )

    for name, (check, findings_help, nargs) in (
        _CHECK_COMMANDS.items() if narrator in modules else ()
    ):
        subparser = add_command(name, check)
        subparser.add_argument(
            "texts_path",
            help="the saved texts; the exit status is 1 if any misses a figure",
        )
        subparser.add_argument("findings", nargs=nargs, help=findings_help)
    return parser


def _get_job_options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return [
        parameter
        for parameter in parameters
        if parameter.annotation in (*_OPTION_TYPES, _LIST_OPTION)
    ]


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command and return its exit status: 1 if any saved text fails validation, otherwise 0."""
    failure_count = 0
    if args.command in _CHECK_COMMANDS:
        result_df, failure_count = _CHECK_COMMANDS[args.command][0](
            spark, args.texts_path, *args.findings
        )
    else:
        job = args.job
        options = {
            option.name: getattr(args, option.name) for option in _get_job_options(job)
        }
        result_df = job(spark, args.data_dir, **options)
        if job is narration.saved_narrative_check:
            failure_count = result_df.filter("NOT all_passed").count()
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=80)
    return 1 if failure_count else 0


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> int:
    args = build_parser(modules).parse_args(argv)
    with (
        create_local_session(args.local)
        if args.local
        else create_cluster_session(args.command)
    ) as spark:
        return run(spark, args)
