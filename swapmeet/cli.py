"""Command line: `python -m swapmeet JOB DATA_DIR`. Without arguments it lists the jobs.

A job is a function `run_<job>(spark, data_dir, ...)`. Its docstring is used as help text and each
additional parameter becomes an option.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from swapmeet import plans, streaming
from swapmeet.session import build_session
from swapmeet.sources.csv_files import write_csv

Job = Callable[..., DataFrame]

JOB_PACKAGES = (plans, streaming)

# argparse overrides for options that behave differently from the corresponding job parameters.
OPTION_OVERRIDES = {
    "work_dir": {"required": True, "help": "where the job writes; reuse it to resume"},
    "as_of": {"default": date.today(), "help": "default: today"},
}


def find_jobs(packages: Sequence[ModuleType] = JOB_PACKAGES) -> dict[str, Job]:
    """Return all jobs found in the packages, keyed by job name."""
    jobs = {}
    for package in packages:
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if name.startswith("run_"):
                    jobs[name.removeprefix("run_")] = member
    return jobs


def build_parser(
    packages: Sequence[ModuleType] = JOB_PACKAGES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="swapmeet", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB")
    for name, job in sorted(find_jobs(packages).items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[ModuleType] = JOB_PACKAGES
) -> None:
    parser = build_parser(packages)
    options = vars(parser.parse_args(argv))
    if not options:
        parser.print_help()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    job = options.pop("job")
    output_path = options.pop("output")
    file_format = options.pop("format")
    spark = build_session(settings=dict(options.pop("conf")))
    result_df = job(spark, **options)
    if not output_path:
        result_df.show(truncate=40)
    elif file_format == "csv":
        write_csv(result_df, output_path)
    else:
        result_df.write.format(file_format).save(output_path)


def setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", maxsplit=1)
    return key, value


def duration(text: str) -> timedelta:
    """Parse a duration in H:MM:SS format."""
    hours, minutes, seconds = map(float, text.split(":"))
    return timedelta(hours=hours, minutes=minutes, seconds=seconds)


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    parser.add_argument("data_dir", help="the folder that holds the tables")
    parser.add_argument(
        "--output", help="a new folder for the result; else the first rows show"
    )
    parser.add_argument(
        "--format", choices=("parquet", "orc", "csv"), default="parquet"
    )
    parser.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    _spark, _data_dir, *parameters = inspect.signature(
        job, eval_str=True
    ).parameters.values()
    for parameter in parameters:
        param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        option_kwargs = {
            "type": {date: date.fromisoformat, timedelta: duration}.get(
                param_type, param_type
            ),
            "default": parameter.default,
            "help": None if parameter.default is None else "default: %(default)s",
            **OPTION_OVERRIDES.get(parameter.name, {}),
        }
        parser.add_argument(f"--{parameter.name.replace('_', '-')}", **option_kwargs)
