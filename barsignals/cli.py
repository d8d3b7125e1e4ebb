"""The command line: ``barsignals JOB DATA_FOLDER [options]``.

Every function in a package's ``queries`` module is a job, and its keyword arguments are the
job's options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from importlib import import_module

from pyspark.sql import DataFrame

from barsignals.session import build_session

JOB_PACKAGES = (
    "plans",
    "ingest",
    "market",
    "marts",
    "quality",
    "monitoring",
    "panels",
    "research",
    "models",
    "streaming",
)

_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    float: {"type": float},
    str: {"metavar": "PATH"},
    Sequence[str]: {"nargs": "+"},
    datetime: {"type": datetime.fromisoformat, "metavar": "ISO_TIME"},
    timedelta: {
        "type": lambda minutes: timedelta(minutes=float(minutes)),
        "metavar": "MINUTES",
    },
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """All jobs by name. Each takes a session, a data folder and its own options."""
    modules = [
        import_module(f"barsignals.{package}.queries") for package in JOB_PACKAGES
    ]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(arguments: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(arguments))
    job = discover_jobs()[options.pop("job")]
    folder = options.pop("folder")
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barsignals").setLevel(logging.INFO)
    result = job(build_session(), folder, **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barsignals", description="Run one job over a data folder."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument("folder", help="the folder that holds the input tables")
        command.add_argument(
            "--output",
            metavar="PATH",
            help="write the result there instead of showing it",
        )
        for option in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(command, option)
    return parser


def _add_option(command: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    form = next(
        form
        for kind, form in _ARGPARSE_KWARGS_BY_TYPE.items()
        if option.annotation in (kind, kind | None)
    )
    default = datetime.now(UTC) if option.name == "run_at" else option.default
    command.add_argument(
        "--" + option.name.replace("_", "-"),
        default=default,
        help=f"default: {default}",
        **form,
    )
