"""Command-line interface: one subcommand per job, with an option per parameter, plus ``query``."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
import re
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta
from importlib import import_module
from pathlib import Path
from types import UnionType
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from wardlight import jobs, plans
from wardlight.functions.times import DAY, HOUR, MINUTE, SECOND, utc
from wardlight.jobs.metrics import Routes
from wardlight.logs.json_events import EventSchema
from wardlight.session import build_session
from wardlight.streaming.runner import StreamRun

_DURATION_UNITS = {"s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}


def _duration(text: str) -> timedelta:
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"expected a length such as 30s, 10m, 1h or 2d: {text!r}"
        )
    return int(match[1]) * _DURATION_UNITS[match[2]]


# Maps each parameter type to its argparse metavar and parser function.
_OPTION_PARSERS: dict[object, tuple[str, Callable[[str], object]]] = {
    str: ("TEXT", str),
    int: ("NUMBER", int),
    datetime: ("ISO_TIME", utc),
    timedelta: ("30s|10m|1h|2d", _duration),
    Sequence[str]: ("TEXT", str),
    EventSchema: (
        "FILE.json",
        lambda path: EventSchema.from_json(Path(path).read_text()),
    ),
    Routes: ("FILE.json", lambda path: Routes.from_json(Path(path).read_text())),
}


def _public_functions(
    module_names: Iterable[str],
) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module_name in module_names
        for name, function in inspect.getmembers(
            import_module(module_name), inspect.isfunction
        )
        if function.__module__ == module_name and not name.startswith("_")
    }


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    modules = pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}.")
    return _public_functions(module.name for module in modules)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all predefined queries, keyed by name."""
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return _public_functions(
        f"{module.name}.queries" for module in modules if module.ispkg
    )


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        hint = hints[name]
        param_type = get_args(hint)[0] if isinstance(hint, UnionType) else hint
        if param_type is StreamRun:
            parser.add_argument(
                "--input", required=True, help="Parquet, or kafka://servers/topic"
            )
            parser.add_argument(
                "--output", required=True, help="folder for the result tables"
            )
            parser.add_argument("--state", required=True, help="folder to resume from")
            parser.add_argument(
                "--every", help='keep running at this pace, such as "30 seconds"'
            )
            parser.add_argument(
                "--files-per-batch", type=int, help="limit of a micro-batch"
            )
        elif param_type in _OPTION_PARSERS:
            metavar, parse_value = _OPTION_PARSERS[param_type]
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=parse_value,
                metavar=metavar,
                nargs="+" if param_type == Sequence[str] else None,
                required=parameter.default is parameter.empty,
                default=parameter.default,
            )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "wardlight", description="Audit-log and metric monitoring."
    )
    parser.add_argument(
        "--show", type=int, default=20, help="result rows to print (default 20)"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in sorted(all_jobs().items()):
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        job_parser.set_defaults(job=job)
        _add_options(job_parser, job)

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a data folder."
    )
    query_parser.add_argument("name", choices=sorted(all_queries()))
    query_parser.add_argument(
        "--data", required=True, help="folder that holds <table>.parquet"
    )
    query_parser.add_argument(
        "--save", help="new folder to write the result to, as Parquet"
    )
    query_parser.set_defaults(job=_run_query)
    return parser


def _run_query(
    spark: SparkSession, name: str, data: str, save: str | None
) -> DataFrame:
    result_df = all_queries()[name](spark, data)
    if save is None:
        return result_df
    result_df.write.parquet(save)
    return spark.read.parquet(save)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and print the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wardlight").setLevel(logging.INFO)
    job = options["job"]
    parameters = inspect.signature(job).parameters
    options["spark"] = spark or build_session(f"wardlight {job.__name__}")
    if "run" in parameters:
        runner_parameters = inspect.signature(StreamRun).parameters
        options["run"] = StreamRun(
            **{name: options[name] for name in runner_parameters}
        )
    result_df = job(**{name: options[name] for name in parameters if name in options})
    if options["show"]:
        result_df.show(options["show"], truncate=60)
