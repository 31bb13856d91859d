"""Command-line interface with one subcommand per job and one argument per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from types import NoneType, UnionType
from typing import get_args, get_origin

from waymeter.jobs import JOBS
from waymeter.session import build_session

_HELP = {
    "source": "folder with the input tables",
    "output": "table folder; by default a new one under spark.checkpoint.dir",
    "inbox": "folder in which new files arrive; by default the stored table is replayed",
    "interval_s": "keep running, and look for work at this interval",
    "tables": "table folder",
    "dump": "folder with routes.csv and activities.csv",
    "as_of": "the time of the run; by default now",
}


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    options = vars((parser or build_parser()).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("waymeter").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show()


def build_parser(
    jobs: Sequence[Callable] = JOBS,
    program: str = "waymeter",
    purpose: str = "Route coverage from GPS activities.",
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(program, description=purpose)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in jobs:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--result", help="write the result here as Parquet, instead of showing it"
        )
    return parser


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name, arg_type = parameter.name, parameter.annotation
    if parameter.default is parameter.empty:
        subparser.add_argument(name, help=_HELP.get(name, "").partition(";")[0])
        return
    default = datetime.now(UTC) if name == "as_of" else parameter.default
    kwargs = {"default": default, "help": _HELP.get(name, "default: %(default)s")}
    if isinstance(arg_type, UnionType):
        arg_type = next(
            member for member in get_args(arg_type) if member is not NoneType
        )
    if get_origin(arg_type) in (list, tuple):
        kwargs |= {"nargs": "+", "type": get_args(arg_type)[0]}
    elif arg_type is bool:
        kwargs["action"] = "store_true"
    else:
        kwargs["type"] = datetime.fromisoformat if arg_type is datetime else arg_type
    subparser.add_argument(f"--{name.replace('_', '-')}", **kwargs)
