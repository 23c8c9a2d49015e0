"""Command-line interface: `python -m scrimlake JOB FOLDER [options]`."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from types import UnionType
from typing import Any, get_args, get_origin

from scrimlake.jobs import JOBS
from scrimlake.session import build_session
from scrimlake.sources.formats import write_files


def _get_argument_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    """Derive the `add_argument` kwargs for an optional job parameter from its type annotation."""
    param_type = parameter.annotation
    param_type = (
        get_args(param_type)[0] if isinstance(param_type, UnionType) else param_type
    )
    kwargs_by_type = {
        bool: {"action": "store_true"},
        date: {"type": date.fromisoformat},
        Sequence: {"nargs": "+"},
        Mapping: {"type": json.loads, "metavar": "JSON"},
    }
    help_kwargs = (
        {} if parameter.default in (None, False) else {"help": "default: %(default)s"}
    )
    return (
        kwargs_by_type.get(get_origin(param_type) or param_type, {"type": param_type})
        | {"default": parameter.default}
        | help_kwargs
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="scrimlake", description="Run one job, and show or write its result."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _, dir_param, *optional_params = inspect.signature(job).parameters.values()
        subparser.add_argument(dir_param.name)
        for param in optional_params:
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}", **_get_argument_kwargs(param)
            )
        subparser.add_argument(
            "--output",
            help="a new folder for the result; without it the first rows are shown",
        )
        subparser.add_argument(
            "--format", choices=("parquet", "json", "csv"), default="parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("scrimlake").setLevel(logging.INFO)
    job_name, output_dir, file_format = (
        options.pop(name) for name in ("job", "output", "format")
    )
    result = JOBS[job_name](build_session(), **options)
    if output_dir:
        write_files(result, output_dir, file_format)
    else:
        result.show(truncate=False)
