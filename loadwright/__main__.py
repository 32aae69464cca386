"""Run a built-in job: ``python -m loadwright <job> --data-dir <folder>``."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from typing import get_args

from loadwright import Database, build_session
from loadwright.jobs.catalog import discover_jobs

# Converters for the parameter types supported on the command line.
ARG_CONVERTERS: dict[type, Callable[[str], object]] = {
    str: str,
    int: int,
    bool: lambda text: text.lower() in ("1", "true", "yes"),
    datetime: datetime.fromisoformat,
    Database: Database.from_environment,
}


def _get_arg_converter(annotation: object) -> Callable[[str], object] | None:
    """Return the converter for a type annotation, or None if unsupported. Optional types also accept ``none``."""
    if type(None) not in get_args(annotation):
        return ARG_CONVERTERS.get(annotation)
    converter = ARG_CONVERTERS.get(get_args(annotation)[0])
    return converter and (lambda text: None if text == "none" else converter(text))


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loadwright", description="Run a warehouse job and show its result."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in sorted((jobs or discover_jobs()).items()):
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--cores",
            help="run on this machine with so many cores, not where spark-submit points",
        )
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        for parameter in inspect.signature(job).parameters.values():
            if converter := _get_arg_converter(parameter.annotation):
                flag = "--" + parameter.name.replace("_", "-")
                required = parameter.default is parameter.empty
                help_text = (
                    None
                    if required
                    else f"default: {' '.join(str(parameter.default).split())}"
                )
                subparser.add_argument(
                    flag,
                    type=converter,
                    required=required,
                    default=argparse.SUPPRESS,
                    help=help_text,
                )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    arguments = vars(build_parser(jobs).parse_args(argv))
    job, cores, output = (arguments.pop(name) for name in ("job", "cores", "output"))
    result = job(build_session(cores), **arguments)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
