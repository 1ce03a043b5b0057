"""Command-line interface: `python -m casetally <job> --source <folder> [options]`.

Options are generated from each job's keyword arguments, keeping the CLI and Python API in sync.
"""

import argparse
import dataclasses
import inspect
import types
import typing
from collections.abc import Iterator, Sequence
from datetime import date, datetime

from casetally.catalog import JOBS, Job
from casetally.session import build_session
from casetally.sources.period import PER_RUN
from casetally.sources.tables import TABLE_NAMES, resolve_locations
from casetally.sources.workspace import scratch_tables

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}
_WRITE_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {},
    # Spreadsheet-compatible CSV: doubled quotes, untrimmed values, files within the row limit.
    "csv": {
        "header": True,
        "maxRecordsPerFile": 1_048_575,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


def _get_keyword_only_params(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [param for param in parameters if param.kind is param.KEYWORD_ONLY]


def _iter_job_options(job: Job) -> Iterator[tuple[str, type, object]]:
    """Yield (name, type, default) for each option, expanding dataclass arguments by field."""
    for param in _get_keyword_only_params(job):
        if dataclasses.is_dataclass(param.annotation):
            for field in dataclasses.fields(param.annotation):
                yield field.name, field.type, getattr(param.default, field.name)
        else:
            yield param.name, param.annotation, param.default


def _add_option(
    parser: argparse.ArgumentParser, name: str, arg_type: type, default: object
) -> None:
    base_kwargs = {"default": default, "help": "default: %(default)s"}
    if PER_RUN in typing.get_args(arg_type):
        arg_type = typing.get_args(arg_type)[0]
        base_kwargs = {"required": True, "help": f"such as {default}"}
    if isinstance(arg_type, types.UnionType):
        arg_type = typing.get_args(arg_type)[0]
    if arg_type is bool:
        type_kwargs = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(arg_type) is Sequence:
        type_kwargs = {"type": typing.get_args(arg_type)[0], "nargs": "*"}
    else:
        type_kwargs = {"type": _PARSERS.get(arg_type, arg_type)}
    flag = "--" + name.replace("_", "-")
    parser.add_argument(flag, **base_kwargs, **type_kwargs)


def _parse_table_location(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    if name not in TABLE_NAMES or not location:
        raise argparse.ArgumentTypeError(
            f"expected NAME=LOCATION with a name in {TABLE_NAMES}"
        )
    return name, location


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    common_parser = argparse.ArgumentParser(add_help=False)
    io_group = common_parser.add_argument_group("input and output")
    io_group.add_argument(
        "--source", help="folder of <table>.parquet, or table:<catalog schema>"
    )
    io_group.add_argument(
        "--table",
        action="append",
        default=[],
        type=_parse_table_location,
        metavar="NAME=LOCATION",
        help="where one table lies, if not in the source: a path, or table:<qualified name>",
    )
    io_group.add_argument(
        "--output", help="new folder for the result; without it, a preview is shown"
    )
    io_group.add_argument("--format", choices=_WRITE_OPTIONS, default="parquet")

    parser = argparse.ArgumentParser(
        prog="casetally", description="Run a sales analytics job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        option_classes = filter(
            dataclasses.is_dataclass,
            (param.annotation for param in _get_keyword_only_params(job)),
        )
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            epilog="\n\n".join(map(inspect.getdoc, option_classes)),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for option in _iter_job_options(job):
            _add_option(subparser, *option)
    return parser


def build_job_kwargs(job: Job, args: argparse.Namespace) -> dict[str, object]:
    """Build the job's keyword arguments from the parsed command-line arguments."""
    arg_values = vars(args)

    def resolve_value(param: inspect.Parameter) -> object:
        if not dataclasses.is_dataclass(param.annotation):
            return arg_values[param.name]
        fields = dataclasses.fields(param.annotation)
        return param.annotation(
            **{field.name: arg_values[field.name] for field in fields}
        )

    return {param.name: resolve_value(param) for param in _get_keyword_only_params(job)}


@scratch_tables()
def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, write or preview its result, and remove its intermediate tables."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if not (args.source or args.table):
        parser.error("give --source, or --table for each table that the job reads")
    source = (resolve_locations(args.source) if args.source else {}) | dict(args.table)
    job = JOBS[args.job]
    try:
        job_kwargs = build_job_kwargs(job, args)
        result_df = job(build_session(f"casetally {args.job}"), source, **job_kwargs)
    except ValueError as error:
        parser.exit(2, f"{parser.prog}: {error}\n")
    if args.output:
        writer = result_df.write.format(args.format).options(
            **_WRITE_OPTIONS[args.format]
        )
        writer.save(args.output, mode="errorifexists")
    else:
        result_df.show(truncate=False)
