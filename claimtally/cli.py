"""CLI with one subcommand per job, stream and report. Options are generated from function signatures."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime
from decimal import Decimal
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from claimtally.catalog import QUERIES
from claimtally.session import build_session

_PARSERS = {
    str: str,
    int: int,
    float: float,
    Decimal: Decimal,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("claimtally").setLevel(logging.INFO)

    query = QUERIES[args.command]
    result = query(build_session(args.master), args.data_dir, **_values(query, args))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "claimtally", description="Payment ownership and agent commission."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, query in QUERIES.items():
        description = inspect.getdoc(query)
        summary = description.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(name, help=summary, description=description)
        command.add_argument(
            "data_dir", help="the input tables; a report also takes a state folder"
        )
        command.add_argument(
            "--output",
            help="a new folder for the result; by default its start is printed",
        )
        command.add_argument(
            "--master", help="the Spark master, if spark-submit does not set it"
        )
        _add_options(command, query)
    return parser


def _options(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.default is not parameter.empty
    ]


def _add_options(command: argparse.ArgumentParser, function: Callable) -> None:
    """Add an option per parameter with a default, expanding dataclasses (e.g. policies) into their fields."""
    for option in _options(function):
        flag = f"--{option.name.replace('_', '-')}"
        arg_type = option.annotation
        default = option.default
        is_optional = isinstance(arg_type, UnionType)
        if is_optional:
            (arg_type,) = set(get_args(arg_type)) - {NoneType}

        if is_dataclass(arg_type):
            _add_options(command, arg_type)
        elif option.name == "state_dir":
            command.add_argument(
                flag,
                required=True,
                help="the folder in which the jobs keep their tables",
            )
        elif option.name == "run_ts":
            now = None if is_optional else datetime.now()
            command.add_argument(
                flag,
                type=_PARSERS[arg_type],
                default=now,
                help="default: the current time",
            )
        elif arg_type is bool:
            command.add_argument(flag, action="store_true")
        elif get_origin(arg_type) is Sequence:
            parse = _PARSERS[get_args(arg_type)[0]]
            command.add_argument(
                flag, type=parse, nargs="+", default=default, help=f"default: {default}"
            )
        else:
            help_text = None if default is None else f"default: {default}"
            command.add_argument(
                flag, type=_PARSERS[arg_type], default=default, help=help_text
            )


def _values(function: Callable, args: argparse.Namespace) -> dict[str, Any]:
    return {
        option.name: (
            option.annotation(**_values(option.annotation, args))
            if is_dataclass(option.annotation)
            else getattr(args, option.name)
        )
        for option in _options(function)
    }
