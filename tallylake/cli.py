"""Command-line interface. Each command's arguments are derived from its function's signature."""

import argparse
import inspect
import logging
import re
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallylake import catalog
from tallylake.functions.clock import to_naive_utc
from tallylake.session import build_session
from tallylake.sources.files import write_files
from tallylake.sources.streams import LIVE_TRIGGER, TriggerConfig
from tallylake.streaming.runner import StreamRun

_REPORT_INTERVAL_SECONDS = 60
_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}


def duration(text: str) -> timedelta:
    """A number and a unit, such as ``10s``, ``5m`` or ``3d``."""
    match = re.fullmatch(rf"(\d+)({'|'.join(_UNITS)})", text)
    if not match:
        raise ValueError(text)
    return timedelta(**{_UNITS[match[2]]: int(match[1])})


def pace(text: str) -> TriggerConfig:
    """``live``, or ``TriggerConfig`` fields, such as ``every=1 minute,max_files=100``."""
    if text == "live":
        return LIVE_TRIGGER
    fields = _pairs(text)
    return TriggerConfig(
        fields.pop("every", None),
        **{name: int(value) for name, value in fields.items()},
    )


def numbers(text: str) -> dict[int, int]:
    """Integer key-value pairs, such as ``1=10000,2=30000``."""
    return {int(key): int(value) for key, value in _pairs(text).items()}


def utc_time(text: str) -> datetime:
    """An ISO 8601 timestamp, interpreted as UTC unless it specifies an offset."""
    return to_naive_utc(datetime.fromisoformat(text))


def _pairs(text: str) -> dict[str, str]:
    return dict(pair.split("=") for pair in text.split(","))


_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    time: time.fromisoformat,
    datetime: utc_time,
    timedelta: duration,
    TriggerConfig: pace,
    Mapping[int, int]: numbers,
}


def build_parser(
    commands: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser for ``commands``, which defaults to the catalog's jobs and queries."""
    parser = argparse.ArgumentParser(prog="tallylake")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in (commands or catalog.jobs() | catalog.queries()).items():
        doc = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(function=function, save_to=None)
        signature = inspect.signature(function)
        for parameter in list(signature.parameters.values())[1:]:
            _add_argument(subparser, parameter)
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--save-to", help="a new folder for all rows, as Parquet"
            )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    commands: Mapping[str, Callable] | None = None,
) -> None:
    arguments = vars(build_parser(commands).parse_args(argv))
    function = arguments.pop("function")
    save_to = arguments.pop("save_to")
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tallylake").setLevel(logging.INFO)
    spark = spark or build_session()
    result = function(spark, **arguments)
    if arguments.get("pace", TriggerConfig()).every:
        _monitor_streams([result] if isinstance(result, StreamRun) else result)
    elif save_to:
        print(f"{write_files(result, save_to)} rows written to {save_to}")
    elif isinstance(result, DataFrame):
        result.show(truncate=False)
    elif isinstance(result, list):
        print(*result, sep="\n")
    elif result is not None:
        print(result)


def _monitor_streams(runs: Sequence[StreamRun]) -> None:
    """Print progress until any streaming query terminates, raising if that query failed."""
    while not any(run.query.awaitTermination(_REPORT_INTERVAL_SECONDS) for run in runs):
        print(*runs, flush=True)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a CLI argument. Unparseable types, such as tables and callables, keep their defaults."""
    param_type, options = parameter.annotation, {}
    if isinstance(param_type, types.UnionType):
        param_type = typing.get_args(param_type)[0]
    if typing.get_origin(param_type) is Sequence:
        param_type = typing.get_args(param_type)[0]
        options = {"nargs": "+"}
    if param_type not in _PARSERS:
        return
    converter = _PARSERS[param_type]
    help_text = (
        inspect.getdoc(converter).replace("``", "")
        if inspect.isfunction(converter)
        else ""
    )
    if parameter.default is parameter.empty:
        parser.add_argument(
            parameter.name, type=converter, help=help_text or None, **options
        )
    else:
        options |= {
            "default": parameter.default,
            "help": f"{help_text} Default: %(default)s",
        }
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}", type=converter, **options
        )
