"""Command-line interface: ``python -m meterwell --help``.

Each command maps to a function that takes the Spark session as its first parameter. Required parameters
become positional arguments, and parameters with a simple default become options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, replace
from datetime import date
from typing import get_args

from meterwell.catalog import JOBS, REPORTS, STORE_REPORTS, STREAMS
from meterwell.plans.forecasts.diagnostics import TrainingPeriod
from meterwell.session import build_session
from meterwell.sources.delimited import Dialect, write_result_csv
from meterwell.sources.store import Store
from meterwell.sources.tables import write_table
from meterwell.streaming.runner import FileStreamSource

WRITERS = {"parquet": write_table, "csv": write_result_csv}
OPTION_PARSERS = {int: int, float: float, str: str, date: date.fromisoformat}


class _SetFieldAction(argparse.Action):
    """Override the field named by ``const`` in a dataclass-valued argument."""

    def __call__(self, parser, namespace, value, option_string=None):
        setattr(
            namespace,
            self.dest,
            replace(getattr(namespace, self.dest), **{self.const: value}),
        )


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_parser().parse_args(argv))
    command = options.pop("command")
    function = options.pop("function")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("meterwell").setLevel(logging.INFO)
    spark = build_session()

    if command == "report":
        output = options.pop("output")
        writer = WRITERS[options.pop("format")]
        if output:
            writer(
                function(
                    spark, **options | _default_side_output_paths(output, options)
                ),
                output,
            )
        else:
            function(spark, **options).show(truncate=False)
    elif command == "stream":
        source = FileStreamSource(
            options.pop("inbox_dir"),
            options.pop("files_per_batch"),
            options.pop("interval"),
        )
        store = Store(spark, options.pop("store_dir"))
        function(source, store, **options).awaitTermination()
    else:
        function(spark, **options)


def _default_side_output_paths(
    output: str, options: Mapping[str, object]
) -> dict[str, str]:
    """Return defaults for unset side output paths, next to the main output (e.g. ``<output>_rejects``)."""
    unset_options = (
        name
        for name, value in options.items()
        if name.endswith("_path") and value is None
    )
    return {
        name: f"{output.rstrip('/')}_{name.removesuffix('_path')}"
        for name in unset_options
    }


def _parser() -> argparse.ArgumentParser:
    report_parent = argparse.ArgumentParser(add_help=False)
    report_parent.add_argument(
        "--output", help="folder for the result; without it the first rows are shown"
    )
    report_parent.add_argument("--format", choices=WRITERS, default="parquet")

    stream_parent = argparse.ArgumentParser(add_help=False)
    stream_parent.add_argument("inbox_dir")
    stream_parent.add_argument("store_dir")
    stream_parent.add_argument("--files-per-batch", type=int)
    stream_parent.add_argument(
        "--interval", help="keep watching at this interval, such as '5 minutes'"
    )

    parser = argparse.ArgumentParser(
        prog="meterwell", description="Consumption analytics and demand forecasts."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    report_parser = subparsers.add_parser(
        "report", help="Compute a report from the input tables."
    )
    stream_parser = subparsers.add_parser(
        "stream", help="Keep a stored table current from files that arrive in a folder."
    )
    _add_commands(
        report_parser.add_subparsers(required=True, metavar="name"),
        REPORTS | STORE_REPORTS,
        report_parent,
    )
    _add_commands(
        stream_parser.add_subparsers(required=True, metavar="name"),
        STREAMS,
        stream_parent,
    )
    _add_commands(subparsers, JOBS)
    return parser


def _add_commands(
    subparsers, functions: Mapping[str, Callable], *parents: argparse.ArgumentParser
) -> None:
    for name, function in functions.items():
        description = inspect.getdoc(function).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        parser = subparsers.add_parser(
            name, parents=parents, help=summary, description=description
        )
        parser.set_defaults(function=function)
        for parameter in inspect.signature(function).parameters.values():
            if parameter.name not in ("spark", "inbox", "store"):
                _add_parameter(parser, parameter)


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name, default = parameter.name, parameter.default
    option = f"--{name.replace('_', '-')}"
    if default is parameter.empty:
        parser.add_argument(name)
    elif default is False:
        parser.add_argument(option, action="store_true")
    elif default is None:
        parser.add_argument(
            option, type=OPTION_PARSERS[get_args(parameter.annotation)[0]]
        )
    elif isinstance(default, Dialect):
        parser.add_argument(
            "--line-breaks",
            dest=name,
            action="store_const",
            const=default.with_line_breaks(),
            default=default,
            help="quoted cells may hold line breaks",
        )
    elif isinstance(default, TrainingPeriod):
        for field, value in asdict(default).items():
            parser.add_argument(
                f"--{field.replace('_', '-')}",
                dest=name,
                action=_SetFieldAction,
                const=field,
                metavar=field.upper(),
                type=OPTION_PARSERS[type(value)],
                default=default,
                help=f"default: {value}",
            )
    elif type(default) in OPTION_PARSERS:
        parser.add_argument(
            option,
            type=OPTION_PARSERS[type(default)],
            default=default,
            help=f"default: {default}",
        )
