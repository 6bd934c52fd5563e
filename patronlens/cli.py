"""Command-line interface with one subcommand per built-in query, exposing its keyword parameters as options."""

import argparse
import inspect
import logging
import re
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta

from patronlens.functions.times import to_naive_utc
from patronlens.plans.runs import logger
from patronlens.queries.catalog import Query, all_queries
from patronlens.session import build_session

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def moment(text: str) -> datetime:
    """Parse an ISO-8601 timestamp or ``now``. Timestamps without an offset are treated as UTC."""
    return to_naive_utc(
        datetime.now(UTC).replace(microsecond=0)
        if text == "now"
        else datetime.fromisoformat(text)
    )


def duration(text: str) -> timedelta:
    """Parse a duration in seconds, minutes, hours or days, such as ``10m``."""
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if not match:
        raise ValueError(text)
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


# argparse settings by parameter type. Other types, such as rules, are only available through the Python API.
_OPTION_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    bool: {"action": argparse.BooleanOptionalAction},
    datetime: {"type": moment, "metavar": "ISO_TIME|now"},
    timedelta: {"type": duration, "metavar": "N{s,m,h,d}"},
    Sequence[str]: {"nargs": "+"},
    Sequence[int]: {"type": int, "nargs": "+"},
}

# The query defaults for these options only suit the sample data and must not be used in scheduled runs.
_OPTION_OVERRIDES = {
    "as_of": {"default": "now"},
    "signing_key": {"required": True, "help": "the key that webhooks are signed with"},
    "search": {"default": ""},
}


def build_parser(queries: Mapping[str, Query] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="patronlens",
        description="Run one query or job on Spark.",
        epilog="An argument @FILE stands for the lines of FILE, which keeps a signing key off the command line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in (queries or all_queries()).items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query, where=None)
        subparser.add_argument("data_dir", help="the warehouse folder to read")
        for parameter in _get_query_options(query):
            flag = f"--{parameter.name.replace('_', '-')}"
            kwargs = _OPTION_KWARGS_BY_TYPE[
                parameter.annotation
            ] | _OPTION_OVERRIDES.get(parameter.name, {})
            subparser.add_argument(
                flag,
                **{
                    "default": parameter.default,
                    "help": "default: %(default)s",
                    **kwargs,
                },
            )
        # Omit --where for jobs that write output: it would appear to limit the job but only filter the displayed rows.
        if "output" not in inspect.signature(query).parameters:
            subparser.add_argument(
                "--where",
                metavar="SQL",
                help="keep only matching rows, such as one customer's",
            )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print if not saving",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, queries: Mapping[str, Query] | None = None
) -> None:
    """Run one of ``queries`` (the customer-engagement queries by default) and print or save its result."""
    options = build_parser(queries).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    parameters = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_query_options(options.query)
    }
    if "as_of" in parameters:
        logger.info(
            "running with --as-of %s; give the same to continue after a failure",
            options.as_of.isoformat(),
        )
    result_df = options.query(build_session(), options.data_dir, **parameters)
    if options.where:
        result_df = result_df.filter(options.where)
    if options.save:
        result_df.write.parquet(options.save)
    elif options.show:
        result_df.show(options.show, truncate=False)


def _get_query_options(query: Query) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(query).parameters.values()
        if parameter.kind is parameter.KEYWORD_ONLY
        and parameter.annotation in _OPTION_KWARGS_BY_TYPE
    ]
