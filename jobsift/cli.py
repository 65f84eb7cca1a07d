"""CLI that exposes ``jobsift.commands`` as subcommands, with keyword-only parameters as options."""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from jobsift.commands import COMMANDS, load_tagger
from jobsift.functions.times import as_utc
from jobsift.operators.tagging import Tagger
from jobsift.scope import ROOT_SCOPE, Scope
from jobsift.session import build_session
from jobsift.streaming.runner import StreamRun
from jobsift.vocabulary import POLL_INTERVAL


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single command. Arguments are validated before Spark starts."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    spark = build_session()
    if "gazetteer" in options:
        options["tagger"] = load_tagger(
            spark, options.pop("gazetteer"), options.pop("model")
        )
    if "namespace" in options:
        options["scope"] = Scope(options.pop("namespace"), options.pop("ancestor"))
    if "checkpoint" in options:
        options["run"] = StreamRun(options.pop("checkpoint"), options.pop("every"))
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("jobsift").setLevel(logging.INFO)
    command(spark, **options)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="jobsift", description="Mine job adverts from posts."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        text = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=text.splitlines()[0], description=text
        )
        subparser.set_defaults(command=command)
        _add_command_options(subparser, command)
    return parser


def _add_command_options(
    parser: argparse.ArgumentParser, command: Callable[..., None]
) -> None:
    for parameter in inspect.signature(command).parameters.values():
        if parameter.annotation is Scope:
            parser.add_argument("--namespace", default=ROOT_SCOPE.namespace)
            parser.add_argument(
                "--ancestor", default=ROOT_SCOPE.ancestor, help="default: %(default)s"
            )
        elif parameter.annotation is Tagger:
            tagger_group = parser.add_mutually_exclusive_group(required=True)
            tagger_group.add_argument(
                "--gazetteer", help="a Parquet table of known names"
            )
            tagger_group.add_argument("--model", help="a model that learn-tagger saved")
        elif parameter.annotation is StreamRun:
            parser.add_argument(
                "--checkpoint", required=True, help="a folder on shared storage"
            )
            parser.add_argument(
                "--every", default=POLL_INTERVAL, help="default: %(default)s"
            )
            parser.add_argument(
                "--once",
                dest="every",
                action="store_const",
                help="stop after what has landed",
            )
        elif parameter.kind is parameter.KEYWORD_ONLY:
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argument_settings(parameter),
            )


def _get_argument_settings(parameter: inspect.Parameter) -> dict:
    """Return argparse settings for a parameter of type ``T``, ``T | None`` or ``Sequence[T]``."""
    origin = typing.get_origin(parameter.annotation)
    is_wrapped = origin in (types.UnionType, Sequence)
    value_type = (
        typing.get_args(parameter.annotation)[0] if is_wrapped else parameter.annotation
    )
    converter = {datetime: _time, date: date.fromisoformat}.get(value_type, value_type)
    settings = {"type": converter, "nargs": "+" if origin is Sequence else None}
    if parameter.default is parameter.empty:
        return settings | {"required": True}
    return settings | {"default": parameter.default, "help": "default: %(default)s"}


def _time(text: str) -> datetime:
    try:
        return as_utc(text)
    except ValueError as exc:
        raise argparse.ArgumentTypeError(exc) from None
