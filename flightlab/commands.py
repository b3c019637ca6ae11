"""Build an argparse CLI from a class with one method per subcommand."""

import argparse
import inspect
from collections.abc import Callable
from typing import get_args

from flightlab.session import session_builder

MAX_DISPLAY_ROWS = 30


def build_command_parser(
    program: str, description: str, commands_cls: type
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per public method of ``commands_cls``.

    Required parameters become positional arguments, and parameters with defaults become options.
    """
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name in (name for name in vars(commands_cls) if not name.startswith("_")):
        method = getattr(commands_cls, name)
        help_text = summary(method)
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=help_text, description=help_text
        )
        for parameter in inspect.signature(method).parameters.values():
            if parameter.name != "self":
                _add_argument(subparser, parameter)
    return parser


def run_command(commands_cls: type, command: str, **arguments) -> None:
    """Call the command's method and show the first rows of its result, if any.

    ``commands_cls`` is instantiated with a Spark session unless the method is static.
    """
    name = command.replace("-", "_")
    is_static = isinstance(vars(commands_cls)[name], staticmethod)
    target = (
        commands_cls
        if is_static
        else commands_cls(session_builder(f"flightlab {command}").getOrCreate())
    )
    result = getattr(target, name)(**arguments)
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=40)


def summary(function: Callable) -> str:
    """Return the first line of the function's docstring."""
    return inspect.getdoc(function).splitlines()[0]


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if default is parameter.empty:
        parser.add_argument(parameter.name, type=parameter.annotation)
    elif default is None:
        parser.add_argument(option, type=get_args(parameter.annotation)[0])
    elif default is False:
        parser.add_argument(option, action="store_true")
    else:
        parser.add_argument(
            option, type=type(default), default=default, help=f"default {default}"
        )
