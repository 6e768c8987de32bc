"""Registry of named jobs: queries over a data directory and commands over files."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

type Query = Callable[[SparkSession, str], DataFrame]
type Command = Callable[..., DataFrame]

_queries: dict[str, Query] = {}
_commands: dict[str, Command] = {}


def query(function: Query) -> Query:
    """Register a function taking ``(spark, data_dir)`` as a query under its own name."""
    _queries[function.__name__] = function
    return function


def command(function: Command) -> Command:
    """Register a function taking ``spark``, paths and options as a CLI command."""
    _commands[function.__name__] = function
    return function


def all_queries() -> dict[str, Query]:
    """Return all registered queries, keyed and sorted by name."""
    _import_jobs()
    return dict(sorted(_queries.items()))


def all_commands() -> dict[str, Command]:
    """Return all registered commands, keyed and sorted by name."""
    _import_jobs()
    return dict(sorted(_commands.items()))


def _import_jobs() -> None:
    for package in ("tallyfit.plans", "tallyfit.streaming"):
        for module in pkgutil.iter_modules(importlib.import_module(package).__path__):
            importlib.import_module(f"{package}.{module.name}")
