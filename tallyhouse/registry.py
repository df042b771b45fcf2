"""The named queries: every public function of a package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from importlib import import_module
from typing import get_type_hints

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

QUERY_PACKAGES = (
    "sources",
    "ingest",
    "plans",
    "quality",
    "core",
    "history",
    "marts",
    "streaming",
    "models",
)

# How the text for a query's option is read, by the option's declared type.
_OPTION_PARSERS = {
    int: int,
    str: str,
    str | None: str,
    date: date.fromisoformat,
    date | None: date.fromisoformat,
    Sequence[date]: lambda text: [date.fromisoformat(day) for day in text.split(",")],
}


def discover_queries(packages: Sequence[str] = QUERY_PACKAGES) -> dict[str, Query]:
    """The queries by name. Each takes a session and the folder that holds the tables."""
    modules = [import_module(f"tallyhouse.{package}.queries") for package in packages]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_option_parsers(query: Query) -> dict[str, Callable[[str], object]]:
    """The query's optional parameters that can be given as text, each with its reader."""
    kinds = get_type_hints(query)
    _, _, *optional = inspect.signature(query).parameters
    return {
        name: _OPTION_PARSERS[kinds[name]]
        for name in optional
        if kinds[name] in _OPTION_PARSERS
    }


def parse_options(query: Query, texts: Mapping[str, str]) -> dict[str, object]:
    """Keyword arguments for a query from their text."""
    readers = get_option_parsers(query)
    if unknown := sorted(texts.keys() - readers.keys()):
        raise ValueError(
            f"{query.__name__} has no option {unknown[0]}; it has {', '.join(readers) or 'none'}"
        )
    return {name: readers[name](text) for name, text in texts.items()}
