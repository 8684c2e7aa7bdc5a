"""Discovery of the named queries and their reference SQL."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from importlib import import_module
from importlib.util import find_spec
from types import ModuleType

from pyspark.sql import DataFrame

from forecourt.plans import (
    audits,
    examples,
    history,
    layers,
    loads,
    maps,
    models,
    raw,
    reports,
    streams,
)

QUERY_MODULES = (loads, streams, raw, layers, audits, reports, history, maps, models)


def discover_queries(
    modules: Iterable[ModuleType] = QUERY_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_runnable_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all named queries, substituting examples for those that need extra arguments."""
    return discover_queries([*QUERY_MODULES, examples])


def get_reference_sql() -> dict[str, str]:
    """Return the DuckDB reference SQL by query name, omitting queries that have none.

    Each statement is looked up by uppercased query name in the companion ``*_sql`` module.
    """
    statements = {
        name: getattr(import_module(f"{query.__module__}_sql"), name.upper(), None)
        for name, query in get_runnable_queries().items()
        if find_spec(f"{query.__module__}_sql")
    }
    return {name: sql for name, sql in statements.items() if sql}
