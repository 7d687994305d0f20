"""Look up queries and their reference SQL by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame

from vendaval.queries import (
    audits,
    feeds,
    history,
    loads,
    predictions,
    reports,
    staging,
    streams,
)

QueryFn = Callable[..., DataFrame]


def get_all_queries() -> dict[str, QueryFn]:
    """Return all public functions whose first parameters are ``spark`` and ``folder``, keyed by name in topic order."""
    return {
        name: member
        for module in (
            feeds,
            staging,
            loads,
            history,
            reports,
            audits,
            streams,
            predictions,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "folder"]
    }


def get_reference_sql(query: QueryFn) -> str | None:
    """Return the DuckDB SQL equivalent of the query with its default arguments, or None if it has no SQL equivalent."""
    sql_module_name = f"{query.__module__}_sql"
    return (
        getattr(import_module(sql_module_name), query.__name__.upper(), None)
        if find_spec(sql_module_name)
        else None
    )
