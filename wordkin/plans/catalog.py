"""Query discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wordkin.plans import (
    association,
    cluster_quality,
    clustering,
    corpus,
    estimates,
    rankings,
    runs,
    semantics,
    streams,
    vectors,
)

Query = Callable[..., DataFrame]

MODULES = (
    runs,
    corpus,
    association,
    rankings,
    estimates,
    semantics,
    vectors,
    clustering,
    cluster_quality,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_description(query: Query) -> str:
    return inspect.getdoc(query).splitlines()[0]


def writes_files(query: Query) -> bool:
    return "output" in inspect.signature(query).parameters


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or ``None`` if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
