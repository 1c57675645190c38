"""Ready-made queries over a folder of input tables.

Each takes a session and that folder, ``sf_dir``, and returns a DataFrame. Those that store
something also take a ``lake_dir``; without it they work in a new scratch lake. Those that
depend on the time of their run take it as ``now``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from brewlake.queries import (
    audits,
    cleaning,
    fleet,
    ingestion,
    loading,
    streams,
    training,
)

_MODULES = (ingestion, cleaning, loading, audits, fleet, training, streams)


def get_queries_by_name() -> dict[str, Callable[..., DataFrame]]:
    """Every query: the public functions of the query modules."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def accepts_parameter(query: Callable[..., DataFrame], parameter: str) -> bool:
    """Whether a query has an optional parameter, such as ``lake_dir``."""
    return parameter in inspect.signature(query).parameters
