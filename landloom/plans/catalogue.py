"""Registry of predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from landloom.plans import (
    audits,
    deliveries,
    ensemble,
    extraction,
    extraction_stages,
    grid,
    land_change,
    learning,
    projections,
    split_stages,
    splitting,
    streams,
    updates,
)

QUERY_MODULES = (
    extraction,
    splitting,
    deliveries,
    updates,
    streams,
    audits,
    projections,
    land_change,
    ensemble,
    grid,
    learning,
    extraction_stages,
    split_stages,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules by name, in definition order."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
