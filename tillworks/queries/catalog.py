"""Registry of all runnable queries, keyed by function name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tillworks.queries import (
    audits,
    bronze,
    changes,
    gold,
    predictions,
    refreshes,
    reports,
    silver,
    streams,
)

Query = Callable[..., DataFrame]


def _get_public_functions(module: ModuleType) -> dict[str, Query]:
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES: dict[str, Query] = {
    name: query
    for module in (
        refreshes,
        bronze,
        silver,
        gold,
        audits,
        changes,
        streams,
        reports,
        predictions,
    )
    for name, query in _get_public_functions(module).items()
}
