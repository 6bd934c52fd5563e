"""Discovery of the built-in queries."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from patronlens import queries

Query = Callable[..., DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the queries from every sub-package, keyed by name."""
    registry = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module_info.ispkg:
            registry |= get_module_queries(importlib.import_module(module_info.name))
    return registry


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``module``, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
