"""Discover built-in queries by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from visitloom import queries


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `visitloom.queries`, keyed by name, excluding `*_sql` modules."""
    module_infos = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    module_names = [
        module.name for module in module_infos if not module.name.endswith("_sql")
    ]
    return {
        name: function
        for module_name in module_names
        for name, function in inspect.getmembers(
            importlib.import_module(module_name), inspect.isfunction
        )
        if function.__module__ == module_name and not name.startswith("_")
    }
