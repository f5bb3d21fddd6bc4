"""Discovery of report functions and their equivalent SQL queries."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

from creditloom import plans

Report = Callable[..., DataFrame]


def reports() -> dict[str, Report]:
    """Return this package's public functions that require only ``spark`` and ``data_dir``, keyed by name."""
    reports_by_name = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in vars(import_module(module.name)).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.name
                and not name.startswith("_")
            ):
                parameters = inspect.signature(function).parameters.values()
                if [
                    param.name for param in parameters if param.default is param.empty
                ] == ["spark", "data_dir"]:
                    reports_by_name[name] = function
    return reports_by_name


def sql_for(report: Report) -> str | None:
    """Return the report's equivalent DuckDB query, if any. It expects views named after the source tables."""
    path = Path(inspect.getfile(report)).with_name(f"{report.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
