"""Report discovery. A report is a public function that takes ``(spark, data_dir)`` and returns a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from mastgrid import jobs, plans


def discover_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return all reports in the ``plans`` and ``jobs`` packages, keyed by function name."""
    reports = {}
    for package in (plans, jobs):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_definition and list(
                    inspect.signature(function).parameters
                )[:2] == ["spark", "data_dir"]:
                    reports[name] = function
    return dict(sorted(reports.items()))
