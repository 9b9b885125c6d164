"""Discovery of the jobs and reports that can be run on a directory of input tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from civiclake import analytics, jobs, models, quality, streaming

Report = Callable[[SparkSession, str], DataFrame]


def discover_reports() -> dict[str, Report]:
    """Return the public functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    reports = {}
    for package in (jobs, quality, analytics, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, prefix=f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_definition and inspect.getfullargspec(function).args[
                    :2
                ] == ["spark", "data_dir"]:
                    reports[name] = function
    return reports
