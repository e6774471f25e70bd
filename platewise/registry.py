"""Discovery of the library's entry points by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_ENTRY_POINT_PACKAGES = (
    "platewise.plans",
    "platewise.jobs",
    "platewise.streaming",
    "platewise.models",
)


def discover_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query, job, stream and model functions that require only ``(spark, input_dir)``, by name."""
    entry_points = {}
    for package in map(importlib.import_module, _ENTRY_POINT_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = vars(importlib.import_module(module.name))
            entry_points.update(
                {
                    name: value
                    for name, value in members.items()
                    if _is_entry_point(value, module.name)
                }
            )
    return entry_points


def _is_entry_point(value: object, module_name: str) -> bool:
    if (
        not inspect.isfunction(value)
        or value.__module__ != module_name
        or value.__name__.startswith("_")
    ):
        return False
    parameters = inspect.signature(value).parameters.values()
    return [param.name for param in parameters if param.default is param.empty] == [
        "spark",
        "input_dir",
    ]
