"""Query discovery across all packages."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "jobs",
    "operators",
    "definitions",
    "sources",
    "quality",
    "vocabulary",
    "reports",
    "maintenance",
    "streaming",
    "sketches",
    "models",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public `queries` functions by name. Each takes a session and a data folder."""
    return {
        name: function
        for module in (
            import_module(f"casemill.{package}.queries") for package in PACKAGES
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
