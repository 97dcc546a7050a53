"""Discovers the built-in jobs: the public functions of each subpackage's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "ingest",
    "loading",
    "streaming",
    "reports",
    "quality",
    "history",
    "mining",
    "models",
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def jobs() -> dict[str, Job]:
    """Return all jobs by name. Each takes a session and a data directory, and returns a DataFrame."""
    modules = (import_module(f"starloom.{area}.queries") for area in AREAS)
    return {
        name: job for module in modules for name, job in discover_jobs(module).items()
    }
