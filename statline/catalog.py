"""Job registry. A job is a public function in one of the `jobs` modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

JOB_MODULES = (
    "plans.quality",
    "plans.crawl",
    "plans.posts",
    "plans.engagement",
    "plans.games",
    "plans.viewership",
    "plans.valuation",
    "plans.network",
    "plans.marts",
    "streaming",
    "models",
)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job's first arguments are a session and a data directory."""
    return discover_jobs(
        *[import_module(f"statline.{package}.jobs") for package in JOB_MODULES]
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
