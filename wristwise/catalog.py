"""Discovery of the available queries and jobs, keyed by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from wristwise import plans, streaming

Query = Callable[..., DataFrame]


def _is_job(candidate: object) -> bool:
    if not inspect.isfunction(candidate) or candidate.__name__.startswith("_"):
        return False
    signature = inspect.signature(candidate)
    return (
        list(signature.parameters)[:1] == ["spark"]
        and signature.return_annotation == "DataFrame"
    )


def _requires_only_source(job: Query) -> bool:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "source"]


def discover_jobs() -> dict[str, Query]:
    """Find the public functions that take ``spark`` as their first argument and return a DataFrame, in module order."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(importlib.import_module(module.name), _is_job)
            jobs |= {
                name: job for name, job in members if job.__module__ == module.name
            }
    return jobs


def discover_queries() -> dict[str, Query]:
    """Find the jobs whose only required arguments are ``spark`` and ``source``."""
    return {
        name: job for name, job in discover_jobs().items() if _requires_only_source(job)
    }
