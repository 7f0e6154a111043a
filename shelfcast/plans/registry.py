"""Job registry for the CLI and schedulers."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfcast import plans

Job = Callable[..., DataFrame]


def get_jobs_by_area() -> dict[str, dict[str, Job]]:
    """Discover the public functions with signature ``(spark, data, ...)`` in each area's ``jobs`` module."""
    jobs_by_area = {}
    for area in pkgutil.iter_modules(plans.__path__):
        if area.ispkg:
            module = importlib.import_module(f"{plans.__name__}.{area.name}.jobs")
            jobs_by_area[area.name] = {
                name: job
                for name, job in vars(module).items()
                if _is_job(job, module.__name__)
            }
    return jobs_by_area


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: job for jobs in get_jobs_by_area().values() for name, job in jobs.items()
    }


def _is_job(candidate: object, module_name: str) -> bool:
    return (
        inspect.isfunction(candidate)
        and candidate.__module__ == module_name
        and not candidate.__name__.startswith("_")
        and list(inspect.signature(candidate).parameters)[:2] == ["spark", "data"]
    )
