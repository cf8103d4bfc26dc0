"""Job discovery. A job is a function that takes ``(spark, input_dir, …)`` and returns a DataFrame."""

from __future__ import annotations

import functools
import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

HUB_PACKAGES = (
    "delivery",
    "feeds",
    "plans",
    "quality",
    "reports",
    "sources",
    "streaming",
)
_JOB_SIGNATURE_PREFIX = ["spark", "input_dir"]


@functools.cache
def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in `HUB_PACKAGES`, keyed by name and ordered by defining module."""
    jobs = {}
    packages = [importlib.import_module(f"estatehub.{name}") for name in HUB_PACKAGES]
    for module_info in (
        m for p in packages for m in pkgutil.iter_modules(p.__path__, f"{p.__name__}.")
    ):
        for name, member in vars(importlib.import_module(module_info.name)).items():
            if inspect.isfunction(member) and member.__module__ == module_info.name:
                has_job_signature = (
                    list(inspect.signature(member).parameters)[:2]
                    == _JOB_SIGNATURE_PREFIX
                )
                if (
                    has_job_signature
                    and member.__annotations__["return"] == "DataFrame"
                ):
                    jobs[name] = member
    return jobs
