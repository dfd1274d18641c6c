"""Job discovery. A job is a public function that takes ``(spark, data_dir, ...)`` and returns a DataFrame."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

type Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "plans",
    "bronze",
    "silver",
    "gold",
    "reports",
    "audits",
    "streaming",
    "network",
    "learning",
)


@cache
def all_jobs() -> dict[str, Job]:
    """Return all jobs in the library keyed by name, in package order."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name))
            jobs |= {
                name: member
                for name, member in members.items()
                if _is_job(member, module_info.name)
            }
    return jobs


def _is_job(member: object, module_name: str) -> bool:
    if (
        not inspect.isfunction(member)
        or member.__module__ != module_name
        or member.__name__.startswith("_")
    ):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )
