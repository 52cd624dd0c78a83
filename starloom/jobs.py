"""All jobs that run on a data directory: `job(spark, data_dir)` returns its result as a DataFrame.

Jobs that write tables also accept a `target` warehouse. If it is omitted, they do a trial run in
the shared scratch directory.
"""

from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from starloom.registry import JOBS

PACKAGES = "audits incremental learning matching models plans quality reports sources streaming"


def _list_job_names() -> list[str]:
    for package in (import_module(f"starloom.{name}") for name in PACKAGES.split()):
        for module in iter_modules(package.__path__, f"{package.__name__}."):
            import_module(module.name)
    return sorted(JOBS)


def __getattr__(name: str) -> Callable:
    if name not in JOBS:
        raise AttributeError(f"no such job: {name}")
    return JOBS[name]


__all__ = _list_job_names()
