"""Registry of jobs that can be run by name."""

from collections.abc import Callable

JOBS: dict[str, Callable] = {}


def job(function: Callable) -> Callable:
    """Register a (spark, data_dir) function as a job under its own name and return it unchanged."""
    JOBS[function.__name__] = function
    return function
