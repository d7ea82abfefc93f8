"""The jobs that the command line can run by name."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """List a function that takes a session and a data folder, and returns its result as a DataFrame."""
    _JOBS[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Every batch and streaming job, by name."""
    for package_name in ("namesake.plans", "namesake.streaming"):
        for module in pkgutil.iter_modules(
            importlib.import_module(package_name).__path__
        ):
            importlib.import_module(f"{package_name}.{module.name}")
    return dict(sorted(_JOBS.items()))
