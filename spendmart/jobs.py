"""Batch job discovery for the CLI and schedulers."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from spendmart import models, plans


def discover_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the batch jobs, keyed by name.

    A job is a public function in ``plans`` or ``models`` whose first two parameters are ``spark`` and ``source``.
    """
    jobs = {}
    for package in (plans, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, func in vars(module).items():
                is_module_function = (
                    inspect.isfunction(func) and func.__module__ == module.__name__
                )
                if (
                    is_module_function
                    and not name.startswith("_")
                    and _parameter_names(func)[:2] == ["spark", "source"]
                ):
                    jobs[name] = func
    return jobs


def _parameter_names(func: Callable) -> list[str]:
    return list(inspect.signature(func).parameters)
