"""Job registry used by the CLI to look up jobs by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from labourtide import jobs, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``jobs`` and ``streaming`` whose first parameters are ``spark`` and ``source``."""
    jobs_by_name = {}
    for package in (jobs, streaming):
        for module_info in iter_modules(package.__path__, f"{package.__name__}."):
            for name, member in vars(import_module(module_info.name)).items():
                is_module_function = (
                    inspect.isfunction(member) and member.__module__ == module_info.name
                )
                if (
                    is_module_function
                    and not name.startswith("_")
                    and parameters(member)[:2] == ["spark", "source"]
                ):
                    jobs_by_name[name] = member
    return jobs_by_name


def parameters(job: Callable) -> list[str]:
    """Return a job's parameter names."""
    return list(inspect.signature(job).parameters)
