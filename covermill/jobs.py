"""Job discovery: each ``run_NAME`` function in ``plans`` and ``streaming`` becomes job NAME."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from covermill import plans, streaming

Job = Callable[..., DataFrame]

_PREFIX = "run_"


def all_jobs() -> dict[str, Job]:
    """Return all jobs by name. Each requires only a session and an input location."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if name.startswith(_PREFIX) and function.__module__ == module_info.name:
                    jobs[name.removeprefix(_PREFIX)] = function
    return jobs
