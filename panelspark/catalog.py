"""Registry of runnable jobs, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from panelspark import plans
from panelspark.plans import inputs
from panelspark.streaming import jobs as streaming_jobs

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``modules`` whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all batch and streaming jobs that run on the fund tables."""
    plan_modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    batch_modules = [
        importlib.import_module(module.name)
        for module in plan_modules
        if module.name != inputs.__name__
    ]
    return discover_jobs(*batch_modules, streaming_jobs)
