"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from namepoll.plans import (
    audits,
    history,
    late_traffic,
    lists,
    manipulation,
    method,
    models,
    preparation,
    profiles,
    publishing,
    release,
    voting,
)
from namepoll.streaming import monitors
from namepoll.streaming import preparation as live_preparation
from namepoll.streaming import release as live_release

Job = Callable[..., DataFrame]

_MODULES = (
    release,
    publishing,
    voting,
    preparation,
    late_traffic,
    audits,
    profiles,
    lists,
    method,
    history,
    manipulation,
    models,
    live_preparation,
    monitors,
    live_release,
)


def _discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return public functions defined in the module that require only `spark` and `data_dir`."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        parameters = inspect.signature(function).parameters.values()
        required = [param.name for param in parameters if param.default is param.empty]
        is_public = function.__module__ == module.__name__ and not name.startswith("_")
        if is_public and required == ["spark", "data_dir"]:
            jobs[name] = function
    return jobs


JOBS = {
    name: job for module in _MODULES for name, job in _discover_jobs(module).items()
}
