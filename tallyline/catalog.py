"""Registry of the jobs that run on a directory of stored tables, keyed by job name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from tallyline import models, plans, streaming


def _discover_jobs() -> Iterator[Callable[..., DataFrame]]:
    """Yield every public function whose first two parameters are ``spark`` and ``data_dir``."""
    for package in (plans, streaming, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                is_public_definition = (
                    function.__module__ == module.name and not name.startswith("_")
                )
                if is_public_definition and list(
                    inspect.signature(function).parameters
                )[:2] == ["spark", "data_dir"]:
                    yield function


JOBS = {job.__name__: job for job in _discover_jobs()}
