"""Job discovery for the CLI and schedulers."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallywatch import plans, streaming

_JOB_PARAMETERS = ["spark", "data_dir", "settings"]


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``plans`` and ``streaming`` with a job signature, by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                is_public_fn = inspect.isfunction(member) and not name.startswith("_")
                if (
                    is_public_fn
                    and list(inspect.signature(member).parameters) == _JOB_PARAMETERS
                ):
                    jobs[name] = member
    return jobs
