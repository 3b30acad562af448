"""Registry of service desk jobs."""

import inspect
from collections.abc import Callable

from everwas.servicedesk import (
    landing,
    loading,
    marts,
    merging,
    monitoring,
    reading,
    streams,
    upkeep,
)

JOB_MODULES = (landing, merging, loading, streams, reading, marts, upkeep, monitoring)


def discover_jobs() -> dict[str, Callable]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
