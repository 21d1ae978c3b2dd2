"""Registry for looking up jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from viewlake.plans import (
    admin,
    audience,
    history,
    ingestion,
    live,
    logs,
    metadata,
    predictions,
    videos,
)

Job = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (
    ingestion,
    videos,
    logs,
    admin,
    metadata,
    history,
    live,
    audience,
    predictions,
)


def all_jobs() -> dict[str, Job]:
    """Return every public function defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and inspect.getmodule(job) is module
        and name[0] != "_"
    }
