"""Catalog of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from patientfold.plans import (
    addresses,
    identities,
    incremental,
    matching,
    publishing,
    quality,
    registry,
    research,
)
from patientfold.streaming import catch_up

JOB_MODULES = (
    registry,
    incremental,
    quality,
    identities,
    addresses,
    research,
    publishing,
    matching,
    catch_up,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
