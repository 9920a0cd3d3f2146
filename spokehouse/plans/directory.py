"""Job discovery for the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from spokehouse.plans import (
    audits,
    corrections,
    documents,
    exports,
    governance,
    incremental,
    loading,
    network,
    predictions,
    quotas,
    reports,
    selections,
    signups,
    tables,
)

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    loading,
    exports,
    tables,
    selections,
    audits,
    reports,
    network,
    documents,
    governance,
    signups,
    quotas,
    incremental,
    corrections,
    predictions,
)


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_reference_sql(job: Job) -> str | None:
    """Return the job's DuckDB reference query, or ``None`` if it has no SQL equivalent."""
    return getattr(inspect.getmodule(job), f"{job.__name__.upper()}_SQL", None)
