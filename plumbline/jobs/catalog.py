"""Registry of built-in jobs: every public function in a job module, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from plumbline.jobs import (
    audits,
    comparisons,
    completeness,
    duplicates,
    learned,
    nulls,
    outliers,
    ranges,
    results,
    rules,
    streams,
    waves,
)

_CHECKS = (ranges, waves, nulls, outliers, duplicates, completeness, comparisons)
_WORKFLOWS = (rules, audits, results, streams, learned)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (*_CHECKS, *_WORKFLOWS)
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}


def get_job_description(job_name: str) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(JOBS[job_name]).partition("\n")[0]


def takes(job_name: str, param_name: str) -> bool:
    """Return whether the job accepts the given parameter, such as ``store``."""
    return param_name in inspect.signature(JOBS[job_name]).parameters
