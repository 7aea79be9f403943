"""Job discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillsight.plans import (
    delivery,
    forecasting,
    loading,
    order_features,
    reports,
    satisfaction,
    tables,
    updating,
)

JOB_MODULES = [
    loading,
    tables,
    updating,
    reports,
    forecasting,
    order_features,
    delivery,
    satisfaction,
]


def _is_job_function(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        signature.return_annotation == "DataFrame"
        and required[0] == "spark"
        and required[2:] in ([], ["output"])
    )


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public functions that take a session and a source folder and return a DataFrame."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_") and _is_job_function(function)
    }


def accepts_output(job: Callable[..., DataFrame]) -> bool:
    """Return whether a job accepts an ``output`` folder to write its results to."""
    return "output" in inspect.signature(job).parameters
