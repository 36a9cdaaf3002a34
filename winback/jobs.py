"""Registry of runnable jobs.

A job is a public function ``(spark, data_dir, *, options...)`` that returns a DataFrame. Any job
defined in one of ``MODULES`` is automatically registered as a command.
"""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from winback.plans import (
    churn,
    churn_models,
    evaluation,
    extract,
    incremental,
    intervals,
    marketing,
    merchandising,
    quality,
    retention,
    value,
    warehouse,
)
from winback.streaming import customers as customer_streams
from winback.streaming import quality as quality_streams
from winback.streaming import views as view_streams

Job = Callable[..., DataFrame]

MODULES = (
    warehouse,
    incremental,
    quality,
    extract,
    churn,
    churn_models,
    evaluation,
    value,
    marketing,
    intervals,
    retention,
    merchandising,
    view_streams,
    customer_streams,
    quality_streams,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in a module, keyed by name in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = {name: job for module in MODULES for name, job in discover_jobs(module).items()}
