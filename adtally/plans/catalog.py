"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from adtally.plans import (
    audience,
    billing,
    ingest,
    models,
    recovery,
    report_jobs,
    report_store,
    streams,
    traffic,
)

_PLAN_MODULES = (
    report_jobs,
    recovery,
    ingest,
    billing,
    audience,
    report_store,
    traffic,
    streams,
    models,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _PLAN_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
