"""Ready-made queries. Each takes a session and a data folder and returns a DataFrame.

A plan wires the folder's tables to operators or jobs with the standard parameters. Plans that
publish something write to a new folder in the shared scratch space and return what they read back
from it; call the job itself to choose the destination.

The folder ``sql`` restates most plans as DuckDB SQL, and the tests compare the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

# The day that the standard reports and the daily load run for.
RUN_DATE = date(2025, 6, 30)

PLAN_MODULES = (
    "ingestion",
    "selections",
    "data_queries",
    "exports",
    "submissions",
    "warehouse",
    "analysis",
    "oversight",
    "streams",
    "predictions",
)


def discover_plans() -> dict[str, Plan]:
    """Every plan by name: the public functions of the modules in ``AREAS``."""
    modules = [import_module(f"{__name__}.{area}") for area in PLAN_MODULES]
    return {
        name: plan
        for module in modules
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }
