"""Plan discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wordtide.plans import (
    auditing,
    estimates,
    lengths,
    live_top_words,
    models,
    publishing,
    reading,
    running,
    stored_top_words,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    reading,
    publishing,
    live_top_words,
    running,
    stored_top_words,
    lengths,
    estimates,
    models,
    auditing,
)


def all_plans() -> dict[str, Plan]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_plan_sql(plan: Plan) -> str | None:
    """Return the DuckDB reference query for a plan's exact result, or ``None`` if there is none."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)
