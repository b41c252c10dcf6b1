"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from dockpulse.plans import (
    availability,
    batch,
    collector,
    dashboard,
    geography,
    learning,
    quality,
    streams,
    upkeep,
)

_MODULES = (
    collector,
    batch,
    upkeep,
    streams,
    dashboard,
    quality,
    availability,
    geography,
    learning,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in _MODULES
    for name, plan in inspect.getmembers(module, inspect.isfunction)
    if plan.__module__ == module.__name__ and not name.startswith("_")
}
