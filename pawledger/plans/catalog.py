"""Plan discovery for lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from pawledger import plans


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the package's public functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    modules = (
        importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(plans.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
