"""Discover all jobs and expose them by name. Importing a module registers its `@job`-decorated functions."""

import pkgutil
from importlib import import_module
from types import MappingProxyType

from scrimlake.registry import JOB_REGISTRY

_PACKAGES = (
    "plans",
    "extract",
    "crawl",
    "staging",
    "warehouse",
    "quality",
    "datasets",
    "analytics",
    "models",
    "streaming",
)


def _discover_jobs() -> MappingProxyType:
    for name in _PACKAGES:
        package = import_module(f"scrimlake.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            import_module(module.name)
    return MappingProxyType(dict(sorted(JOB_REGISTRY.items())))


JOBS = _discover_jobs()
