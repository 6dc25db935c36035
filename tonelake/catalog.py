"""Discover jobs and live views and look them up by name."""

import inspect
import pkgutil
from collections.abc import Callable, Iterator, Mapping
from datetime import date, datetime
from importlib import import_module

from pyspark.sql import DataFrame

from tonelake import plans
from tonelake.streaming import views
from tonelake.streaming.views.base import LiveView

# String parser for each supported parameter type.
_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    str: str,
    str | None: str,
}


def _public_definitions() -> Iterator[object]:
    for package in (plans, views):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, obj in vars(import_module(module_info.name)).items():
                if (
                    not name.startswith("_")
                    and getattr(obj, "__module__", None) == module_info.name
                ):
                    yield obj


def _is_job(obj: object) -> bool:
    if not inspect.isfunction(obj):
        return False
    signature = inspect.signature(obj)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_job_params and signature.return_annotation is DataFrame


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public `(spark, data_dir, ...) -> DataFrame` functions, keyed by name."""
    return {obj.__name__: obj for obj in _public_definitions() if _is_job(obj)}


def job_options(job: Callable) -> dict[str, inspect.Parameter]:
    """Return the job's optional parameters that can be parsed from strings."""
    optional_params = list(inspect.signature(job).parameters.values())[2:]
    return {
        param.name: param for param in optional_params if param.annotation in _PARSERS
    }


def parse_options(job: Callable, settings: Mapping[str, str]) -> dict[str, object]:
    """Parse string settings into job kwargs; raise `ValueError` for an invalid name or value."""
    options = job_options(job)
    if unknown := settings.keys() - options.keys():
        raise ValueError(f"{job.__name__} does not take {', '.join(sorted(unknown))}")
    return {
        name: _PARSERS[options[name].annotation](value)
        for name, value in settings.items()
    }


def all_views() -> dict[str, type[LiveView]]:
    """Return all live view classes, keyed by table name."""
    classes = filter(inspect.isclass, _public_definitions())
    return {view.name: view for view in classes if LiveView in view.__bases__}
