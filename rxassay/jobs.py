"""Registry of jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rxassay.plans import (
    catalog,
    columns,
    dictionary,
    intake,
    learning,
    lineage,
    loop,
    quality,
    repair,
    updates,
    workbooks,
    zones,
)
from rxassay.streaming import jobs as streams

_MODULES = (
    intake,
    catalog,
    zones,
    workbooks,
    updates,
    loop,
    lineage,
    dictionary,
    quality,
    columns,
    repair,
    learning,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
