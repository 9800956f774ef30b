"""Registry of queries by name, used by the CLI and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from forecourt.queries import (
    dimensions,
    fact,
    landing,
    matching,
    models,
    reports,
    runs,
    silver,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (
        landing,
        silver,
        dimensions,
        fact,
        runs,
        reports,
        streams,
        matching,
        models,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
"""All public functions defined in the query modules, in pipeline order."""
