"""Query registry: the public functions of each package's ``queries`` module, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from faultlake.analytics import queries as analytics
from faultlake.models import queries as models
from faultlake.plans import queries as plans
from faultlake.quality import queries as quality
from faultlake.sources import queries as sources
from faultlake.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (sources, plans, quality, analytics, models, streaming)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def describe_query(name: str) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(QUERIES[name]).splitlines()[0]
