"""Aggregate and array expressions shared by the statistics and models."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_by_value(column: str, values: Sequence[str]) -> Column:
    """Return a map from each of ``values`` to its row count in ``column``."""
    entries = (f"{value!r}, count_if({column} = {value!r})" for value in values)
    return F.expr(f"map({', '.join(entries)})")


def is_constant(value: Column | str) -> Column:
    """Return whether all values in a group are equal; a computed variance is rarely exactly 0."""
    return F.min(value) == F.max(value)


def sample_deviation(value: Column | str) -> Column:
    """Return the sample standard deviation: null for one value, exactly 0 for equal values."""
    return F.when(is_constant(value) & (F.count(value) > 1), 0.0).otherwise(
        F.stddev_samp(value)
    )


def array_sum(values: Column | str, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to each array element and sum the results in double precision."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + func(x))


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often it is used."""
    return F.transform(F.array(value), body)[0]


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` to the range ``[low, high]``."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
