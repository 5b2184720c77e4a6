"""Column expressions for sensor messages."""

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ERROR = "ERROR"
WARNING = "WARNING"
LEVELS = (ERROR, WARNING)
METRICS = ("temperature", "vibration")


def is_error() -> Column:
    """Return whether the message reports a failure."""
    return F.col("type_msg") == ERROR


def is_warning() -> Column:
    """Return whether the message is a warning."""
    return F.col("type_msg") == WARNING


def has_known_level() -> Column:
    """Return whether the level is in ``LEVELS``. Matching is case- and whitespace-sensitive."""
    return F.col("type_msg").isin(*LEVELS)


def is_finite(*columns: str) -> Column:
    """Return whether none of the columns is NaN or infinite. Spark orders NaN above infinity."""
    return reduce(operator.and_, (F.abs(column) < math.inf for column in columns))


def message_id() -> Column:
    """Build the message key from the timestamp and sensor ID, e.g. ``2025-03-09T07:41:05_12``."""
    iso_time = F.replace(F.col("ts_utc").cast("string"), F.lit(" "), F.lit("T"))
    return F.concat(iso_time, F.lit("_"), F.col("sensor_id").cast("string"))
