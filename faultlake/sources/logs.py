"""Sensor log lines, parsed with native expressions.

A usual line, with → for a tab::

    [2025-03-09 7:41:05]→ERROR→sensor[1234]:→(temperature→88.14, vibration→1630.72)

Metrics bind by position, whatever their labels. No line can stop a job: one that cannot be read
gets a reason instead.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlake.functions.messages import METRICS, has_known_level, message_id
from faultlake.functions.text import WHITE_SPACE_PATTERN, strip
from faultlake.operators.sizing import repartition_if_small

# Why a line is refused, in the order in which the reasons are tried.
BLANK = "blank"
BAD_TIMESTAMP = "bad_timestamp"
BAD_CALENDAR = "bad_calendar"
TOO_FEW_FIELDS = "too_few_fields"
UNPARSABLE = "unparsable"
VIBRATION_ERR = "vibration_err"
UNKNOWN_LEVEL = "unknown_level"
REJECT_REASONS = (
    BLANK,
    BAD_TIMESTAMP,
    BAD_CALENDAR,
    TOO_FEW_FIELDS,
    UNPARSABLE,
    VIBRATION_ERR,
    UNKNOWN_LEVEL,
)

# The log format: the bracketed time that opens a line, the sensor number, and the token that
# ends a metric. Matching from the end, with possessive quantifiers, stays linear on long lines.
# The sign of a NaN is left out of the group because a cast would refuse it.
_TIMESTAMP_PATTERN = (
    r"\A\[(\d{4}[-/]\d{1,2}[-/]\d{1,2}(?:[ T]\d{1,2}:\d{1,2}:\d{1,2})?)\]"
)
_TIMESTAMP_MONTH_PATTERN = r"\[(\d{4}[-/]\d{1,2})"
_SENSOR_ID_PATTERN = r"\[(\d++)\]"
_NUMBER_PATTERN = r"[+-]?(?:(?:\d++(?:\.\d*+)?|\.\d++)(?:e[+-]?\d++)?|inf|infinity)|nan"
_TRAILING_NUMBER_PATTERN = rf"(?is)\A(?:.*{WHITE_SPACE_PATTERN})?(?:[+-](?=nan))?({_NUMBER_PATTERN}){WHITE_SPACE_PATTERN}*+\z"
_TRAILING_ERR_PATTERN = (
    rf"(?is)\A(?:.*{WHITE_SPACE_PATTERN})?err{WHITE_SPACE_PATTERN}*+\z"
)
_STANDARD_LINE_PATTERN = (
    _TIMESTAMP_PATTERN
    + r"\t\w++\tsensor\[\d++\]:\t\(temperature\t-?\d++\.\d++, vibration\t\d++\.\d++\)\z"
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the message columns and a ``reason`` to every row of a frame with ``raw_line``.

    ``reason`` is null for a readable line, whatever its level. A refused line keeps the values
    that could be read, so one refused for ``vibration_err`` lacks only its vibration.
    """
    line = F.col("raw_line")
    unusual = F.isnull("_cells")
    # Nearly all lines have the usual form, which needs just one match and one split. The general
    # rules then see a null and cost nothing.
    cut = repartition_if_small(lines).withColumn(
        "_cells", F.when(line.rlike(_STANDARD_LINE_PATTERN), F.split(line, "\t"))
    )
    cut = _split_fallback_line(cut, F.when(unusual, line))
    typed = cut.withColumn(
        "_text",
        F.when(unusual, _extract_fallback_fields()).otherwise(
            _extract_standard_fields()
        ),
    )
    typed = typed.withColumns(
        {
            "_time": _parse_timestamp(F.col("_text.stamp")),
            "_sensor_id": _cast_match("_text.sensor", "bigint"),
        }
    )
    message = F.struct(
        F.col("_text.level").alias("type_msg"),
        F.col("_sensor_id").alias("sensor_id"),
        *(
            _cast_match(f"_text.{name}", "double").cast("float").alias(name)
            for name in METRICS
        ),
        F.col("_time").alias("ts_utc"),
        _reject_reason().alias("reason"),
    )
    # Filters cannot pass a generator. Without one, Catalyst would copy the whole parse into
    # every filter on its result and run it many times per line.
    parsed = typed.select(*lines.columns, F.inline(F.array(message)))
    return parsed.withColumn("id", message_id())


def is_readable() -> Column:
    """Whether a row of :func:`parse_lines` holds a whole message."""
    return F.isnull("reason")


def readable_lines(lines: DataFrame) -> DataFrame:
    """The parsed lines that hold a whole message, of any level."""
    return parse_lines(lines).filter(is_readable()).drop("reason")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """The lines that cannot be read, unchanged, each with its ``reason``."""
    return parse_lines(lines).filter(~is_readable()).select(*lines.columns, "reason")


def screen_lines(lines: DataFrame) -> DataFrame:
    """Parse lines for loading: unknown levels are refused too, and only refused text is kept."""
    reason = F.coalesce("reason", F.when(~has_known_level(), UNKNOWN_LEVEL))
    return parse_lines(lines).withColumns(
        {"reason": reason, "raw_line": F.when(reason.isNotNull(), F.col("raw_line"))}
    )


def month_prefilter(months: Collection[str]) -> Column:
    """A quick test that every ``raw_line`` with a message from the ``months`` passes.

    Months are given as message ids start with them, like ``2025-03``.
    """
    written = F.regexp_extract("raw_line", _TIMESTAMP_MONTH_PATTERN, 1)
    spellings = {*months, *(month.replace("-0", "-") for month in months)}
    return F.replace(written, F.lit("/"), F.lit("-")).isin(sorted(spellings))


def _raw_fields_struct(*texts: Column) -> Column:
    names = ("stamp", "level", "sensor", *METRICS)
    return F.struct(
        *(text.alias(name) for text, name in zip(texts, names, strict=True))
    )


def _extract_standard_fields() -> Column:
    """The texts of a usual line from its six tab-separated ``_cells``."""
    return _raw_fields_struct(
        F.btrim(F.get("_cells", 0), F.lit("[]")),
        F.get("_cells", 1),
        F.btrim(F.get("_cells", 2), F.lit("sensor[]:")),
        F.substring_index(F.get("_cells", 4), ",", 1),
        F.btrim(F.get("_cells", 5), F.lit(")")),
    )


def _split_fallback_line(lines: DataFrame, line: Column) -> DataFrame:
    """Add the stripped ``_line``, its four ``_fields``, and the ``_pieces`` of the last one."""
    metrics = F.col("_metrics")
    enclosed = metrics.startswith("(") & metrics.endswith(")")
    bare = F.when(enclosed, metrics.substr(F.lit(2), F.length(metrics) - 2)).otherwise(
        metrics
    )
    return (
        lines.withColumn("_line", strip(line))
        .withColumn("_fields", F.split("_line", "\t", 4))
        .withColumn("_metrics", strip(F.get("_fields", 3)))
        .withColumn("_pieces", F.split(bare, ",", 3))
    )


def _extract_fallback_fields() -> Column:
    return _raw_fields_struct(
        F.regexp_extract(F.get("_fields", 0), _TIMESTAMP_PATTERN, 1),
        F.get("_fields", 1),
        F.regexp_extract(F.get("_fields", 2), _SENSOR_ID_PATTERN, 1),
        F.regexp_extract(F.get("_pieces", 0), _TRAILING_NUMBER_PATTERN, 1),
        F.regexp_extract(F.get("_pieces", 1), _TRAILING_NUMBER_PATTERN, 1),
    )


def _parse_timestamp(stamp: Column) -> Column:
    # The cast refuses every impossible time but those of year zero.
    plausible = (stamp != "") & ~stamp.startswith("0000")
    return F.when(
        plausible, F.replace(stamp, F.lit("/"), F.lit("-")).try_cast("timestamp_ntz")
    )


def _cast_match(match: str, data_type: str) -> Column:
    return F.when(F.col(match) != "", F.col(match).try_cast(data_type))


def _reject_reason() -> Column:
    """For a usual line, the tests on ``_line``, ``_fields`` and ``_pieces`` are null, not true."""
    no_temperature, no_vibration = (F.col(f"_text.{name}") == "" for name in METRICS)
    reports_err = F.get("_pieces", 1).rlike(_TRAILING_ERR_PATTERN)
    return (
        F.when(F.isnull("raw_line") | (F.col("_line") == ""), BLANK)
        .when(F.col("_text.stamp") == "", BAD_TIMESTAMP)
        .when(F.isnull("_time"), BAD_CALENDAR)
        .when(F.array_size("_fields") < 4, TOO_FEW_FIELDS)
        .when(
            F.isnull("_sensor_id") | (F.array_size("_pieces") != 2) | no_temperature,
            UNPARSABLE,
        )
        .when(no_vibration, F.when(reports_err, VIBRATION_ERR).otherwise(UNPARSABLE))
    )
