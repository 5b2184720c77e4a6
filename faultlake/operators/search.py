"""Per-column text search on any table, e.g. for dashboard search filters."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from faultlake.errors import SettingsError


def search(
    df: DataFrame, patterns: Mapping[str, str], literal: bool = False
) -> DataFrame:
    """Return the rows where each given column, cast to string, contains its pattern.

    Patterns are regular expressions, or plain text with ``literal``. Matching is case-insensitive
    but accent-sensitive. Empty patterns are ignored, and nulls never match a non-empty pattern.
    """
    unknown_cols = sorted(set(patterns) - set(df.columns))
    if unknown_cols:
        raise SettingsError(
            f"cannot search {unknown_cols}; the columns are {df.columns}"
        )
    for column, pattern in patterns.items():
        if pattern:
            regex = _quote_regex(pattern) if literal else pattern
            df = df.filter(df[column].cast("string").rlike(f"(?iU){regex}"))
    return df


def _quote_regex(text: str) -> str:
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"
