"""Text expressions that are stricter, or more Unicode-aware, than Spark's trims and casts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, as a string and as a regular expression.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
WHITE_SPACE_PATTERN = r"\p{IsWhite_Space}"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace from ``text``."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def try_parse_bigint(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a bigint; return null for any other input."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def matches_glob(file_name: Column, glob: str) -> Column:
    """Return whether the full file name matches a ``*`` glob, excluding dotfiles like a shell."""
    like_pattern = glob.replace("%", r"\%").replace("_", r"\_").replace("*", "%")
    return file_name.like(like_pattern) & ~file_name.startswith(".")


def to_text_template(text: Column) -> Column:
    """Trim ``text``, collapse whitespace to single spaces and replace digit runs with ``#``."""
    return F.regexp_replace(
        F.regexp_replace(strip(text), f"{WHITE_SPACE_PATTERN}+", " "), "[0-9]+", "#"
    )
