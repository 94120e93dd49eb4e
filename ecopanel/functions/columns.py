"""Column expressions shared by the jobs.  All are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A year given as text is usable when it is only ASCII digits, apart from surrounding
# white space.  Text such as '2005.0', empty text and NULL are not usable.
_YEAR_DIGITS = r"^\s*([0-9]+)\s*$"


def usable_year(text: Column | str) -> Column:
    """The integer year of a year text, or NULL when the text is not usable."""
    text = F.col(text) if isinstance(text, str) else text
    digits = F.regexp_extract(text, _YEAR_DIGITS, 1)
    return F.when(digits != F.lit(""), digits.try_cast("int"))


def zero_if_null(c: Column | str) -> Column:
    """Replace NULL (not NaN) by 0.0; source gaps count as zero."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(0.0))


def log10_positive(c: Column | str) -> Column:
    """Base-10 logarithm, NULL for zero, negative or NULL input."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c > 0, F.log10(c))
