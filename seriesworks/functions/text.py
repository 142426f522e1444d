"""Parsing landed text into typed values, strictly and without exceptions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriesworks.schemas import VALUE

# Characters trimmed around landed text: space, tab, line feed, carriage return, form feed, vertical tab.
WHITESPACE = " \t\n\r\f\u000b"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def strip_space(col: Column) -> Column:
    """Remove surrounding white space."""
    return F.btrim(col, F.lit(WHITESPACE))


def parse_iso_date(col: Column) -> Column:
    """``yyyy-mm-dd`` text (after trimming) that names a real calendar day, else NULL.

    The shape is checked first, so the cast only has to reject impossible
    days such as 2023-02-29.
    """
    text = strip_space(col)
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))


def parse_value(col: Column) -> Column:
    """Plain decimal text rounded half away from zero to decimal(15,4), else NULL.

    Missing markers, NaN, infinities, exponent forms and numbers too large
    for the stored type all give NULL.
    """
    text = strip_space(col)
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(VALUE))


def is_missing_marker(col: Column) -> Column:
    """NULL, empty or the source's ``.`` marker for a missing value."""
    return col.isNull() | strip_space(col).isin("", ".")
