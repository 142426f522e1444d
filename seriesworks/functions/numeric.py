"""Numeric helpers: safe ratios and half-away-from-zero rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType


def as_double(col: Column) -> Column:
    return col.cast(DoubleType())


def pct_change_of(current: Column, base: Column) -> Column:
    """``(current / base - 1) * 100`` in doubles; NULL for a missing or zero base."""
    cur, prev = as_double(current), as_double(base)
    return F.when(prev != 0, (cur / prev - 1.0) * 100.0)


def exact_mean(value: Column, scale: int = 4) -> Column:
    """Mean of decimals with up to ``scale`` places, as the double nearest to it; NULL without values.

    Whole units of the last place are summed exactly and divided once, so equal
    values give the same mean however many there are, and values that cancel give 0.
    """
    units = (value.cast(DecimalType(28, scale)) * F.lit(10 ** scale)).cast("long")
    return F.try_divide(F.sum(units).cast("double"), F.count(value) * F.lit(float(10 ** scale)))


def round_to(col: Column, scale: int, precision: int) -> Column:
    """Round half away from zero and type the result as decimal(precision, scale).

    The cast itself rounds that way. Values that do not fit the type become NULL instead of failing the job.
    """
    return col.try_cast(DecimalType(precision, scale))


def quantize(col: Column, precision: int, scale: int) -> Column:
    """Store a double or decimal in a fixed decimal type, rounding half away from zero."""
    return round_to(col, scale, precision)


def pearson(x: Column, y: Column) -> Column:
    """Pearson coefficient over rows where both sides are present.

    Built from the central co-moments, so zero variance or fewer than two
    pairs give NULL rather than a division error.
    """
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
