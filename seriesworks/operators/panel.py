"""Long-to-wide panels, calendar-month means and bounded forward fills."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesworks.functions.numeric import exact_mean

KEY, DATE = "series_id", "observation_date"


def since(df: DataFrame, start: str | None, date: str = DATE) -> DataFrame:
    """Rows on or after ``start`` (inclusive); pushed down to the scan."""
    return df if not start else df.where(F.col(date) >= F.lit(start).cast("date"))


def pick(series_id: str, measure: str, key: str = KEY) -> Column:
    """A measure of one series, NULL on rows of other series."""
    return F.when(F.col(key) == series_id, F.col(measure))


def pivot_series(df: DataFrame, columns: dict[str, tuple[str, str]], by: list[str] | None = None,
                 agg=F.max, key: str = KEY) -> DataFrame:
    """One row per ``by`` group, one column per (series, measure) pair.

    A single conditional aggregation: one exchange on the grouping keys with
    map-side partial aggregation, where ``pivot()`` would add a second pass.
    With ``by`` empty the result is exactly one row, even from empty input.
    """
    aggs = [agg(pick(s, m, key)).alias(name) for name, (s, m) in columns.items()]
    return df.groupBy(*(by or [])).agg(*aggs)


def month_start(date: Column) -> Column:
    """First day of the date's calendar month, as a date."""
    return F.trunc(date, "month")


def month_index(month: Column) -> Column:
    """Months since year 0, so calendar distances become integer differences."""
    return F.year(month) * 12 + F.month(month) - 1


def monthly_means(df: DataFrame, measures: dict[str, str], start: str | None = None,
                  key: str = KEY, date: str = DATE) -> DataFrame:
    """Per series and calendar month: the mean of each measure (NULLs skipped) and the row count."""
    rows = since(df, start, date).where(F.col(key).isNotNull())
    return (rows.groupBy(key, month_start(F.col(date)).alias("month"))
            .agg(*[exact_mean(F.col(m)).alias(name) for name, m in measures.items()],
                 F.count(F.lit(1)).alias("n_rows")))


def monthly_panel(df: DataFrame, columns: dict[str, tuple[str, str]], start: str | None = None,
                  key: str = KEY, date: str = DATE) -> DataFrame:
    """One row per calendar month with any row, each column the monthly mean of one series' measure."""
    rows = since(df, start, date)
    return (rows.groupBy(month_start(F.col(date)).alias("month"))
            .agg(*[exact_mean(pick(s, m, key)).alias(name) for name, (s, m) in columns.items()]))


def fill_from_preceding(col: str, limit: int, order: str, partition: list[str] | None = None) -> Column:
    """``col`` if present, else the nearest non-null original value among the ``limit`` preceding rows.

    Fills never chain: every candidate is an original value.
    """
    w = Window.orderBy(order) if not partition else Window.partitionBy(*partition).orderBy(order)
    return F.coalesce(F.col(col), *[F.lag(col, k).over(w) for k in range(1, limit + 1)])


def fill_from_preceding_months(col: str, limit: int, month: str = "month",
                               partition: list[str] | None = None) -> Column:
    """``col`` if present, else the nearest non-null value of the ``limit`` preceding calendar months."""
    idx = month_index(F.col(month))
    w = (Window.orderBy(idx) if not partition else Window.partitionBy(*partition).orderBy(idx))
    return F.coalesce(F.col(col), F.last(col, ignorenulls=True).over(w.rangeBetween(-limit, -1)))
