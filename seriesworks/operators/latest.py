"""Newest rows of each series."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY, DATE = "series_id", "observation_date"


def latest_per_series(df: DataFrame, key: str = KEY, date: str = DATE,
                      tie_breaker: str | None = None) -> DataFrame:
    """The row with the greatest date of every non-null series, all columns kept.

    An aggregate rather than a ranking window: ``max_by`` of every column
    combines map-side, so each task ships one row per series to the shuffle
    however many rows the series has. With a bigint ``tie_breaker`` rows
    sharing a date are ordered by it, folded with the day number into one
    decimal that has room for every bigint, so the buffers stay fixed-width.
    """
    order = F.col(date)
    if tie_breaker:
        day = F.unix_date(F.col(date)).cast("decimal(10,0)")
        order = day * F.lit(Decimal(1 << 64)) + F.coalesce(F.col(tie_breaker), F.lit(-1 << 63)).cast("decimal(20,0)")
    others = [c for c in df.columns if c != key]
    rows = df.where(F.col(key).isNotNull()).withColumn("_order", order)
    return rows.groupBy(key).agg(*[F.max_by(c, "_order").alias(c) for c in others])


def most_recent(df: DataFrame, n: int, key: str = KEY, date: str = DATE, name: str = "recency",
                tie: str | None = None) -> DataFrame:
    """Each series' ``n`` newest rows, numbered from 1 for the newest.

    The rank filter is planned as a group limit on both sides of the shuffle,
    so at most ``n`` rows per series and task are exchanged.
    """
    w = Window.partitionBy(key).orderBy(F.col(date).desc(), *([F.col(tie).desc()] if tie else []))
    return (df.where(F.col(key).isNotNull()).withColumn(name, F.row_number().over(w))
            .where(F.col(name) <= n))


def latest_date(df: DataFrame, series_id: str, key: str = KEY, date: str = DATE):
    """Scalar subquery: the latest date of one series (NULL when it has no rows)."""
    return df.where(F.col(key) == series_id).agg(F.max(date)).scalar()


def at_latest_date_of(df: DataFrame, anchor: str, key: str = KEY, date: str = DATE) -> DataFrame:
    """All rows dated exactly on the anchor series' latest date."""
    return df.where(F.col(date) == latest_date(df, anchor, key, date))


# Expected-result SQL (DuckDB).

_METRIC_COLUMNS = ("series_id, observation_date, value, mom_change, yoy_change, rolling_avg_3m, "
                   "rolling_avg_12m, z_score, percentile_rank")

LATEST_PER_SERIES_SQL = f"""SELECT {_METRIC_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY observation_date DESC, id DESC) AS rn
  FROM calculated_metrics WHERE series_id IS NOT NULL) t WHERE rn = 1"""

MOST_RECENT_ROWS_SQL = """SELECT series_id, observation_date, value, recency FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY series_id ORDER BY observation_date DESC, id DESC) AS INTEGER) AS recency
  FROM calculated_metrics WHERE series_id IS NOT NULL) t WHERE recency <= 24"""

ROWS_AT_ANCHOR_DATE_SQL = """SELECT id, series_id, observation_date, value, yoy_change, z_score FROM calculated_metrics
WHERE observation_date = (SELECT max(observation_date) FROM calculated_metrics WHERE series_id = 'UNRATE')"""
