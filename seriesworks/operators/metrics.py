"""The six derived metrics of every observation, for any number of series at once.

Within a series rows are ordered by date and counted, not timed:

* ``mom_change``: percent change from the previous row;
* ``yoy_change``: percent change from 12 rows back when the series has more
  than 12 rows, else from 4 rows back (so a 13th row changes earlier rows);
* ``rolling_avg_3m`` / ``rolling_avg_12m``: trailing means of up to 3 / 12 rows;
* ``z_score``: distance from the series mean in sample standard deviations,
  0 when the deviation is 0 or undefined;
* ``percentile_rank``: ascending rank, ties averaged, over the row count, times 100.

A zero base gives a NULL change; negative bases divide as signed.

Partitioning: every window is keyed by the series, so the whole set is one
hash exchange on ``series_id`` followed by two sorts (by date and by value).
The input has one row per series and date, so a series can hold at most one
row per calendar day of its history, which bounds the rows a window task
holds for any one series no matter how large the data set grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesworks.functions.numeric import as_double, pct_change_of

KEY, DATE, VALUE = "series_id", "observation_date", "value"


def _by_date(key: str, date: str, tie: str | None = None) -> Window:
    """Rows of each series by date; ``tie`` orders rows that share a date repeatably."""
    return Window.partitionBy(key).orderBy(date, *([tie] if tie else []))


def pct_change(df: DataFrame, periods: int = 1, key: str = KEY, date: str = DATE,
               value: str = VALUE, name: str = "pct_change", tie: str | None = None) -> DataFrame:
    """Percent change from ``periods`` rows back within each series."""
    base = F.lag(value, periods).over(_by_date(key, date, tie))
    return df.withColumn(name, pct_change_of(F.col(value), base))


def yoy_change_expr(key: str = KEY, date: str = DATE, value: str = VALUE, tie: str | None = None):
    """Row-based year-back change: 12 rows back in series longer than 12 rows, else 4."""
    w = _by_date(key, date, tie)
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    base = F.when(n > 12, F.lag(value, 12).over(w)).otherwise(F.lag(value, 4).over(w))
    return pct_change_of(F.col(value), base)


def rolling_mean_expr(rows: int, key: str = KEY, date: str = DATE, value: str = VALUE,
                      tie: str | None = None, scale: int = 4):
    """Trailing mean over this row and up to ``rows - 1`` earlier rows, as a double.

    Values carry ``scale`` decimal places. They are summed exactly as whole
    units of the last place (longs) and divided once, so the result is the
    double nearest the exact mean, and a mean exactly halfway between two
    stored places is still a tie when it is rounded for storage.
    """
    frame = _by_date(key, date, tie).rowsBetween(-(rows - 1), 0)
    units = (F.col(value) * F.lit(10 ** scale)).cast("long")
    return F.sum(units).over(frame).cast("double") / (F.count(value).over(frame) * float(10 ** scale))


def z_score_expr(key: str = KEY, value: str = VALUE):
    """(value - series mean) / series sample deviation; 0 when the deviation is 0 or undefined."""
    whole = Window.partitionBy(key)
    mean = F.avg(as_double(F.col(value))).over(whole)
    sd = F.stddev_samp(as_double(F.col(value))).over(whole)
    return F.when(sd > 0, (as_double(F.col(value)) - mean) / sd).otherwise(F.lit(0.0))


def rolling_z_score_expr(rows: int, key: str = KEY, date: str = DATE, value: str = VALUE,
                         tie: str | None = None):
    """Distance from the trailing mean of this row and up to ``rows - 1`` earlier rows, in their
    sample standard deviations; 0 when that deviation is 0 or undefined.

    Unlike the whole-series z-score, a new observation leaves earlier rows unchanged.
    """
    frame = _by_date(key, date, tie).rowsBetween(-(rows - 1), 0)
    v = as_double(F.col(value))
    mean, sd = F.avg(v).over(frame), F.stddev_samp(v).over(frame)
    return F.when(sd > 0, (v - mean) / sd).otherwise(F.lit(0.0))


def percentile_rank_expr(key: str = KEY, value: str = VALUE):
    """Mean of the ranks a value spans within its series, over the row count, times 100."""
    by_value = Window.partitionBy(key).orderBy(value)
    first_rank = F.rank().over(by_value)
    last_rank = F.count(F.lit(1)).over(by_value)
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    return (first_rank + last_rank) / 2.0 / n * 100.0


def calculate_metrics(obs: DataFrame, key: str = KEY, date: str = DATE, value: str = VALUE) -> DataFrame:
    """All six metrics for one row per series and date with a non-null value.

    Each window value is worked out once, and only finished metrics go through the second sort, by value.
    """
    in_time, whole, by_value = _by_date(key, date), Window.partitionBy(key), Window.partitionBy(key).orderBy(value)
    v = as_double(F.col(value))
    dated = obs.select(
        key, date, value, *[F.lag(value, k).over(in_time).alias(f"_back_{k}") for k in (1, 4, 12)],
        rolling_mean_expr(3, key, date, value).alias("rolling_avg_3m"),
        rolling_mean_expr(12, key, date, value).alias("rolling_avg_12m"),
        F.count(F.lit(1)).over(whole).alias("_n"), F.avg(v).over(whole).alias("_mean"), F.stddev_samp(v).over(whole).alias("_sd"))
    year_back = F.when(F.col("_n") > 12, F.col("_back_12")).otherwise(F.col("_back_4"))
    changes = dated.select(
        key, date, value, "_n", pct_change_of(F.col(value), F.col("_back_1")).alias("mom_change"),
        pct_change_of(F.col(value), year_back).alias("yoy_change"), "rolling_avg_3m", "rolling_avg_12m",
        F.when(F.col("_sd") > 0, (v - F.col("_mean")) / F.col("_sd")).otherwise(F.lit(0.0)).alias("z_score"))
    ranks = F.rank().over(by_value) + F.count(F.lit(1)).over(by_value)
    return changes.select(key, date, value, "mom_change", "yoy_change", "rolling_avg_3m", "rolling_avg_12m", "z_score",
                          (ranks / 2.0 / F.col("_n") * 100.0).alias("percentile_rank"))


def series_values(df: DataFrame, key: str = KEY, value: str = VALUE) -> DataFrame:
    """Rows with both a series id and a value, the input every metric works on."""
    return df.where(F.col(key).isNotNull() & F.col(value).isNotNull())


def series_stats(obs: DataFrame, key: str = KEY, date: str = DATE, value: str = VALUE) -> DataFrame:
    """Count, mean and sample deviation of values, and the date range of all rows, per series."""
    v = as_double(F.col(value))
    return (obs.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(value).alias("n_values"), F.avg(v).alias("mean_value"),
                 F.stddev_samp(v).alias("stddev_value"),
                 F.min(date).alias("first_date"), F.max(date).alias("last_date")))


def with_lags(df: DataFrame, offsets: tuple[int, ...] = (1, 12), key: str = KEY, date: str = DATE,
              value: str = VALUE, prefix: str = "prev_", tie: str | None = None) -> DataFrame:
    """The value ``k`` rows earlier in the series for each offset ``k``."""
    w = _by_date(key, date, tie)
    return df.select("*", *[F.lag(value, k).over(w).alias(f"{prefix}{k}") for k in offsets])


# Expected-result SQL (DuckDB). ``{src}`` is a relation of series_id, observation_date, value
# and an ``id`` that orders rows sharing a date.

METRICS_SQL_TEMPLATE = """WITH src AS (SELECT *, CAST(CAST(value AS VARCHAR) AS DOUBLE) AS dv FROM ({src})),
m AS (
  SELECT *, count(*) OVER (PARTITION BY series_id) AS n,
         lag(dv, 1) OVER w AS l1, lag(dv, 4) OVER w AS l4, lag(dv, 12) OVER w AS l12,
         avg(value) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS a3,
         avg(value) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS a12,
         avg(dv) OVER (PARTITION BY series_id) AS mu,
         stddev_samp(dv) OVER (PARTITION BY series_id) AS sd,
         rank() OVER (PARTITION BY series_id ORDER BY value) AS rk,
         count(*) OVER (PARTITION BY series_id ORDER BY value
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le
  FROM src WINDOW w AS (PARTITION BY series_id ORDER BY observation_date, id)),
b AS (SELECT *, CASE WHEN n > 12 THEN l12 ELSE l4 END AS ly FROM m)
SELECT series_id, observation_date, value,
       CASE WHEN l1 <> 0 THEN (dv / l1 - 1) * 100 END AS mom_change,
       CASE WHEN ly <> 0 THEN (dv / ly - 1) * 100 END AS yoy_change,
       CAST(a3 AS DOUBLE) AS rolling_avg_3m, CAST(a12 AS DOUBLE) AS rolling_avg_12m,
       CASE WHEN sd > 0 THEN (dv - mu) / sd ELSE 0 END AS z_score,
       (rk + le) / 2.0 / n * 100 AS percentile_rank
FROM b"""

STORED_VALUES_SQL = ("SELECT series_id, observation_date, value, id FROM observations "
                     "WHERE series_id IS NOT NULL AND value IS NOT NULL")
_STORED_METRICS = METRICS_SQL_TEMPLATE.format(src=STORED_VALUES_SQL)

PCT_CHANGE_SQL = f"SELECT series_id, observation_date, value, mom_change AS pct_change FROM ({_STORED_METRICS})"
YOY_CHANGE_ROWS_SQL = f"SELECT series_id, observation_date, value, yoy_change FROM ({_STORED_METRICS})"
ROLLING_MEANS_SQL = f"SELECT series_id, observation_date, rolling_avg_3m, rolling_avg_12m FROM ({_STORED_METRICS})"
Z_SCORES_SQL = f"SELECT series_id, observation_date, z_score FROM ({_STORED_METRICS})"
PERCENTILE_RANKS_SQL = f"SELECT series_id, observation_date, percentile_rank FROM ({_STORED_METRICS})"

SERIES_STATS_SQL = """SELECT series_id, count(value) AS n_values, avg(CAST(value AS DOUBLE)) AS mean_value,
       stddev_samp(CAST(value AS DOUBLE)) AS stddev_value, min(observation_date) AS first_date,
       max(observation_date) AS last_date
FROM observations WHERE series_id IS NOT NULL GROUP BY series_id"""

VALUE_LAGS_SQL = """SELECT series_id, observation_date, value, lag(value, 1) OVER w AS prev_1, lag(value, 12) OVER w AS prev_12
FROM calculated_metrics WHERE series_id IS NOT NULL
WINDOW w AS (PARTITION BY series_id ORDER BY observation_date, id)"""

ROLLING_Z_SCORES_SQL = """SELECT series_id, observation_date, value,
       count(*) OVER w AS window_rows,
       CASE WHEN stddev_samp(CAST(CAST(value AS VARCHAR) AS DOUBLE)) OVER w > 0
            THEN (CAST(CAST(value AS VARCHAR) AS DOUBLE) - avg(CAST(CAST(value AS VARCHAR) AS DOUBLE)) OVER w)
                 / stddev_samp(CAST(CAST(value AS VARCHAR) AS DOUBLE)) OVER w
            ELSE 0 END AS rolling_z_score
FROM observations WHERE series_id IS NOT NULL AND value IS NOT NULL
WINDOW w AS (PARTITION BY series_id ORDER BY observation_date, id ROWS BETWEEN 35 PRECEDING AND CURRENT ROW)"""
