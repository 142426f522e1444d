"""Seasonal adjustment of monthly means by a centred moving average."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesworks.operators.panel import month_index, monthly_means


def seasonally_adjust(observations: DataFrame, metadata: DataFrame) -> DataFrame:
    """Monthly means of every series delivered unadjusted, with and without their seasonal pattern.

    The trend of a month is the centred mean over a year (half weight on the two outer months). The
    mean distance from it, per calendar month and less the average of all twelve, is the seasonal
    effect. A series in which a calendar month never has a trend gets no adjusted values.
    """
    unadjusted = metadata.where(F.col("seasonal_adjustment") == "NSA").select("series_id")
    rows = observations.where(F.col("value").isNotNull() & F.col("observation_date").isNotNull())
    means = monthly_means(rows.join(unadjusted, "series_id", "left_semi"), {"mean_value": "value"})

    series = Window.partitionBy("series_id")
    months = series.orderBy(month_index(F.col("month")))
    total = lambda first, last: F.sum("mean_value").over(months.rangeBetween(first, last))
    complete = F.count("mean_value").over(months.rangeBetween(-6, 6)) == 13
    trend = F.when(complete, (total(-5, 5) + (total(-6, -6) + total(6, 6)) / 2) / 12)
    distances = means.withColumn("distance", F.col("mean_value") - trend)

    effects = F.array(*[F.avg(F.when(F.month("month") == m, F.col("distance"))).over(series) for m in range(1, 13)])
    level = F.aggregate("effects", F.lit(0.0), lambda total, effect: total + effect) / 12
    effect = F.get("effects", F.month("month") - 1) - level
    return distances.withColumn("effects", effects).select(
        "series_id", "month", "mean_value", (F.col("mean_value") - effect).alias("adjusted"))


# Expected-result SQL (DuckDB), with joins in place of windows.

SEASONALLY_ADJUST_SQL = """WITH m AS (
  SELECT series_id, CAST(date_trunc('month', observation_date) AS DATE) AS month, avg(CAST(value AS DOUBLE)) AS mean_value
  FROM observations
  WHERE value IS NOT NULL AND observation_date IS NOT NULL
    AND series_id IN (SELECT series_id FROM series_metadata WHERE seasonal_adjustment = 'NSA')
  GROUP BY 1, 2),
t AS (
  SELECT a.series_id, a.month, any_value(a.mean_value)
         - sum(b.mean_value * CASE WHEN abs(date_diff('month', a.month, b.month)) = 6 THEN 0.5 ELSE 1 END) / 12 AS distance
  FROM m a JOIN m b ON a.series_id = b.series_id AND abs(date_diff('month', a.month, b.month)) <= 6
  GROUP BY a.series_id, a.month HAVING count(*) = 13),
e AS (SELECT series_id, month(month) AS moy, avg(distance) AS effect FROM t GROUP BY 1, 2),
l AS (SELECT series_id, avg(effect) AS level FROM e GROUP BY 1 HAVING count(*) = 12)
SELECT m.series_id, m.month, m.mean_value, m.mean_value - (e.effect - l.level) AS adjusted
FROM m LEFT JOIN l ON m.series_id = l.series_id
LEFT JOIN e ON e.series_id = l.series_id AND e.moy = month(m.month)"""
