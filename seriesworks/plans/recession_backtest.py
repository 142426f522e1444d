"""Walk-forward check of a recession probability against officially dated recessions.

For every calendar year a model is fitted to all earlier years, of all dated areas together, and
gives the months of its own year a probability. So each probability uses only what was dated and
measured before, as a forecaster of the time could have.

The model is a linear discriminant on how much the area's monthly reading rose over three, six and
twelve months: both kinds of months are taken as normally distributed around means of their own with
a common covariance, which makes the log odds linear in the changes. It is fitted from sums alone. One
aggregate over the months gives these sums per year, running totals over the years give every
model's, and what reaches the driver is one row per calendar year however many areas are dated.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from seriesworks.operators.panel import month_index, month_start, monthly_means

#: Months over which changes of the reading are taken.
SPANS = (3, 6, 12)
#: Share of the mean variance added to every variance, so that few months can't give endless weights.
SHRINKAGE = 1e-3


def dated_months(metrics: DataFrame, recessions: DataFrame) -> DataFrame:
    """Monthly readings of every dated series, with their changes and whether a recession was on.

    A recession covers the months after its peak up to its trough; without a trough it has not ended.
    A change is 0 where the earlier month has no reading.
    """
    periods = recessions.select("series_id", month_start(F.col("peak_month")).alias("_peak"),
                                month_start(F.col("trough_month")).alias("_trough"))
    months = monthly_means(metrics.where(F.col("value").isNotNull()), {"value": "value"}).select("series_id", "month", "value")
    within = (F.col("month") > F.col("_peak")) & F.coalesce(F.col("month") <= F.col("_trough"), F.lit(True))
    # A series has few recessions, so the join stays near the number of months.
    marked = (months.join(periods, "series_id").groupBy("series_id", "month")
              .agg(F.first("value").alias("value"), F.coalesce(F.bool_or(within), F.lit(False)).alias("in_recession"))
              .withColumn("_m", month_index(F.col("month"))))
    by_month = Window.partitionBy("series_id").orderBy("_m")
    changes = {f"change_{k}": F.coalesce(F.col("value") - F.first("value").over(by_month.rangeBetween(-k, -k)), F.lit(0.0))
               for k in SPANS}
    return marked.withColumns(changes).drop("_m")


def _sums(months: DataFrame) -> list[Row]:
    """Per year and kind of month: count, sums and sums of products of the changes."""
    names = [f"change_{k}" for k in SPANS]
    products = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    return (months.groupBy(F.year("month").alias("year"), "in_recession")
            .agg(F.count(F.lit(1)).alias("n"), F.array(*[F.sum(c) for c in names]).alias("sums"),
                 F.array(*[F.sum(F.col(a) * F.col(b)) for a, b in products]).alias("products"))
            .orderBy("year", "in_recession").collect())


def _discriminant(n: np.ndarray, sums: np.ndarray, products: np.ndarray) -> list[float] | None:
    """Intercept and weights of the log odds from the sums of months outside (0) and in recession (1)."""
    if not n.all():
        return None
    means = sums / n[:, None]
    scatter = np.zeros((len(SPANS), len(SPANS)))
    scatter[np.triu_indices(len(SPANS))] = products.sum(axis=0)
    scatter = scatter + np.triu(scatter, 1).T - sum(np.outer(m, s) for m, s in zip(means, sums))
    covariance = scatter / n.sum()
    spread = np.trace(covariance) / len(SPANS)
    covariance += np.eye(len(SPANS)) * (SHRINKAGE * spread if spread > 0 else 1.0)
    weights = np.linalg.solve(covariance, means[1] - means[0])
    return [math.log(n[1] / n[0]) - float(weights @ means.sum(axis=0)) / 2, *map(float, weights)]


def yearly_models(months: DataFrame) -> list[tuple[int, float | None, list[float] | None]]:
    """Per year: the share of recession months of all earlier years, and the model fitted to them.

    The share is missing in the first year, the model while earlier years lack one kind of month.
    """
    n, sums, products = np.zeros(2), np.zeros((2, len(SPANS))), np.zeros((2, len(SPANS) * (len(SPANS) + 1) // 2))
    models, rows = [], _sums(months)
    for year in sorted({r["year"] for r in rows}):
        models.append((year, float(n[1] / n.sum()) if n.any() else None, _discriminant(n, sums, products)))
        for row in rows:
            if row["year"] == year:
                kind = int(row["in_recession"])
                n[kind] += row["n"]
                sums[kind] += row["sums"]
                products[kind] += row["products"]
    return models


def recession_backtest(metrics: DataFrame, recessions: DataFrame) -> DataFrame:
    """Every month of every dated series: was it in recession, and how likely did earlier years make that.

    ``base_rate`` is the share of recession months in earlier years, the forecast of no model.
    ``probability`` is null while those years hold only one kind of month.
    """
    months = dated_months(metrics, recessions)
    models = metrics.sparkSession.createDataFrame(yearly_models(months), "year int, base_rate double, model array<double>")
    # One row per calendar year.
    scored = months.join(F.broadcast(models), F.year("month") == F.col("year"))
    odds = F.element_at("model", 1) + sum(F.element_at("model", i + 2) * F.col(f"change_{k}") for i, k in enumerate(SPANS))
    return scored.select("series_id", "month", "in_recession", "base_rate", (1 / (1 + F.exp(-odds))).alias("probability"))


# Expected-result SQL (DuckDB) of the part that needs no model: months, recession marks and base rates.
DATED_MONTHS_SQL = """WITH m AS (
  SELECT DISTINCT series_id, CAST(date_trunc('month', observation_date) AS DATE) AS month FROM calculated_metrics
  WHERE value IS NOT NULL AND series_id IN (SELECT series_id FROM recessions)),
r AS (
  SELECT m.*, EXISTS (SELECT 1 FROM recessions r WHERE r.series_id = m.series_id
                      AND date_trunc('month', r.peak_month) < m.month
                      AND (r.trough_month IS NULL OR m.month <= date_trunc('month', r.trough_month))) AS in_recession
  FROM m)
SELECT r.*, (SELECT avg(CASE WHEN e.in_recession THEN 1.0 ELSE 0.0 END) FROM r e WHERE year(e.month) < year(r.month))
       AS base_rate
FROM r"""
