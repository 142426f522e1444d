"""A fitted probability of recession, instead of a rule-based label.

Recession months are marked with the Sahm rule: the three-month mean
unemployment rate at least 0.5 points above its lowest three-month mean of
the previous twelve months. For every month the target is whether such a
month follows within the next twelve months, and a logistic regression
(Spark ML) on the yield spread, the unemployment gap and inflation turns
the month's readings into a probability. Months whose twelve-month horizon
is not yet complete get a probability but no target and take no part in
the fit.

Everything is computed on a monthly panel aggregated from the metrics, one
row per calendar month, so the fit and its windows run on a table whose
size the calendar bounds however large the metrics grow.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesworks.operators.panel import month_index, monthly_panel

INPUTS = {"yield_spread": ("T10Y2Y", "value"), "unemployment": ("UNRATE", "value"),
          "inflation": ("CPIAUCSL", "yoy_change")}
FEATURES = ["yield_spread", "unemployment_gap", "inflation"]

# Sahm rule: rise of the 3-month mean unemployment over its prior 12-month low that marks a recession.
SAHM_THRESHOLD = 0.5


def recession_features(metrics: DataFrame, start: str | None = None, horizon: int = 12) -> DataFrame:
    """Monthly readings, the Sahm-rule gap and flag, and whether a flagged month follows within ``horizon``."""
    panel = monthly_panel(metrics.where(F.col("series_id").isin(*[s for s, _ in INPUTS.values()])), INPUTS, start)
    panel = panel.where(F.col("unemployment").isNotNull()).withColumn("_m", month_index(F.col("month")))
    by_month = Window.orderBy("_m")
    with_mean = panel.withColumn("_u3", F.avg("unemployment").over(by_month.rangeBetween(-2, 0)))
    low = F.min("_u3").over(by_month.rangeBetween(-12, -1))
    flagged = (with_mean.withColumn("unemployment_gap", F.col("_u3") - low)
               .withColumn("sahm_recession", (F.col("unemployment_gap") >= SAHM_THRESHOLD).cast("int")))
    ahead = F.max("sahm_recession").over(by_month.rangeBetween(1, horizon))
    last = F.max("_m").over(Window.partitionBy())
    target = F.when(F.col("_m") + horizon <= last, F.coalesce(ahead, F.lit(0)))
    return flagged.withColumn("recession_ahead", target).drop("_u3")


def recession_probability(metrics: DataFrame, start: str | None = None, horizon: int = 12,
                          reg_param: float = 0.01, fit_until: str | None = None) -> DataFrame:
    """Probability, per month, that a Sahm-rule recession month follows within ``horizon`` months.

    With ``fit_until`` only months before it (whose whole horizon also lies
    before it) train the model, for backtests on the later months.
    """
    feats = recession_features(metrics, start, horizon)
    usable = feats.where(F.col("yield_spread").isNotNull() & F.col("unemployment_gap").isNotNull()
                         & F.col("inflation").isNotNull())
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(usable)
    train = assembled.where(F.col("recession_ahead").isNotNull())
    if fit_until:
        cut = F.add_months(F.col("month"), horizon) < F.lit(fit_until).cast("date")
        train = train.where(cut)
    columns = ["month", "yield_spread", "unemployment", "unemployment_gap", "inflation", "sahm_recession",
               "recession_ahead"]
    n_train, n_positive = train.agg(F.count(F.lit(1)), F.coalesce(F.sum("recession_ahead"), F.lit(0))).first()
    if n_train == 0 or n_positive in (0, n_train):
        # Nothing to separate: no labelled month (NULL) or a single class (its base rate).
        rate = None if n_train == 0 else float(n_positive) / n_train
        return assembled.select(*columns, F.lit(rate).cast("double").alias("probability")).orderBy("month")
    model = LogisticRegression(featuresCol="features", labelCol="recession_ahead", regParam=reg_param,
                               standardization=True).fit(train)
    scored = model.transform(assembled)
    return scored.select(*columns, vector_to_array("probability")[1].alias("probability")).orderBy("month")


def sahm_rule_signal(metrics: DataFrame, start: str | None = None) -> DataFrame:
    """Per month with unemployment: its three-month mean, the gap over the prior twelve-month low
    and the Sahm-rule recession flag."""
    feats = recession_features(metrics, start)
    u3 = F.avg("unemployment").over(Window.orderBy("_m").rangeBetween(-2, 0))
    return feats.select("month", "unemployment", u3.alias("unemployment_3m"), "unemployment_gap",
                        "sahm_recession")


# Expected-result SQL (DuckDB) of the Sahm-rule indicator over the whole history.
SAHM_RULE_SIGNAL_SQL = """WITH p AS (
  SELECT CAST(date_trunc('month', observation_date) AS DATE) AS month,
         avg(CASE WHEN series_id = 'UNRATE' THEN CAST(value AS DOUBLE) END) AS unemployment
  FROM calculated_metrics GROUP BY 1),
u AS (
  SELECT month, unemployment, year(month) * 12 + month(month) AS m FROM p WHERE unemployment IS NOT NULL),
a AS (
  SELECT u.*, (SELECT avg(v.unemployment) FROM u v WHERE v.m BETWEEN u.m - 2 AND u.m) AS unemployment_3m FROM u),
g AS (
  SELECT a.*, a.unemployment_3m - (SELECT min(b.unemployment_3m) FROM a b WHERE b.m BETWEEN a.m - 12 AND a.m - 1)
         AS unemployment_gap FROM a)
SELECT month, unemployment, unemployment_3m, unemployment_gap,
       CAST(unemployment_gap >= 0.5 AS INTEGER) AS sahm_recession FROM g"""
