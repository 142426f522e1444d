"""How regional series track the headline series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesworks import presets
from seriesworks.functions.numeric import exact_mean, pearson
from seriesworks.operators.panel import month_start, since


def correlation_with_fixed_series(metrics: DataFrame, start: str = presets.CORRELATION_SINCE,
                                  fixed: tuple[str, ...] = presets.FIXED_SERIES, min_months: int = 12) -> DataFrame:
    """Pearson correlation of monthly means between every other series and each headline series.

    The headline means form a panel of one row per calendar month, whose size
    the calendar bounds, so it is broadcast to the per-series monthly means;
    one grouped aggregate then computes all headline pairs of a series.
    """
    means = (since(metrics, start).where(F.col("series_id").isNotNull() & F.col("value").isNotNull())
             .groupBy("series_id", month_start(F.col("observation_date")).alias("month"))
             .agg(exact_mean(F.col("value")).alias("mean")))
    names = {sid: f"_f{i}" for i, sid in enumerate(fixed)}
    panel = (means.where(F.col("series_id").isin(*fixed)).groupBy("month")
             .agg(*[F.max(F.when(F.col("series_id") == sid, F.col("mean"))).alias(alias)
                    for sid, alias in names.items()]))
    others = means.where(~F.col("series_id").isin(*fixed))
    joined = others.join(F.broadcast(panel), "month", "inner")
    aggs = []
    for sid, alias in names.items():
        aggs += [F.regr_count(F.col(alias), F.col("mean")).alias(f"n{alias}"),
                 pearson(F.col("mean"), F.col(alias)).alias(f"r{alias}")]
    stats = joined.groupBy("series_id").agg(*aggs)
    rows = F.array(*[F.struct(F.lit(sid).alias("fixed_id"), F.col(f"n{alias}").alias("n_months"),
                              F.col(f"r{alias}").alias("correlation")) for sid, alias in names.items()])
    return (stats.select("series_id", F.inline(rows)).where(F.col("n_months") >= min_months)
            .select("series_id", "fixed_id", "n_months", "correlation"))


# Expected-result SQL (DuckDB), written as a pair join for independence from the aggregate form above.

_FIXED_LIST = ", ".join(f"'{s}'" for s in presets.FIXED_SERIES)
CORRELATION_WITH_FIXED_SERIES_SQL = f"""WITH m AS (
  SELECT series_id, CAST(date_trunc('month', observation_date) AS DATE) AS month, avg(CAST(value AS DOUBLE)) AS mean
  FROM calculated_metrics
  WHERE observation_date >= DATE '2010-01-01' AND series_id IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2),
j AS (
  SELECT o.series_id, f.series_id AS fixed_id, o.mean AS x, f.mean AS y
  FROM m o JOIN m f ON o.month = f.month
  WHERE f.series_id IN ({_FIXED_LIST}) AND o.series_id NOT IN ({_FIXED_LIST}))
SELECT series_id, fixed_id, count(*) AS n_months,
       regr_sxy(y, x) / nullif(sqrt(regr_sxx(y, x) * regr_syy(y, x)), 0) AS correlation
FROM j GROUP BY series_id, fixed_id HAVING count(*) >= 12"""
