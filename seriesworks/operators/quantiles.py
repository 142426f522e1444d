"""Exact and sketch-based quantiles and percentile ranks within each series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Quantile levels of the context bands, as (name, numerator, denominator).
BANDS = (("p10", 1, 10), ("p50", 5, 10), ("p90", 9, 10))


def series_quantiles(obs: DataFrame, key: str = "series_id", value: str = "value") -> DataFrame:
    """Exact q-quantiles: the smallest value v with at least q * n values <= v.

    Values are first counted per (series, value), so the ordered window runs
    over distinct values only; the level test ``cum * den >= n * num`` stays
    in integers, free of floating-point rounding.
    """
    rows = obs.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    counts = rows.groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(key).orderBy(value)
    cum = counts.select(key, value, F.sum("_c").over(w).alias("_cum"),
                        F.sum("_c").over(Window.partitionBy(key)).alias("_n"))
    aggs = [F.min(F.when(F.col("_cum") * den >= F.col("_n") * num, F.col(value))).alias(name)
            for name, num, den in BANDS]
    return cum.groupBy(key).agg(F.max("_n").alias("n_values"), *aggs)


def approx_series_quantiles(obs: DataFrame, accuracy: int = 10000, key: str = "series_id",
                            value: str = "value") -> DataFrame:
    """Quantile bands from a mergeable sketch: one pass, partial aggregation, no sort.

    Each returned value is a value of the series whose rank lies within
    ``n / accuracy`` of the exact level.
    """
    rows = obs.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    levels = [num / den for _, num, den in BANDS]
    q = F.percentile_approx(value, levels, accuracy)
    out = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
    return out.select(key, "n_values", *[F.col("_q")[i].alias(name) for i, (name, _, _) in enumerate(BANDS)])


def approx_percentile_ranks(obs: DataFrame, cuts: int = 200, accuracy: int = 10000,
                            key: str = "series_id", date: str = "observation_date",
                            value: str = "value") -> DataFrame:
    """Percentile of every value within its series, from a quantile sketch instead of a full sort.

    Each series is summarised by ``cuts`` quantile cut points (a mergeable
    sketch aggregated map-side, so a very long series is never sorted in one
    task). A value's share of rows below it and at or below it are read off
    the cut points in one pass; the tie-averaged rank share is their mean
    plus half a row. The error stays below ``100 / cuts + 100 / accuracy``
    points, and equal values get equal results.
    """
    rows = obs.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    levels = [(i + 1) / cuts for i in range(cuts)]
    sketch = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"),
                                   F.percentile_approx(value, levels, accuracy).alias("_cuts"))
    joined = rows.select(key, date, value).join(sketch, key, "inner")
    v = F.col(value)
    # Each cut below the value counts twice, each cut equal to it once.
    both = F.aggregate("_cuts", F.lit(0), lambda acc, c: acc + F.when(c < v, 2).when(c == v, 1).otherwise(0))
    share = both / F.lit(2.0 * cuts) + 0.5 / F.col("_n")
    return joined.select(key, date, F.least(share * 100.0, F.lit(100.0)).alias("percentile_rank"))


def exact_percentile_ranks(obs: DataFrame, key: str = "series_id", date: str = "observation_date",
                           value: str = "value") -> DataFrame:
    """Tie-averaged percentile rank of every value within its series."""
    from seriesworks.operators.metrics import percentile_rank_expr
    rows = obs.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    return rows.select(key, date, percentile_rank_expr(key, value).alias("percentile_rank"))


# Expected-result SQL (DuckDB).

SERIES_QUANTILES_SQL = """WITH c AS (
  SELECT series_id, value, count(*) AS c FROM observations
  WHERE series_id IS NOT NULL AND value IS NOT NULL GROUP BY series_id, value),
cum AS (
  SELECT *, sum(c) OVER (PARTITION BY series_id ORDER BY value) AS cum, sum(c) OVER (PARTITION BY series_id) AS n FROM c)
SELECT series_id, CAST(max(n) AS BIGINT) AS n_values,
       min(value) FILTER (WHERE cum * 10 >= n * 1) AS p10,
       min(value) FILTER (WHERE cum * 10 >= n * 5) AS p50,
       min(value) FILTER (WHERE cum * 10 >= n * 9) AS p90
FROM cum GROUP BY series_id"""
