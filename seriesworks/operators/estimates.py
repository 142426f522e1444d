"""Monthly figures that no single series delivers: months of quarterly series, and one index of all.

Both reduce the observations to calendar months or quarters with Spark first. What one task or the
driver then solves is bounded by the number of months in the history, not by the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesworks.functions.numeric import exact_mean
from seriesworks.operators.panel import month_index, monthly_means


def monthly_path(quarters: np.ndarray, indicator: np.ndarray) -> np.ndarray:
    """Months that average to each of consecutive quarters and follow ``indicator`` as smoothly as possible.

    The squared month-to-month changes of the ratio to the indicator have the least sum.
    """
    n, scale = len(indicator), indicator / indicator.mean()
    steps = np.diff(np.eye(n), axis=0)
    totals = np.zeros((len(quarters), n))
    totals[np.arange(n) // 3, np.arange(n)] = scale
    # The smallest sum under the conditions: derivatives vanish but for a multiple of each condition.
    system = np.block([[2 * steps.T @ steps, totals.T], [totals, np.zeros((len(quarters),) * 2)]])
    return np.linalg.solve(system, np.concatenate([np.zeros(n), 3 * quarters]))[:n] * scale


def _followed(indicator: dict[int, float], months: np.ndarray) -> np.ndarray:
    """The indicator in each month: its own value, else the nearest earlier, else the nearest later one."""
    known = np.array(sorted(indicator))
    if not len(known) or min(indicator.values()) <= 0:
        return np.ones(len(months))
    at = np.maximum(np.searchsorted(known, months, side="right") - 1, 0)
    return np.array([indicator[m] for m in known[at]])


def monthly_growth_estimates(observations: DataFrame, metadata: DataFrame, output: str = "GDP",
                             indicator: str = "INDPRO") -> DataFrame:
    """Monthly levels and yearly growth of every quarterly series.

    ``output`` follows the monthly ``indicator``; other series with frequency ``Q`` take the smoothest
    path. Every unbroken run of quarters is estimated by itself. ``growth_yoy`` is the percent change from
    the same month a year earlier, null if that is missing or 0.
    """
    valued = observations.where(F.col("value").isNotNull() & F.col("series_id").isNotNull())
    # One row per calendar month.
    related = {r["m"]: r["mean"] for r in monthly_means(valued.where(F.col("series_id") == indicator), {"mean": "value"})
               .select(month_index(F.col("month")).alias("m"), "mean").collect()}
    quarterly = metadata.where(F.col("frequency") == "Q").select("series_id").distinct()
    chosen = valued.where(F.col("series_id") == output).unionByName(
        valued.where(F.col("series_id") != output).join(quarterly, "series_id", "left_semi"))
    quarters = (chosen.groupBy("series_id", F.floor(month_index(F.col("observation_date")) / 3).cast("int").alias("q"))
                .agg(exact_mean(F.col("value")).alias("value")))

    def estimate(series: pa.Table) -> pa.Table:
        series = series.sort_by("q")
        name, q, values = series["series_id"][0], series["q"].to_numpy().astype(np.int64), series["value"].to_numpy()
        months = (3 * q[:, None] + np.arange(3)).ravel()
        follows = _followed(related if name.as_py() == output else {}, months)
        cuts = [0, *(np.flatnonzero(np.diff(q) != 1) + 1), len(q)]
        path = np.concatenate([monthly_path(values[a:b], follows[3 * a:3 * b]) for a, b in zip(cuts[:-1], cuts[1:])])
        return pa.table({"series_id": pa.repeat(name, len(months)), "m": pa.array(months, pa.int32()), "estimate": path})
    rows = quarters.groupBy("series_id").applyInArrow(estimate, "series_id string, m int, estimate double")
    year_before = F.first("estimate").over(Window.partitionBy("series_id").orderBy("m").rangeBetween(-12, -12))
    return rows.select("series_id", _month("m"), "estimate",
                       F.when(year_before != 0, (F.col("estimate") / year_before - 1) * 100).alias("growth_yoy"))


def _month(index: str):
    return F.make_date(F.floor(F.col(index) / 12).cast("int"), (F.col(index) % 12 + 1).cast("int"), F.lit(1)).alias("month")


def yearly_changes(observations: DataFrame, start: str = "2000-01-01", least: int = 24) -> DataFrame:
    """Standardised changes ``z`` of monthly means over a year, per series that has enough of them."""
    means = (monthly_means(observations.where(F.col("value").isNotNull()), {"mean": "value"})
             .select("series_id", "month", "mean", month_index(F.col("month")).alias("m")))
    by_month = Window.partitionBy("series_id").orderBy("m")
    change = F.col("mean") - F.first("mean").over(by_month.rangeBetween(-12, -12))
    changes = means.withColumn("x", change).where(F.col("x").isNotNull() & (F.col("month") >= F.lit(start).cast("date")))
    whole = Window.partitionBy("series_id")
    return (changes.withColumns({"n": F.count("x").over(whole), "centre": F.avg("x").over(whole), "spread": F.stddev("x").over(whole),
                                 "least": F.min("x").over(whole), "most": F.max("x").over(whole)})
            .where((F.col("n") >= least) & (F.col("least") < F.col("most")))
            .select("series_id", "m", ((F.col("x") - F.col("centre")) / F.col("spread")).alias("z")))


def _products(first: int, months: int):
    """Each task adds up the products of all pairs of months over its series."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((months, months))
        for batch in batches:
            z = np.zeros((batch.num_rows, months))
            places = batch.column("months")
            z[np.repeat(np.arange(batch.num_rows), np.diff(places.offsets.to_numpy())),
              places.flatten().to_numpy() - first] = batch.column("changes").flatten().to_numpy()
            total += z.T @ z
        a, b = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(total[a, b])], names=["a", "b", "product"])
    return add


def activity_index(observations: DataFrame, leader: str = "INDPRO") -> DataFrame:
    """The monthly series that explains most of the yearly changes of all series, gaps counting as average.

    It has a standard deviation of 1 and moves with ``leader``; without that series its first value is
    positive. ``n_series`` is how many series have a change in the month.
    """
    changes = yearly_changes(observations)
    counts = {r["m"]: r["n"] for r in changes.groupBy("m").agg(F.count("*").alias("n")).collect()}  # one row per month
    months = sorted(counts)
    schema = "m int, index_value double, n_series long"
    if not months:
        return observations.sparkSession.createDataFrame([], schema).select(_month("m"), "index_value", "n_series")
    first, length = months[0], months[-1] - months[0] + 1
    rows = F.sort_array(F.collect_list(F.struct("m", "z")))
    series = changes.groupBy("series_id").agg(rows.alias("rows")).select(F.col("rows.m").alias("months"), F.col("rows.z").alias("changes"))
    sums = series.mapInArrow(_products(first, length), "a long, b long, product double").groupBy("a", "b").agg(F.sum("product"))
    products = np.zeros((length, length))
    for a, b, product in sums.collect():  # months times months
        products[a, b] = product
    index = np.linalg.eigh(products)[1][:, -1][np.array(months) - first]
    index /= index.std(ddof=1)
    own = {r["m"]: r["z"] for r in changes.where(F.col("series_id") == leader).collect()}
    sign = sum(value * own.get(m, 0) for m, value in zip(months, index)) if own else index[0]
    index *= -1 if sign < 0 else 1
    found = observations.sparkSession.createDataFrame([(m, float(v), counts[m]) for m, v in zip(months, index)], schema)
    return found.select(_month("m"), "index_value", "n_series")
