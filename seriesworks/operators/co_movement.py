"""For every series the others that move most like it, without comparing all pairs.

Yearly changes of quarterly means become one unit vector per series, so that an inner product is a
correlation. In each of several orders series with similar vectors stand close together: the signs
of random projections, read as one number, sort them. Only series within a run of ``block``
neighbours of an order are compared, so the work grows with the number of series.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesworks.config import shared_dir
from seriesworks.functions.numeric import exact_mean
from seriesworks.operators.panel import month_index

SIGNS = 62
#: Rows that one task orders and compares, about 20 MB of vectors.
TASK_ROWS = 1 << 17


def quarterly_means(observations: DataFrame, first: str, quarters: int) -> DataFrame:
    """The means of ``quarters`` calendar quarters from ``first`` on, of series that have them all."""
    start = F.to_date(F.lit(first))
    rows = observations.where(F.col("series_id").isNotNull() & F.col("value").isNotNull()
                              & (F.col("observation_date") >= start)
                              & (F.col("observation_date") < F.add_months(start, 3 * quarters)))
    quarter = F.floor((month_index(F.col("observation_date")) - month_index(start)) / 3).cast("int")
    means = rows.groupBy("series_id", quarter.alias("q")).agg(exact_mean(F.col("value")).alias("mean"))
    ordered = F.array_sort(F.collect_list(F.struct("q", "mean")))
    return (means.groupBy("series_id").agg(ordered.alias("means")).where(F.size("means") == quarters)
            .select("series_id", F.col("means.mean").alias("means")))


def unit_changes(means: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows change unevenly from year to year, and their changes, centred and of length 1."""
    changes = means[:, 4:] - means[:, :-4]
    # Equal changes of rounded means differ in their last places.
    uneven = np.ptp(changes, axis=1) > 1e-14 * np.abs(means).max(axis=1)
    centred = changes[uneven] - changes[uneven].mean(axis=1, keepdims=True)
    return uneven, centred / np.sqrt((centred ** 2).sum(axis=1, keepdims=True))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _signed(orders: int):
    """A row for each series and order, with the signs of its projections as one number."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            uneven, units = unit_changes(_matrix(batch.column("means")))
            names = batch.column("series_id").filter(pa.array(uneven))
            vectors = pa.ListArray.from_arrays(np.arange(len(units) + 1, dtype=np.int32) * units.shape[1], units.ravel())
            random = np.random.default_rng(0)  # the same projections in every task
            for order in range(orders):
                signs = units @ random.normal(size=(units.shape[1], SIGNS)) > 0
                place = signs @ (1 << np.arange(SIGNS, dtype=np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(units), order, np.int32)), pa.array(place), names, vectors],
                                                 names=["order", "place", "series_id", "units"])
    return sign


def _closest(names: np.ndarray, units: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` closest others of each series of a block."""
    close = units @ units.T
    np.fill_diagonal(close, -np.inf)
    k = min(k, len(names) - 1)
    others = np.argpartition(-close, k - 1, axis=1)[:, :k].ravel() if k else np.zeros(0, np.int64)
    own = np.repeat(np.arange(len(names)), k)
    exact = np.clip((units[own] * units[others]).sum(axis=1), -1, 1)
    return pa.RecordBatch.from_arrays([pa.array(names[own], pa.string()), pa.array(names[others], pa.string()), pa.array(exact)],
                                      names=["series_id", "other_id", "correlation"])


def _compared(k: int, block: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if not rows:
            return
        table = pa.Table.from_batches(rows).combine_chunks()
        order, names = table["order"].to_numpy(), table["series_id"].to_numpy()
        units = _matrix(table["units"].combine_chunks())
        for own in np.split(np.arange(len(order)), np.flatnonzero(np.diff(order)) + 1):
            for part in np.array_split(own, -(-len(own) // block)):
                yield _closest(names[part], units[part], k)
    return compare


def co_moving_series(observations: DataFrame, k: int = 10, first: str = "2021-01-01", quarters: int = 18,
                     orders: int = 16, block: int = 4096) -> DataFrame:
    """The ``k`` others whose yearly changes correlate most with those of each series, closest first.

    Changes are those of quarterly means against the same quarter a year earlier, over ``quarters``
    quarters from ``first`` on. Series take part that have every change, not all of them equal. Up to
    ``block`` series are compared completely. Beyond that the choice is approximate: of 200,000 series of pure
    noise, the hardest case, 98% of the closest were found. Correlations are exact; ties go by ``other_id``.
    """
    shared_dir(observations.sparkSession)
    year_before = f"{int(first[:4]) - 1}{first[4:]}"
    means = quarterly_means(observations, year_before, quarters + 4).checkpoint()
    tasks = -(-means.count() * orders // TASK_ROWS) or 1
    signed = means.mapInArrow(_signed(orders), "order int, place long, series_id string, units array<double>")
    key = ["order", "place", "series_id"]
    found = (signed.repartitionByRange(tasks, *key).sortWithinPartitions(*key)
             .mapInArrow(_compared(k, block), "series_id string, other_id string, correlation double"))
    # Several orders find the same pair; one shuffle by series serves both steps.
    pairs = found.repartition("series_id").groupBy("series_id", "other_id").agg(F.max("correlation").alias("correlation"))
    nearest = Window.partitionBy("series_id").orderBy(F.desc("correlation"), "other_id")
    return (pairs.withColumn("position", F.row_number().over(nearest)).where(F.col("position") <= k)
            .select("series_id", "position", "other_id", "correlation"))


CO_MOVING_SERIES_SQL = """WITH means AS (
  SELECT series_id, date_trunc('quarter', observation_date) AS q, CAST(sum(value) AS DOUBLE) / count(value) AS mean
  FROM observations WHERE series_id IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2),
changes AS (
  SELECT a.series_id, a.q, a.mean - b.mean AS x
  FROM means a JOIN means b ON a.series_id = b.series_id AND b.q = a.q - INTERVAL 1 YEAR
  WHERE a.q >= DATE '2021-01-01' AND a.q <= DATE '2025-04-01'),
complete AS (SELECT series_id FROM changes GROUP BY 1 HAVING count(*) = 18 AND max(x) - min(x) > 1e-9),
pairs AS (
  SELECT a.series_id, b.series_id AS other_id, corr(a.x, b.x) AS correlation
  FROM changes a JOIN changes b ON a.q = b.q AND a.series_id <> b.series_id
  WHERE a.series_id IN (SELECT series_id FROM complete) AND b.series_id IN (SELECT series_id FROM complete)
  GROUP BY 1, 2),
placed AS (
  SELECT series_id, row_number() OVER (PARTITION BY series_id ORDER BY correlation DESC, other_id) AS position,
         other_id, correlation FROM pairs)
SELECT * FROM placed WHERE position <= 10"""
