"""Forecast quarterly means with a damped trend, from every past quarter as well as the newest.

Going through a series once, a state per candidate setting holds its smoothed change per quarter. A forecast
carries the newest value on by that change, which fades with every further quarter. Each quarter the
setting counts whose earlier forecasts, as far as their quarters have come, erred least. So what a
forecast of a past quarter knew is what was known then, and its error says how far to trust the newest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesworks.functions.numeric import exact_mean
from seriesworks.operators.panel import month_index

AHEAD = 4
#: Quarters with a value before the first one to forecast from.
LEAST_HISTORY = 11
#: Weight of the newest change, and what is left of a change after a quarter.
WEIGHTS, FADING = (g.ravel() for g in np.meshgrid([0.25, 0.5, 0.75, 1.0], [0.2, 0.5, 0.7, 0.85, 0.95]))
_CARRIED = np.cumsum(FADING[:, None] ** np.arange(1, AHEAD + 1), axis=1)


def damped_forecasts(quarters: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Forecasts of the next quarters (columns) from each quarter (rows); both inputs ascend by quarter."""
    change, errors = np.zeros(len(WEIGHTS)), np.zeros(len(WEIGHTS))
    made = np.zeros((len(values), len(WEIGHTS), AHEAD))
    best = np.zeros((len(values), AHEAD))
    for i, (quarter, value) in enumerate(zip(quarters, values)):
        if i:
            apart = quarter - quarters[i - 1]
            change = WEIGHTS * (value - values[i - 1]) / apart + (1 - WEIGHTS) * FADING ** apart * change
            # Earlier forecasts of this quarter.
            for earlier in range(max(0, i - AHEAD), i):
                ahead = quarter - quarters[earlier]
                if ahead <= AHEAD:
                    errors = errors + np.abs(made[earlier, :, ahead - 1] - value)
        made[i] = value + change[:, None] * _CARRIED
        best[i] = made[i, np.argmin(errors)]
    return best


def series_forecast(observations: DataFrame) -> DataFrame:
    """Forecasts of every series for the four quarters after each quarter with enough history.

    ``actual`` is the mean of the forecast quarter, null as long as it has no value. An origin needs a
    value of its own and eleven earlier quarters with one.
    """
    quarters = (observations.where(F.col("series_id").isNotNull() & F.col("value").isNotNull())
                .groupBy("series_id", F.floor(month_index(F.col("observation_date")) / 3).cast("int").alias("q"))
                .agg(exact_mean(F.col("value")).alias("value")))

    def forecast(series: pa.Table) -> pa.Table:
        series = series.sort_by("q")
        q, values = series["q"].to_numpy().astype(np.int64), series["value"].to_numpy()
        found = damped_forecasts(q, values)[LEAST_HISTORY:]
        ahead = q[LEAST_HISTORY:, None] + np.arange(1, AHEAD + 1)
        at = np.minimum(np.searchsorted(q, ahead), len(q) - 1)
        return pa.table({"series_id": pa.repeat(series["series_id"][0], ahead.size),
                         "origin": pa.array(np.repeat(q[LEAST_HISTORY:], AHEAD), pa.int32()), "quarter": pa.array(ahead.ravel(), pa.int32()),
                         "actual": pa.array(values[at].ravel(), mask=(q[at] != ahead).ravel()), "forecast": found.ravel()})
    rows = quarters.groupBy("series_id").applyInArrow(
        forecast, "series_id string, origin int, quarter int, actual double, forecast double")
    first_day = lambda q: F.make_date(F.floor(F.col(q) / 4).cast("int"), (F.col(q) % 4 * 3 + 1).cast("int"), F.lit(1)).alias(q)
    return rows.select("series_id", first_day("origin"), first_day("quarter"), "actual", "forecast")
