"""Forecasts look at the past only and beat carrying the last value on."""

import os

import numpy as np

from seriesworks.operators.forecast import damped_forecasts, series_forecast
from seriesworks.plans import jobs


def test_forecasts_use_nothing_later():
    rng = np.random.default_rng(5)
    quarters, values = np.flatnonzero(rng.random(60) > 0.15), rng.normal(size=60).cumsum()
    values = values[quarters]
    whole = damped_forecasts(quarters, values)
    for end in (1, 12, 30):
        assert np.allclose(damped_forecasts(quarters[:end], values[:end]), whole[:end])


def test_a_steady_trend_is_continued():
    found = damped_forecasts(np.arange(40), 3.0 * np.arange(40))
    # The least fading setting comes closest.
    assert np.allclose(found[-1], 3 * (39 + np.cumsum(0.95 ** np.arange(1, 5))))
    assert np.allclose(damped_forecasts(np.arange(20), np.full(20, 7.0)), 7)


def test_forecasts_beat_the_last_value(spark, data_dir):
    rows = jobs.series_forecast(spark, os.path.join(data_dir, "sf0.1")).toPandas()
    assert rows.forecast.notna().all() and len(rows) == 4 * len(rows[["series_id", "origin"]].drop_duplicates())
    actuals = rows.dropna(subset="actual").drop_duplicates(["series_id", "quarter"]).set_index(["series_id", "quarter"]).actual
    spread = actuals.groupby(level=0).std()
    known = rows[rows.actual.notna() & (rows.series_id.map(spread) > 0)]
    last = np.array([actuals.get((s, o), np.nan) for s, o in zip(known.series_id, known.origin)])
    scale, usable = known.series_id.map(spread), ~np.isnan(last)
    error = lambda guess: float(np.mean((abs(guess - known.actual) / scale)[usable]))
    assert usable.sum() > 1000 and error(known.forecast) < 0.7 * error(last)


def test_short_and_missing_series(spark):
    # Made-up quarters: eleven are too few, the twelfth is the first origin.
    rows = [("S", f"{2000 + k // 4}-{k % 4 * 3 + 2:02d}-01", k) for k in range(12)] + [("T", "2000-01-01", 1), (None, "2000-01-01", 1)]
    table = spark.createDataFrame(rows, "series_id string, d string, v int").selectExpr(
        "series_id", "cast(d as date) observation_date", "cast(v as decimal(15,4)) value")
    found = series_forecast(table).collect()
    assert [(str(r.origin), str(r.quarter), r.actual) for r in sorted(found)] == [
        ("2002-10-01", f"2003-{m:02d}-01", None) for m in (1, 4, 7, 10)]
    assert series_forecast(table.where("false")).count() == 0
