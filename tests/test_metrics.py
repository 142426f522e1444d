"""The six metrics on small hand-worked series, and against pandas on generated ones."""

import datetime as dt
import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from seriesworks.operators.metrics import calculate_metrics, series_stats, with_lags
from seriesworks.schemas import VALUE, struct_of
from pyspark.sql.types import DateType, StringType

SCHEMA = struct_of(("series_id", StringType()), ("observation_date", DateType()), ("value", VALUE))


def monthly(series_id, values, start=dt.date(2020, 1, 1)):
    rows = []
    for i, v in enumerate(values):
        month = start.month - 1 + i
        rows.append((series_id, dt.date(start.year + month // 12, month % 12 + 1, 1), v))
    return rows


def frame(spark, rows):
    from decimal import Decimal
    return spark.createDataFrame([(s, d, None if v is None else Decimal(str(v))) for s, d, v in rows], SCHEMA)


def by_key(df):
    return {(r.series_id, r.observation_date): r for r in df.collect()}


# Series A has a tie and uses the 4-row lag, Z has zero and negative bases, ONE has a single row.
GOLDEN = [
    ("A", 10, None, None, 10, 10, -0.9648, 20),
    ("A", 20, 100, None, 15, 15, -0.0877, 70),
    ("A", 20, 0, None, 16.6667, 16.6667, -0.0877, 70),
    ("A", 40, 100, None, 26.6667, 22.5, 1.6664, 100),
    ("A", 15, -62.5, 50, 25, 21, -0.5262, 40),
    ("Z", 2, None, None, 2, 2, 1.4832, 100),
    ("Z", 0, -100, None, 1, 1, 0.1348, 70),
    ("Z", 0, None, None, 0.6667, 0.6667, 0.1348, 70),
    ("Z", -1, None, None, -0.3333, 0.25, -0.5394, 40),
    ("Z", -2, 100, -200, -1, -0.2, -1.2136, 20),
    ("ONE", 7, None, None, 7, 7, 0, 100),
]


def _close(got, want, places=4):
    if want is None:
        return got is None
    return got is not None and abs(got - want) < 0.5 * 10 ** -places + 1e-9


def test_golden_series(spark):
    rows = []
    for sid in ("A", "Z", "ONE"):
        rows += monthly(sid, [g[1] for g in GOLDEN if g[0] == sid])
    out = sorted(calculate_metrics(frame(spark, rows)).collect(), key=lambda r: (r.series_id, r.observation_date))
    by_series = {}
    for r in out:
        by_series.setdefault(r.series_id, []).append(r)
    for sid in ("A", "Z", "ONE"):
        want = [g for g in GOLDEN if g[0] == sid]
        for r, g in zip(by_series[sid], want):
            assert float(r.value) == g[1]
            assert _close(r.mom_change, g[2]), (sid, r, g)
            assert _close(r.yoy_change, g[3]), (sid, r, g)
            assert _close(r.rolling_avg_3m, g[4]), (sid, r, g)
            assert _close(r.rolling_avg_12m, g[5]), (sid, r, g)
            assert _close(r.z_score, g[6]), (sid, r, g)
            assert _close(r.percentile_rank, g[7]), (sid, r, g)
    assert len(out) == len(GOLDEN)


def test_year_back_lag_switches_at_thirteen_rows(spark):
    twelve = by_key(calculate_metrics(frame(spark, monthly("S", list(range(1, 13))))))
    last = max(twelve)
    assert twelve[last].yoy_change == pytest.approx(50.0)
    thirteen = calculate_metrics(frame(spark, monthly("S", list(range(1, 14))))).collect()
    changes = sorted(thirteen, key=lambda r: r.observation_date)
    assert changes[-1].yoy_change == pytest.approx(1200.0)
    assert all(r.yoy_change is None for r in changes[:-1])


def test_series_do_not_affect_each_other(spark):
    a = monthly("A", [3, 1, 4, 1, 5, 9, 2, 6])
    b = monthly("B", [2, 7, 1, 8, 2, 8])
    together = by_key(calculate_metrics(frame(spark, a + b)))
    alone = by_key(calculate_metrics(frame(spark, a)))
    for k, r in alone.items():
        assert together[k] == r


def test_input_order_and_partitioning_do_not_matter(spark):
    rows = monthly("A", [5, 3, 8, 8, 1, 0, 2, 9, 4, 4, 7, 6, 3, 2]) + monthly("B", [1, 2, 3])
    first = by_key(calculate_metrics(frame(spark, rows)))
    shuffled = rows[:]
    random.Random(7).shuffle(shuffled)
    second = by_key(calculate_metrics(frame(spark, shuffled).repartition(5)))
    assert first == second


def test_matches_pandas_on_generated_series(spark):
    rng = random.Random(42)
    rows = []
    for s in range(6):
        n = rng.choice([1, 2, 5, 12, 13, 40])
        values = [round(rng.uniform(-50, 150), rng.choice([0, 2, 4])) for _ in range(n)]
        values = [0.0 if rng.random() < 0.1 else v for v in values]
        rows += monthly(f"S{s}", values)
    out = by_key(calculate_metrics(frame(spark, rows)))
    pdf = pd.DataFrame(rows, columns=["series_id", "observation_date", "value"])
    for sid, g in pdf.groupby("series_id"):
        g = g.sort_values("observation_date")
        v = g["value"].astype(float)
        mom = v.pct_change(fill_method=None) * 100
        yoy = v.pct_change(periods=12 if len(v) > 12 else 4, fill_method=None) * 100
        sd = v.std()
        z = (v - v.mean()) / sd if sd > 0 else v * 0
        pct = v.rank(pct=True) * 100
        for i, (date, val) in enumerate(zip(g["observation_date"], v)):
            r = out[(sid, date)]
            for got, want in ((r.mom_change, mom.iloc[i]), (r.yoy_change, yoy.iloc[i])):
                if want is None or math.isnan(want) or math.isinf(want):
                    assert got is None
                else:
                    assert got == pytest.approx(want, rel=1e-9, abs=1e-9)
            assert r.rolling_avg_3m == pytest.approx(v.rolling(3, min_periods=1).mean().iloc[i], rel=1e-9)
            assert r.rolling_avg_12m == pytest.approx(v.rolling(12, min_periods=1).mean().iloc[i], rel=1e-9)
            assert r.z_score == pytest.approx(0.0 if len(v) == 1 else z.iloc[i], rel=1e-9, abs=1e-9)
            assert r.percentile_rank == pytest.approx(pct.iloc[i], rel=1e-9)


def test_constant_series_scores_zero(spark):
    out = calculate_metrics(frame(spark, monthly("C", [0.1, 0.1, 0.1]))).collect()
    assert [r.z_score for r in out] == [0.0, 0.0, 0.0]


def test_stats_and_lags(spark):
    rows = monthly("A", [1, None, 3]) + monthly("B", [None])
    df = frame(spark, rows)
    stats = {r.series_id: r for r in series_stats(df).collect()}
    assert stats["A"].n_values == 2 and stats["A"].mean_value == 2.0
    assert stats["B"].n_values == 0 and stats["B"].mean_value is None and stats["B"].stddev_value is None
    assert stats["B"].first_date == dt.date(2020, 1, 1)
    lags = sorted(with_lags(df.where(F.col("series_id") == "A")).collect(), key=lambda r: r.observation_date)
    assert [r.prev_1 for r in lags][1:] == [lags[0].value, None]


def test_metrics_work_out_each_window_value_once(spark):
    plan = calculate_metrics(frame(spark, monthly("A", [1, 2])))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("lag(") == 3 and plan.count("stddev_samp(") == 1
