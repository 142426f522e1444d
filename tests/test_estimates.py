"""Monthly estimates and the activity index against dense solutions over small made-up tables."""

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest

from seriesworks import schemas
from seriesworks.operators import estimates


def _table(spark, rows):
    """Made-up observations from (series, month since 2000, value)."""
    return spark.createDataFrame([(i, s, dt.date(2000 + m // 12, m % 12 + 1, 1), None if v is None else Decimal(f"{v:.4f}"), None)
                                  for i, (s, m, v) in enumerate(rows)], schemas.OBSERVATIONS)


@pytest.mark.parametrize("n", [1, 2, 9])
def test_monthly_path_is_the_smoothest_that_fits(n):
    rng = np.random.default_rng(n)
    quarters, indicator = rng.uniform(50, 90, n), rng.uniform(1, 3, 3 * n)
    path = estimates.monthly_path(quarters, indicator)
    assert np.allclose(path.reshape(-1, 3).mean(axis=1), quarters)
    cost = lambda x: (np.diff(x / indicator) ** 2).sum()
    for _ in range(200):
        step = rng.normal(size=(n, 3)) * 10 ** rng.uniform(-4, 0)
        assert cost(path + (step - step.mean(axis=1, keepdims=True)).ravel()) >= cost(path) - 1e-9


def test_quarterly_series_follow_their_indicator(spark):
    rng = random.Random(2)
    related = {m: 100 + m + rng.uniform(-3, 3) for m in range(24) if m not in (0, 7)}
    rows = [("INDPRO", m, v) for m, v in related.items()]
    rows += [("GDP", m, 1000 + 9 * m) for m in (0, 3, 6, 9, 12, 15)] + [("GDP", 21, 1300), ("FLAT", 3, 5), ("FLAT", 15, 5), ("FLAT", 6, None), ("M", 1, 1)]
    metadata = spark.createDataFrame([("FLAT", "Q"), ("FLAT", "Q"), ("GDP", None), ("M", "M"), (None, "Q")], "series_id string, frequency string")
    found = {(r.series_id, r.month): r for r in estimates.monthly_growth_estimates(_table(spark, rows), metadata).collect()}
    day = lambda m: dt.date(2000 + m // 12, m % 12 + 1, 1)
    assert {k for k in found} == {("GDP", day(m)) for m in [*range(18), 21, 22, 23]} | {("FLAT", day(m)) for m in (3, 4, 5, 15, 16, 17)}
    follows = np.array([round(related.get(m, related[1] if m == 0 else related[6]), 4) for m in range(18)])
    path = estimates.monthly_path(np.array([1000.0 + 9 * m for m in (0, 3, 6, 9, 12, 15)]), follows)
    assert np.allclose([found["GDP", day(m)].estimate for m in range(18)], path)
    assert found["GDP", day(11)].growth_yoy is None
    assert abs(found["GDP", day(13)].growth_yoy - (path[13] / path[1] - 1) * 100) < 1e-9
    assert abs(found["FLAT", day(15)].growth_yoy) < 1e-9 and abs(found["FLAT", day(4)].estimate - 5) < 1e-9


@pytest.mark.parametrize("leader", [True, False])
def test_activity_index_equals_the_leading_component(spark, leader):
    rng = random.Random(6)
    cycle = [np.sin(m / 7) * 5 for m in range(70)]
    names = ["INDPRO" if leader else "OTHER", "B", "C", "D"]
    rows = [(s, m, 100 * k + (-1) ** k * cycle[m] * (k + 1) + rng.uniform(-1, 1)) for k, s in enumerate(names) for m in range(70)
            if rng.random() > 0.1]
    rows += [("FLAT", m, 3) for m in range(60)] + [("SHORT", m, m * m) for m in range(20)] + [("B", 5, None), (None, 3, 7)]
    levels = {s: {m: round(v, 4) for t, m, v in rows if t == s and v is not None} for s in names}
    z, months = np.zeros((4, 70)), set()
    for i, s in enumerate(names):
        x = {m: v - levels[s][m - 12] for m, v in levels[s].items() if m - 12 in levels[s]}
        z[i, list(x)] = (np.array(list(x.values())) - np.mean(list(x.values()))) / np.std(list(x.values()), ddof=1)
        months |= set(x)
    u = np.linalg.svd(z)[2][0][sorted(months)]
    u /= u.std(ddof=1)
    u *= np.sign(u @ z[0, sorted(months)] if leader else u[0])
    found = estimates.activity_index(_table(spark, rows)).orderBy("month").collect()
    assert [r.month for r in found] == [dt.date(2000 + m // 12, m % 12 + 1, 1) for m in sorted(months)]
    assert np.allclose([r.index_value for r in found], u, atol=1e-6)
    assert estimates.activity_index(_table(spark, rows).where("false")).count() == 0
