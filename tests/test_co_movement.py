"""The closest others of every series against comparing all pairs, on made-up series."""

import datetime as dt
from decimal import Decimal

import numpy as np

from seriesworks import schemas
from seriesworks.operators.co_movement import co_moving_series


def _series(spark, levels, extra=()):
    """Made-up observations: one value in each of 22 quarters from 2020 on per row of ``levels``."""
    day = lambda q: dt.date(2020 + q // 4, q % 4 * 3 + 2, 9)
    rows = [(f"S{i:04d}", day(q), Decimal(f"{v:.4f}")) for i, own in enumerate(levels) for q, v in enumerate(own)]
    return spark.createDataFrame([(n, *r, None) for n, r in enumerate([*rows, *extra])], schemas.OBSERVATIONS)


def _correlations(levels):
    levels = np.round(levels, 4)
    return np.corrcoef(levels[:, 4:] - levels[:, :-4])


def test_complete_comparison_of_few_series(spark):
    levels = np.random.default_rng(3).normal(100, 9, (30, 22))
    levels[7] = levels[3] * 1000  # other units
    levels[8] = levels[3]
    levels[9] = np.arange(22)  # equal changes
    day = dt.date(2021, 5, 9)
    odd = [("GAP", day, Decimal(1)), (None, day, Decimal(2)), ("S0001", day, None)]
    found = {}
    for r in co_moving_series(_series(spark, levels, odd)).collect():
        found.setdefault(r.series_id, {})[r.position] = (r.other_id, r.correlation)
    with np.errstate(invalid="ignore"):
        true = _correlations(levels)
    taking_part = [i for i in range(30) if i != 9]
    assert set(found) == {f"S{i:04d}" for i in taking_part}
    for i in taking_part:
        best = sorted((true[i, j] for j in taking_part if j != i), reverse=True)[:10]
        own = [found[f"S{i:04d}"][p] for p in range(1, 11)]
        assert np.allclose([c for _, c in own], best, atol=1e-9)
        assert all(abs(true[i, int(o[1:])] - c) < 1e-9 for o, c in own)
        assert len({o for o, _ in own} - {f"S{i:04d}"}) == 10
    assert {o for o, _ in list(found["S0003"].values())[:2]} == {"S0007", "S0008"}


def test_most_of_the_closest_are_found_in_blocks(spark):
    levels = np.random.default_rng(4).normal(100, 9, (1500, 22))
    levels[:500] = levels[0]  # many copies
    true = _correlations(levels)
    np.fill_diagonal(true, -2)
    least = np.sort(true, axis=1)[:, -10]
    rows = co_moving_series(_series(spark, levels), block=200).collect()
    assert len(rows) == 15000 and len({(r.series_id, r.other_id) for r in rows}) == 15000
    assert np.mean([r.correlation >= least[int(r.series_id[1:])] - 1e-6 for r in rows]) >= 0.9


def test_without_or_with_one_series(spark):
    one = _series(spark, np.random.default_rng(5).normal(size=(1, 22)))
    assert co_moving_series(one).count() == 0
    assert co_moving_series(one.where("false")).count() == 0
