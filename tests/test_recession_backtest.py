"""Walk-forward recession probabilities: exact marks and base rates, no look ahead, better than no model."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from seriesworks import schemas
from seriesworks.plans import jobs
from seriesworks.plans.recession_backtest import DATED_MONTHS_SQL, recession_backtest
from seriesworks.testing import compare, duckdb_connection


def _month(k):
    return dt.date(2000 + k // 12, k % 12 + 1, 1)


def _tables(spark, areas=6, months=180):
    """Made-up jobless rates that rise during recessions of 14 months every five years."""
    rng, rates, dated = random.Random(4), [], []
    for a in range(areas):
        level, start = 6.0, 17 + 3 * a
        for k in range(months):
            falling = (k - start) % 60 >= 14 or k < start
            level += rng.uniform(-0.12, 0.03) if falling else rng.uniform(0.1, 0.35)
            rates.append((f"AREA{a}", _month(k), Decimal(f"{max(level, 1):.4f}")))
        dated += [(100 * a + i, f"AREA{a}", _month(p - 1), _month(p + 13) if p + 13 < months else None)
                  for i, p in enumerate(range(start, months, 60))]
    return rates, spark.createDataFrame(dated, schemas.RECESSIONS)


def _metrics(spark, rates):
    return spark.createDataFrame(rates, "series_id string, observation_date date, value decimal(15,4)")


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.1"])
def test_marks_and_base_rates_match_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = jobs.recession_probability_backtest(spark, root)
    ok, message = compare(rows.drop("probability"), duckdb_connection(root), DATED_MONTHS_SQL)
    assert ok, message


def test_probabilities_beat_the_base_rate_on_later_years(spark):
    rates, recessions = _tables(spark)
    rows = recession_backtest(_metrics(spark, rates), recessions).where("probability is not null").collect()
    error = lambda name: sum((r[name] - r.in_recession) ** 2 for r in rows) / len(rows)
    assert len(rows) > 900 and error("probability") < 0.7 * error("base_rate")


def test_later_rows_change_no_earlier_probability(spark):
    rates, recessions = _tables(spark, areas=3, months=100)
    cut = _month(70)
    changed = [(s, d, v if d <= cut else v * 3) for s, d, v in rates]
    before, after = ({(r.series_id, r.month): r.probability for r in
                      recession_backtest(_metrics(spark, t), recessions).where(f"month <= '{cut}'").collect()}
                     for t in (rates, changed[::-1]))
    assert before.keys() == after.keys() and all(
        (before[k] is None) == (after[k] is None) and abs((before[k] or 0) - (after[k] or 0)) < 1e-9 for k in before)


def test_no_probability_before_both_kinds_of_months_are_known(spark):
    rates, recessions = _tables(spark, areas=1, months=60)
    rows = recession_backtest(_metrics(spark, rates), recessions).collect()
    first = min(r.month.year for r in rows if r.in_recession)
    assert all((r.probability is None) == (r.month.year <= first) for r in rows)
    assert all((r.base_rate is None) == (r.month.year == 2000) for r in rows)
    assert recession_backtest(_metrics(spark, rates), recessions.where("false")).count() == 0
